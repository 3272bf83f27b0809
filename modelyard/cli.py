"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from modelyard import plans, streaming
from modelyard.session import build_session
from modelyard.sources.formats import write_folder

JOB_PACKAGES = (plans, streaming)

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def discover_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Callable]:
    """Return the functions exported through ``__all__`` by the packages' modules, keyed by name."""
    module_infos = [
        info
        for package in packages
        for info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    modules = [import_module(info.name) for info in module_infos]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build the parser for all jobs. Settings dataclasses expand to one option per field; durations are in seconds."""
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="write the returned table to this folder as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in _get_job_parameters(job):
            if _is_settings(parameter):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict:
    """Convert parsed options to keyword arguments for the selected job."""
    parsed_args, kwargs = vars(options), {}
    for parameter in _get_job_parameters(options.job):
        if _is_settings(parameter):
            overrides = {
                field.name: parsed_args[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **overrides)
        elif parameter.name in parsed_args:
            kwargs[parameter.name] = parsed_args[parameter.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run a job and write or display its result."""
    options = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    spark = build_session(
        options.job.__name__, dict(setting.split("=", 1) for setting in options.conf)
    )
    result = options.job(spark, **get_job_kwargs(options))
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2, default=str))
    elif options.result:
        write_folder(result, options.result)
    else:
        result.show()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _is_settings(parameter: inspect.Parameter) -> bool:
    return parameter.name in ("settings", "options")


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    """Add an option for a parameter, skipping types that cannot be parsed from a string, such as callables."""
    if isinstance(kind, UnionType):
        kind = typing.get_args(kind)[0]
    if kind is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        type_kwargs = {"nargs": "+", "type": _ARG_PARSERS[typing.get_args(kind)[0]]}
    elif kind in _ARG_PARSERS:
        type_kwargs = {"type": _ARG_PARSERS[kind]}
    else:
        return
    is_required = default is inspect.Parameter.empty
    default_kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)
