"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from modelyard.session import ROWS_PER_TASK_KEY, build_session
from modelyard.sources.literals import create_literal_df
from tests.tables import make_dirty_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("tests", settings)


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(medium_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the medium tables, adding nulls, duplicates and skew (a third of the rows share one key)."""
    return make_dirty_tables(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that any group of more than a few rows is too large for one task."""
    spark.conf.set(ROWS_PER_TASK_KEY, "4")
    yield
    spark.conf.unset(ROWS_PER_TASK_KEY)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def deliver(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a helper that appends one file of rows to each named input table and returns the data directory."""

    def append_rows(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            write_table(tmp_path / "data", name, rows)
        return str(tmp_path / "data")

    return append_rows


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
