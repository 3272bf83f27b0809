"""A commit log of completed job steps, which makes a job safe to interrupt and rerun."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.sources import files
from modelyard.sources.formats import to_schema
from modelyard.sources.literals import create_empty_df

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class StepAttempt:
    """A single attempt to run a step. Attempts sort by start time."""

    name: str
    step: str
    folder: str

    def path(self, output_name: str) -> str:
        """Return this attempt's partition path for the given output."""
        return f"{self.folder}/{output_name}/attempt={self.name}"


class CommitLog:
    """A log of step attempts. Each writes to its own partitions and is committed once its record is in ``finished``.

    Uncommitted output from an interrupted attempt is never read, so retries need no cleanup.
    Assumes a single writer per step at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> list[StepAttempt]:
        """Return the committed attempts, oldest first, using one folder listing and no file reads."""
        return self._attempts("finished")

    def failed(self) -> list[StepAttempt]:
        """Return the attempts that raised an error, oldest first."""
        return self._attempts("failed")

    def run(
        self, step: str, step_fn: Callable[[StepAttempt], dict | None]
    ) -> StepAttempt:
        """Run ``step_fn`` and record its status, along with the ``outputs`` it returns or the error it raises."""
        attempt = StepAttempt(files.generate_unique_name(), step, self.folder)
        try:
            outputs = step_fn(attempt)
        except Exception as error:
            files.write_report(
                self.spark,
                self._record("failed", attempt),
                status="Failed",
                error=repr(error),
            )
            raise
        files.write_report(
            self.spark,
            self._record("finished", attempt),
            status="Succeeded",
            outputs=outputs or {},
        )
        return attempt

    def run_once(
        self, step: str, step_fn: Callable[[StepAttempt], dict | None]
    ) -> StepAttempt:
        """Run the step, or return its committed attempt if it has already succeeded."""
        for attempt in self.finished():
            if attempt.step == step:
                log.info("step %s in %s has finished already", step, self.folder)
                return attempt
        return self.run(step, step_fn)

    def outputs(self, attempt: StepAttempt) -> dict:
        """Return the outputs recorded for a committed attempt."""
        return files.read_json(self.spark, self._record("finished", attempt), "outputs")

    def read(
        self,
        output_name: str,
        schema: StructType | str,
        attempts: Iterable[StepAttempt] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read an output of the given attempts (all committed ones by default), including the ``attempt`` column."""
        schema = StructType([*to_schema(schema)]).add("attempt", "string")
        paths = [
            attempt.path(output_name)
            for attempt in (self.finished() if attempts is None else attempts)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{output_name}"
        )
        return reader.load(paths, file_format).select(*schema.names)

    def _attempts(self, status: str) -> list[StepAttempt]:
        file_names = files.list_folder(self.spark, f"{self.folder}/{status}")
        step_attempt_pairs = [
            file_name.removesuffix(".json").split("@") for file_name in file_names
        ]
        return sorted(
            StepAttempt(name, unquote(step), self.folder)
            for step, name in step_attempt_pairs
        )

    def _record(self, status: str, attempt: StepAttempt) -> str:
        return (
            f"{self.folder}/{status}/{quote(attempt.step, safe='')}@{attempt.name}.json"
        )
