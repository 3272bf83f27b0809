"""Monitoring reports stored as JSON and partitioned by hour. Rerunning an hour replaces its results."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.temporal import (
    HOUR,
    hour_label,
    to_naive_utc,
    timestamp_literal,
)
from modelyard.session import run_concurrently
from modelyard.sources.formats import to_schema, write_folder
from modelyard.stores.journal import StepAttempt, CommitLog

_ALL_HOURS = "all-hours"


def filter_to_hour(
    df: DataFrame, timestamp_column: str, hour: datetime | None
) -> DataFrame:
    """Filter to the clock hour containing ``hour``, if given. The predicate is pushed down to the file scan."""
    if hour is None:
        return df
    start = to_naive_utc(hour).replace(minute=0, second=0, microsecond=0)
    return df.filter(
        (F.col(timestamp_column) >= timestamp_literal(start))
        & (F.col(timestamp_column) < timestamp_literal(start + HOUR))
    )


class HourlyReportStore:
    """Reports from single-hour and full runs. Each hour's results come from the latest successful run covering it.

    Unlike a partition overwrite, a rerun also clears an hour that no longer has any findings, and a failed run
    leaves the previous results intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._journal = CommitLog(spark, folder)

    def publish(
        self, hour: datetime | None, monitor: Callable[[], Mapping[str, DataFrame]]
    ) -> Mapping[str, DataFrame]:
        """Run a monitor for ``hour`` (all hours if ``None``), then save and return its reports. Each needs ``hour_start``."""
        reports = {}

        def write_report(name: str, attempt: StepAttempt) -> None:
            with_hour_df = reports[name].withColumn("hour", hour_label("hour_start"))
            write_folder(
                with_hour_df, attempt.path(name), "json", partition_by=["hour"]
            )

        def compute_and_write_reports(attempt: StepAttempt) -> dict:
            reports.update(monitor())
            run_concurrently(
                self.spark, [partial(write_report, name, attempt) for name in reports]
            )
            return {name: attempt.path(name) for name in reports}

        self._journal.run(
            _ALL_HOURS if hour is None else f"{to_naive_utc(hour):%Y-%m-%dT%H}",
            compute_and_write_reports,
        )
        return reports

    def failed_hours(self) -> list[datetime | None]:
        """Return the hours whose latest run failed. ``None`` represents a full run over all hours."""
        last_success_by_step = {
            attempt.step: attempt.name for attempt in self._journal.finished()
        }
        failed_steps = {
            attempt.step
            for attempt in self._journal.failed()
            if attempt.name
            > max(
                last_success_by_step.get(attempt.step, ""),
                last_success_by_step.get(_ALL_HOURS, ""),
            )
        }
        return [
            None if step == _ALL_HOURS else datetime.fromisoformat(step)
            for step in sorted(failed_steps)
        ]

    def read(self, report_name: str, schema: StructType | str) -> DataFrame:
        """Read a report, taking each hour's rows from the latest successful run that covered it."""
        latest_attempts = {}
        for attempt in self._journal.finished():
            latest_attempts = {} if attempt.step == _ALL_HOURS else latest_attempts
            latest_attempts[attempt.step] = attempt
        rerun_attempts = [
            attempt for step, attempt in latest_attempts.items() if step != _ALL_HOURS
        ]
        is_from_rerun = F.col("attempt").isin(
            [attempt.name for attempt in rerun_attempts]
        )
        is_rerun_hour = F.col("hour").isin([attempt.step for attempt in rerun_attempts])
        stored_schema = StructType([*to_schema(schema)]).add("hour", "string")
        report_df = self._journal.read(
            report_name, stored_schema, latest_attempts.values(), "json"
        )
        return report_df.filter(is_from_rerun | ~is_rerun_hour).drop("hour", "attempt")
