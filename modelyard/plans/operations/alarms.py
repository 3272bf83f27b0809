"""Find the periods when endpoints were, or should have been, in an alarm state."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.traffic import IS_SERVER_ERROR, summarise_periods
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import FIVE_MINUTES, period_start
from modelyard.operators.alarms import find_breach_runs, find_inactive_runs
from modelyard.operators.reshape import stack_rows, union_all
from modelyard.plans.operations.dashboards import read_utilisation
from modelyard.sources.tables import read_table

__all__ = ["endpoint_alarms", "zero_traffic_alarm"]


class Alarm(NamedTuple):
    """A rule that fires when ``statistic`` exceeds ``threshold`` for ``periods`` consecutive five-minute periods."""

    statistic: str
    threshold: float
    periods: int


# Alarm rules applied to every endpoint.
ENDPOINT_ALARMS = {
    "high_latency": Alarm("latency_p99", 1000, 2),
    "high_errors": Alarm("server_errors", 50, 1),
    "high_cpu": Alarm("cpu_avg", 80, 2),
    "high_memory": Alarm("memory_avg", 85, 2),
}
MISSING_DATA_PERIODS = 3


def endpoint_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's incidents of high latency, server errors, CPU usage and memory usage.

    Consecutive breaching periods are merged, so a long incident produces one row rather than many alerts.
    ``fired_at`` is when the breach reached the required number of periods. A period without data ends the incident.
    """
    traffic = summarise_periods(
        read_table(spark, data_dir, "endpoint_requests"),
        FIVE_MINUTES,
        {"latency_ms": {"latency_p99": 0.99}},
        *alias_columns(server_errors=f"double(count_if({IS_SERVER_ERROR}))"),
    )
    checks = [
        (
            F.lit(name),
            F.col(alarm.statistic),
            F.lit(float(alarm.threshold)),
            F.lit(alarm.periods),
        )
        for name, alarm in ENDPOINT_ALARMS.items()
    ]
    breaches = (
        union_all(traffic, read_utilisation(spark, data_dir, FIVE_MINUTES))
        .select(
            "endpoint_name",
            "period_start",
            stack_rows(checks, "alarm", "value", "threshold", "needed"),
        )
        .filter("value > threshold")
    )
    runs = find_breach_runs(
        breaches,
        ["endpoint_name", "alarm", "needed"],
        FIVE_MINUTES,
        *alias_columns(peak="max(value)"),
    )
    fired_at = (F.col("run_start") + F.col("needed") * F.lit(FIVE_MINUTES)).alias(
        "fired_at"
    )
    return runs.filter("periods >= needed").select(
        "endpoint_name", "alarm", "run_start", fired_at, "periods", "peak"
    )


def zero_traffic_alarm(
    spark: SparkSession, data_dir: str, min_inactive_periods: int = MISSING_DATA_PERIODS
) -> DataFrame:
    """Find the intervals in which an endpoint received no requests, by default for 15 minutes or more.

    An unreachable endpoint reports no errors, so it can only be detected by its lack of traffic. An interval that
    extends to the end of the data is flagged as ``ongoing``.
    """
    period = period_start("ts", FIVE_MINUTES).alias("period_start")
    active_periods = (
        read_table(spark, data_dir, "endpoint_requests")
        .select("endpoint_name", period)
        .distinct()
    )
    return find_inactive_runs(
        active_periods, ["endpoint_name"], FIVE_MINUTES, min_inactive_periods
    )
