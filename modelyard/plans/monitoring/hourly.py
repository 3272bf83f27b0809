"""Scheduled hourly monitors. If ``hour`` is omitted, they backfill all captured hours."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_FEATURES
from modelyard.datasets.traffic import parse_valid_requests
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import HOUR, period_start
from modelyard.operators.cleaning import once_each
from modelyard.operators.drift import ks_test_against_counts
from modelyard.operators.ordering import get_top_k_per_key
from modelyard.operators.reshape import melt
from modelyard.plans.monitoring.baselines import (
    MAX_MISSING_PCT,
    get_or_create_request_constraints,
)
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources.literals import create_literal_df
from modelyard.sources.tables import read_table
from modelyard.stores.baseline import Baseline
from modelyard.stores.hourly import HourlyReportStore, filter_to_hour

__all__ = [
    "hourly_constraint_monitor",
    "stored_violations",
    "newest_monitor_runs",
    "monitor_run_history",
    "hourly_drift_monitor",
]

ENDPOINT_HOUR_KEYS = ("endpoint_name", "hour_start")

_VIOLATIONS_SCHEMA = """endpoint_name string, hour_start timestamp_ntz, feature string, violation string,
                 offenders bigint, requests bigint"""
_RUNS_SCHEMA = "endpoint_name string, hour_start timestamp_ntz, requests bigint, has_violations boolean, status string"


def _read_hourly_feature_values(
    spark: SparkSession, data_dir: str, hour: datetime | None
) -> DataFrame:
    """Return one row per valid request and ``feature``, with its endpoint, hour and ``value``."""
    captured_df = filter_to_hour(
        read_table(spark, data_dir, "endpoint_requests"), "ts", hour
    )
    valid_df = parse_valid_requests(captured_df, "request_id", "endpoint_name", "ts")
    hour_start = period_start("ts", HOUR).alias("hour_start")
    requests = once_each(
        valid_df, ["request_id"], "endpoint_name", hour_start, *CHURN_FEATURES
    )
    return melt(requests, CHURN_FEATURES, ENDPOINT_HOUR_KEYS)


def hourly_constraint_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_folder: str | None = None,
    hour: datetime | None = None,
    post_process: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Check each endpoint's hourly requests against the baseline constraints, and return the violations.

    Saves the ``violations``, the feature ``statistics`` and the ``runs``. ``post_process`` can transform the
    violations before they are saved, for example to suppress a known one.
    """
    folder = resolve_work_folder(spark, "constraint-monitor", output)

    def build_reports() -> dict[str, DataFrame]:
        constraints = get_or_create_request_constraints(
            spark, data_dir, baseline_folder or f"{folder}/baseline"
        )
        return _check_constraints(
            _read_hourly_feature_values(spark, data_dir, hour),
            constraints,
            post_process,
        )

    return HourlyReportStore(spark, folder).publish(hour, build_reports)["violations"]


def _check_constraints(
    feature_values: DataFrame,
    constraints: DataFrame,
    post_process: Callable[[DataFrame], DataFrame] | None,
) -> dict[str, DataFrame]:
    # Small enough to broadcast: one row per feature.
    bounds = F.broadcast(
        constraints.selectExpr("feature", "min_value as lowest", "max_value as highest")
    )
    aggs = alias_columns(
        requests="count(*)",
        missing="count_if(value is null)",
        out_of_range="count_if(value < lowest or value > highest)",
        mean="avg(value)",
        std_dev="stddev_pop(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    values_with_bounds = feature_values.join(bounds, "feature", "left")
    statistics = materialise(
        values_with_bounds.groupBy(*ENDPOINT_HOUR_KEYS, "feature").agg(*aggs)
    )

    missing_violation_count = F.expr(
        f"if(100 * missing > {MAX_MISSING_PCT} * requests, missing, 0)"
    )
    counts = {"missing": missing_violation_count, "out_of_range": "out_of_range"}
    violations = melt(
        statistics, counts, [*ENDPOINT_HOUR_KEYS, "feature", "requests"], "violation"
    ).filter("value > 0")
    violations = violations.selectExpr(
        *ENDPOINT_HOUR_KEYS, "feature", "violation", "value as offenders", "requests"
    )
    if post_process:
        violations = materialise(post_process(violations))

    return {
        "violations": violations,
        "statistics": statistics,
        "runs": _summarise_runs(statistics, violations),
    }


def _summarise_runs(statistics: DataFrame, violations: DataFrame) -> DataFrame:
    grouped = statistics.unionByName(violations, allowMissingColumns=True).groupBy(
        *ENDPOINT_HOUR_KEYS
    )
    runs = grouped.agg(
        *alias_columns(requests="max(requests)", has_violations="count(violation) > 0")
    )
    return runs.withColumn(
        "status", F.expr("if(has_violations, 'CompletedWithViolations', 'Completed')")
    )


def stored_violations(spark: SparkSession, monitor_folder: str) -> DataFrame:
    """Read the current violations for every hour from the constraint monitor's ``output`` folder."""
    return HourlyReportStore(spark, monitor_folder).read(
        "violations", _VIOLATIONS_SCHEMA
    )


def newest_monitor_runs(
    spark: SparkSession, monitor_folder: str, max_runs: int = 10
) -> DataFrame:
    """List the latest ``max_runs`` runs per endpoint from the constraint monitor's ``output`` folder.

    An hour whose last run failed is listed as ``Failed``, with a null endpoint, until a later run covers it. A failed
    run over all hours also has a null hour.
    """
    store = HourlyReportStore(spark, monitor_folder)
    failed_runs = create_literal_df(
        spark,
        [(None, hour, None, None, "Failed") for hour in store.failed_hours()],
        _RUNS_SCHEMA,
    )
    runs = store.read("runs", _RUNS_SCHEMA).union(failed_runs)
    return get_top_k_per_key(
        runs,
        ["endpoint_name"],
        [F.desc_nulls_first("hour_start")],
        max_runs,
        rank="recency",
    )


def monitor_run_history(
    spark: SparkSession, data_dir: str, output: str | None = None, max_runs: int = 10
) -> DataFrame:
    """Backfill the constraint monitor, and list the latest ``max_runs`` runs per endpoint with their status.

    Intended as an on-call overview. A run covers one endpoint and one hour with valid requests, and
    ``recency`` 1 is the latest.
    """
    folder = resolve_work_folder(spark, "constraint-monitor", output)
    hourly_constraint_monitor(spark, data_dir, folder)
    return newest_monitor_runs(spark, folder, max_runs)


def hourly_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hour: datetime | None = None,
    baseline_folder: str | None = None,
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each endpoint's hourly features against the training data, and save ``drift``.

    The test detects any change in distribution, even if the mean is unchanged. A feature is flagged as ``drifted``
    if the KS statistic is large or statistically significant. The training distribution is computed once and saved
    in the baseline, so later runs do not rescan the training data.
    """
    folder = resolve_work_folder(spark, "drift-monitor", output)
    baseline = Baseline(spark, baseline_folder or f"{folder}/baseline")

    def build_reports() -> dict[str, DataFrame]:
        if not baseline.has_distribution():
            baseline.save_distribution(
                read_table(spark, data_dir, "subscribers"), CHURN_FEATURES
            )
        feature_values = _read_hourly_feature_values(spark, data_dir, hour)
        return {
            "drift": materialise(
                ks_test_against_counts(
                    feature_values, baseline.distribution(), ENDPOINT_HOUR_KEYS
                )
            )
        }

    return HourlyReportStore(spark, folder).publish(hour, build_reports)["drift"]
