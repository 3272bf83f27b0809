"""Live metrics for the request stream. Late requests update their original event-time window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_FEATURES
from modelyard.datasets.traffic import (
    IDLE_GAP,
    IS_CLIENT_ERROR,
    IS_SERVER_ERROR,
    VARIANT_KEYS,
    parse_valid_requests,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.statistics import SIGNIFICANT_Z
from modelyard.functions.temporal import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
)
from modelyard.operators.reshape import melt
from modelyard.operators.sessions import (
    session_fragment_aggregates,
    merge_session_fragments,
)
from modelyard.plans.monitoring.baselines import (
    MAX_MISSING_PCT,
    get_or_create_request_constraints,
)
from modelyard.plans.operations.dashboards import MAX_ERROR_PCT
from modelyard.session import resolve_work_folder
from modelyard.streaming.live_table import LiveTable
from modelyard.streaming.running import (
    EVENT_TIME_COLUMN,
    StreamOptions,
    aggregate_time_windows,
)

__all__ = [
    "stream_endpoint_metrics",
    "stream_sliding_error_rate",
    "stream_idle_sessions",
    "stream_late_requests",
    "stream_drift_monitor",
]

MAX_LOG_DELAY = timedelta(seconds=600)
# Limits the rank error of the approximate 99th percentile to 0.1%.
PERCENTILE_ACCURACY = 1_000


def _deduplicate_requests(
    source: DataFrame, options: StreamOptions, *columns: str, clock: str = "ts"
) -> DataFrame:
    """Return deduplicated requests with their event time, endpoint and the given columns."""
    return options.once_each(
        source.select("request_id", "ts", "endpoint_name", *columns),
        "request_id",
        clock,
    )


def stream_endpoint_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain per-minute request, error and latency metrics for each variant.

    This feeds the live dashboard. All metrics are exact except ``latency_p99``, which uses a quantile sketch to keep
    the state small for high-traffic minutes.
    """
    folder = resolve_work_folder(spark, "live-metrics", output)
    source = options.read(spark, data_dir, "endpoint_requests")
    aggregates = alias_columns(
        invocations="count(*)",
        errors_4xx=f"count_if({IS_CLIENT_ERROR})",
        errors_5xx=f"count_if({IS_SERVER_ERROR})",
        latency_avg="avg(latency_ms)",
        latency_max="max(latency_ms)",
        latency_p99=F.percentile_approx("latency_ms", 0.99, PERCENTILE_ACCURACY),
    )
    requests = _deduplicate_requests(
        source, options, "variant_name", "status_code", "latency_ms"
    )
    metrics = aggregate_time_windows(
        requests, VARIANT_KEYS, MINUTE, *aggregates
    ).withColumnRenamed("period_start", "minute_start")
    table = LiveTable(f"{folder}/metrics", metrics, [*VARIANT_KEYS, "minute_start"])
    options.run(spark, folder, {"metrics": table.follow(metrics)}, source)
    return table.read()


def stream_sliding_error_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each endpoint's server error rate over ten-minute windows that slide every five minutes.

    Sliding windows catch error bursts that a tumbling window boundary would split. A window is ``breaching`` if
    more than 5% of its requests failed.
    """
    folder = resolve_work_folder(spark, "live-error-rates", output)
    window_duration = 2 * FIVE_MINUTES
    source = options.read(spark, data_dir, "endpoint_requests")
    requests = _deduplicate_requests(source, options, "status_code")
    counts = alias_columns(requests="count(*)", errors=f"count_if({IS_SERVER_ERROR})")
    error_rates = aggregate_time_windows(
        requests, ["endpoint_name"], window_duration, *counts, every=FIVE_MINUTES
    ).select(
        "endpoint_name",
        *alias_columns(
            window_start="period_start",
            window_end=F.col("period_start") + F.lit(window_duration),
        ),
        "requests",
        "errors",
        *alias_columns(
            error_rate="errors / requests",
            breaching=f"100 * errors > {MAX_ERROR_PCT} * requests",
        ),
    )
    table = LiveTable(
        f"{folder}/error_rates", error_rates, ["endpoint_name", "window_start"]
    )
    options.run(spark, folder, {"error_rates": table.follow(error_rates)}, source)
    return table.read()


def stream_idle_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_gap: timedelta = IDLE_GAP,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Group each serverless endpoint's requests into warm sessions separated by idle gaps.

    Spark's session windows would send all of an endpoint's requests to one task and would not emit open sessions.
    The stream instead maintains session fragments that are merged on read, so a late request can bridge two sessions.
    """
    folder = resolve_work_folder(spark, "live-spells", output)
    source = options.read(spark, data_dir, "endpoint_requests")
    serverless = source.filter("variant_name = 'serverless'").select(
        "request_id", "ts", "endpoint_name", "latency_ms"
    )
    aggregates = session_fragment_aggregates("ts", "request_id", "latency_ms")
    fragments = aggregate_time_windows(
        options.once_each(serverless, "request_id"),
        ["endpoint_name"],
        idle_gap,
        *aggregates,
    )
    table = LiveTable(
        f"{folder}/fragments", fragments, ["endpoint_name", "period_start"]
    )
    options.run(spark, folder, {"fragments": table.follow(fragments)}, source)

    latencies = alias_columns(
        cold_latency_ms="cold_latency",
        warm_avg_ms="try_divide(warm_latency_sum, warm_measured)",
    )
    sessions = merge_session_fragments(table.read(), ["endpoint_name"], idle_gap)
    return sessions.select(
        "endpoint_name", "first_ts", "last_ts", "requests", *latencies
    )


def stream_late_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay: timedelta = MAX_LOG_DELAY,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Write late requests to the ``late`` side output, and count late and on-time requests per endpoint and hour.

    The late share indicates how reliable the live metrics are. Lateness is based on ``logged_at`` minus ``ts`` rather
    than arrival time, so classification is deterministic on replay. Any watermark (``horizon``) applies to
    ``logged_at`` here, so it bounds the state without dropping the late requests being counted.
    """
    folder = resolve_work_folder(spark, "late-requests", output)
    delay = seconds_between("ts", "logged_at")
    is_late = delay > max_delay.total_seconds()
    on_time_latency = F.when(~is_late, F.col("latency_ms"))
    aggregates = alias_columns(
        on_time=F.count_if(~is_late),
        late=F.count_if(is_late),
        max_delay=F.max(delay),
        total_ms=F.sum(on_time_latency),
        measured=F.count(on_time_latency),
    )
    source = options.read(spark, data_dir, "endpoint_requests")
    group_keys = ["endpoint_name", "hour_start"]
    requests = _deduplicate_requests(
        source, options, "logged_at", "latency_ms", clock="logged_at"
    )
    # Each request hour has one partial aggregate per hour in which its requests were logged.
    partials = aggregate_time_windows(
        requests.withColumn("hour_start", period_start("ts", HOUR)),
        group_keys,
        HOUR,
        *aggregates,
    )
    table = LiveTable(f"{folder}/counts", partials, [*group_keys, "period_start"])

    late_requests = options.once_each(
        source.filter(is_late), "request_id", clock="logged_at"
    )
    late_writer = (
        late_requests.drop(EVENT_TIME_COLUMN)
        .writeStream.format("parquet")
        .option("path", f"{folder}/late")
    )
    options.run(
        spark,
        folder,
        {"counts": table.follow(partials), "late": late_writer},
        source,
        clock="logged_at",
    )
    totals = alias_columns(
        on_time="sum(on_time)",
        late="sum(late)",
        late_share="sum(late) / sum(on_time + late)",
        max_delay_seconds="max(max_delay)",
        on_time_avg_ms="try_divide(sum(total_ms), sum(measured))",
    )
    return table.read().groupBy(*group_keys).agg(*totals)


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_folder: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Compare each endpoint's hourly feature statistics with a fixed baseline, flagging drift and missing values.

    Drift is reported while the hour is still in progress. ``z`` is the difference between the hourly mean and the
    baseline mean, in standard errors.
    """
    folder = resolve_work_folder(spark, "live-drift", output)
    constraints = get_or_create_request_constraints(
        spark, data_dir, baseline_folder or f"{folder}/baseline"
    )
    source = options.read(spark, data_dir, "endpoint_requests")
    requests = options.once_each(
        parse_valid_requests(source, "request_id", "ts", "endpoint_name"), "request_id"
    )
    feature_values = melt(
        requests, CHURN_FEATURES, ["endpoint_name", EVENT_TIME_COLUMN]
    )
    aggregates = alias_columns(
        n="count(value)", missing="count_if(value is null)", current_mean="avg(value)"
    )
    hourly_drift = (
        aggregate_time_windows(
            feature_values, ["endpoint_name", "feature"], HOUR, *aggregates
        )
        # Safe to broadcast: the constraints have one row per feature.
        .join(F.broadcast(constraints), "feature", "left").selectExpr(
            "endpoint_name",
            "period_start as hour_start",
            "feature",
            "n",
            "missing",
            "current_mean",
            "try_divide((current_mean - mean) * sqrt(n), std_dev) as z",
            f"(abs(z) > {SIGNIFICANT_Z}) is true or 100 * missing > {MAX_MISSING_PCT} * (n + missing) as drifted",
        )
    )
    table = LiveTable(
        f"{folder}/drift", hourly_drift, ["endpoint_name", "hour_start", "feature"]
    )
    options.run(spark, folder, {"drift": table.follow(hourly_drift)}, source)
    return table.read()
