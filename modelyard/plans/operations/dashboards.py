"""Endpoint dashboard metrics: request volume, latency, errors and utilisation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.datasets.traffic import (
    IDLE_GAP,
    IS_CLIENT_ERROR,
    IS_SERVER_ERROR,
    load_distinct_requests,
    load_distinct_samples,
    summarise_periods,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import FIVE_MINUTES, MINUTE, period_start
from modelyard.operators.ordering import row_number, with_window_measures
from modelyard.operators.reshape import union_labelled
from modelyard.operators.sessions import (
    session_fragment_aggregates,
    merge_session_fragments,
)
from modelyard.session import materialise
from modelyard.sources.tables import read_table

__all__ = [
    "endpoint_dashboard",
    "latency_trend",
    "approx_latency_profile",
    "error_distribution",
    "cold_start_latency",
]

# SLA thresholds: target and warning latency in milliseconds, and the maximum error rate in percent.
TARGET_MS = 100
WARNING_MS = 200
MAX_ERROR_PCT = 5

# Sketch settings for the approximate profile: rank error is at most 0.05%, distinct count error about 0.8%.
PERCENTILE_ACCURACY = 2_000
DISTINCT_PRECISION = 14


def read_utilisation(
    spark: SparkSession, data_dir: str, period_length: timedelta
) -> DataFrame:
    """Return ``cpu_avg`` and ``memory_avg`` per ``endpoint_name`` and ``period_start``."""
    samples = load_distinct_samples(
        spark, data_dir, "endpoint_name", "cpu_pct", "memory_pct"
    )
    by_period = samples.groupBy(
        "endpoint_name", period_start("ts", period_length).alias("period_start")
    )
    return by_period.agg(
        *alias_columns(cpu_avg="avg(cpu_pct)", memory_avg="avg(memory_pct)")
    )


def endpoint_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's request volume, errors, latency, overhead and utilisation per minute.

    Together, these metrics distinguish a slow model from an overloaded instance. Metrics are aggregated across
    variants, percentiles are exact, and a minute is included if it has a request or a utilisation sample.
    """
    count_exprs = {
        "invocations": "count(*)",
        "requests_per_second": "count(*) / 60",
        "errors_4xx": f"count_if({IS_CLIENT_ERROR})",
        "errors_5xx": f"count_if({IS_SERVER_ERROR})",
    }
    timing_exprs = alias_columns(
        latency_avg="avg(latency_ms)",
        latency_max="max(latency_ms)",
        overhead_avg="avg(overhead_ms)",
        overhead_max="max(overhead_ms)",
    )
    percentiles = {
        "latency_ms": {"latency_p50": 0.5, "latency_p99": 0.99},
        "overhead_ms": {"overhead_p99": 0.99},
    }
    requests = read_table(spark, data_dir, "endpoint_requests")
    return (
        summarise_periods(
            requests, MINUTE, percentiles, *alias_columns(**count_exprs), *timing_exprs
        )
        .join(
            read_utilisation(spark, data_dir, MINUTE),
            ["endpoint_name", "period_start"],
            "full",
        )
        .fillna(0, list(count_exprs))
        .select(
            "endpoint_name",
            F.col("period_start").alias("minute_start"),
            *count_exprs,
            *[f"latency_{statistic}" for statistic in ("p50", "avg", "p99", "max")],
            *[f"overhead_{statistic}" for statistic in ("avg", "p99", "max")],
            "cpu_avg",
            "memory_avg",
        )
    )


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's latency per five-minute period, with its SLA band and recency rank (latest first).

    The band is based on the exact p99, because the mean hides the tail latency that callers notice. Requests with
    a null latency are excluded.
    """
    requests = read_table(spark, data_dir, "endpoint_requests").filter(
        "latency_ms is not null"
    )
    agg_exprs = alias_columns(
        requests="count(*)",
        avg_ms="avg(latency_ms)",
        slow_requests=f"count_if(latency_ms > {TARGET_MS})",
    )
    period_stats = summarise_periods(
        requests, FIVE_MINUTES, {"latency_ms": {"p99_ms": 0.99}}, *agg_exprs
    )
    p99 = F.col("p99_ms")
    trend_cols = alias_columns(
        p99_seconds=p99 / 1000,
        slow_requests="slow_requests",
        sla_band=F.when(p99 <= TARGET_MS, "ok")
        .when(p99 <= WARNING_MS, "over_target")
        .otherwise("warning"),
        # Each window partition has one row per period, regardless of request volume.
        recency=F.count("*").over(
            Window.partitionBy("endpoint_name").orderBy(F.desc("period_start"))
        ),
    )
    return period_stats.select(
        "endpoint_name", "period_start", "requests", "avg_ms", "p99_ms", *trend_cols
    )


def approx_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and distinct callers per endpoint and overall, using fixed-size sketches.

    Intended for request logs that are too large to sort. Request counts are exact, and each percentile is an
    observed latency rather than an interpolated value.
    """
    requests = load_distinct_requests(
        spark, data_dir, "endpoint_name", "latency_ms", "customer_id"
    )
    agg_exprs = alias_columns(
        requests="count(*)",
        measured="count(latency_ms)",
        levels=F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY),
        # Hash the IDs first because the HLL sketch ignores empty strings.
        sketch=F.hll_sketch_agg(
            F.expr("nvl2(customer_id, xxhash64(customer_id), null)"), DISTINCT_PRECISION
        ),
    )
    stats_by_scope = {
        "endpoint": requests.groupBy("endpoint_name").agg(*agg_exprs),
        "all": requests.agg(F.lit("*").alias("endpoint_name"), *agg_exprs),
    }
    estimate_cols = alias_columns(
        latency_p50="levels[0]",
        latency_p90="levels[1]",
        latency_p99="levels[2]",
        callers="hll_sketch_estimate(sketch)",
    )
    return union_labelled(stats_by_scope, "scope").select(
        "scope", "endpoint_name", "requests", "measured", *estimate_cols
    )


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the endpoints' client and server errors, and count the five-minute periods above ``MAX_ERROR_PCT``.

    Client errors indicate a problem with a caller, and server errors one with the endpoint. ``bad_periods``
    distinguishes error bursts from a steady background rate, and ``top_status`` is the most frequent status code.
    """
    period = period_start("ts", FIVE_MINUTES).alias("period_start")
    error_code = F.expr(
        f"if({IS_CLIENT_ERROR} or {IS_SERVER_ERROR}, status_code, null)"
    ).alias("error_code")
    requests = load_distinct_requests(
        spark, data_dir, "endpoint_name", period, error_code
    )
    counts = requests.groupBy("endpoint_name", "period_start", "error_code").count()

    # The windows below run on pre-aggregated data: one row per endpoint, period and error code.
    def count_requests_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("endpoint_name", *keys))

    window_cols = alias_columns(
        all_requests=count_requests_by(),
        code_requests=count_requests_by("error_code"),
        is_bad=100 * count_requests_by("period_start", "error_type")
        > MAX_ERROR_PCT * count_requests_by("period_start"),
    )
    agg_exprs = alias_columns(
        error_count="sum(count)",
        error_share="sum(count) / max(all_requests)",
        top_status="min_by(error_code, struct(-code_requests, error_code))",
        bad_periods="count(distinct if(is_bad, period_start, null))",
        rarity="-sum(count)",
    )
    classified_df = counts.withColumn(
        "error_type", F.expr("concat(error_code div 100, 'XX')")
    ).repartition("endpoint_name")
    by_error_type = (
        classified_df.select("*", *window_cols)
        .dropna(subset=["error_type"])
        .groupBy("endpoint_name", "error_type")
    )
    order_by = ["rarity", "endpoint_name", "error_type"]
    return with_window_measures(
        materialise(by_error_type.agg(*agg_exprs)),
        [],
        order_by,
        error_rank=row_number(),
    ).drop("rarity")


def cold_start_latency(
    spark: SparkSession, data_dir: str, idle_gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Compare cold-start and warm latency for each serverless endpoint.

    A cold start is the first request after an idle gap. ``slowdown``, the ratio of cold to warm mean latency, and
    the number of cold starts show whether an endpoint should be kept warm.
    """
    requests = load_distinct_requests(
        spark, data_dir, "endpoint_name", "variant_name", "ts", "latency_ms"
    )
    by_period = requests.filter("variant_name = 'serverless'").groupBy(
        "endpoint_name", period_start("ts", idle_gap)
    )
    fragments = by_period.agg(
        *session_fragment_aggregates("ts", "request_id", "latency_ms")
    )
    agg_exprs = alias_columns(
        cold_requests="count(*)",
        warm_requests="sum(requests - 1)",
        cold_avg_ms="avg(cold_latency)",
        warm_avg_ms="try_divide(sum(warm_latency_sum), sum(warm_measured))",
    )
    cold_avg = F.col("cold_avg_ms")
    warm_avg = F.col("warm_avg_ms")
    slowdown = F.when(warm_avg > 0, cold_avg / warm_avg).when(
        cold_avg.isNotNull() & warm_avg.isNotNull(), 0.0
    )
    sessions = merge_session_fragments(fragments, ["endpoint_name"], idle_gap)
    return (
        sessions.groupBy("endpoint_name")
        .agg(*agg_exprs)
        .withColumn("slowdown", slowdown)
    )
