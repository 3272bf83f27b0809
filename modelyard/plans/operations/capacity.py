"""Endpoint capacity planning: autoscaling, instance counts and instance types."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.datasets.traffic import (
    IS_SUCCESS,
    VARIANT_KEYS,
    load_distinct_requests,
    load_distinct_samples,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import band_lookup
from modelyard.functions.temporal import (
    HOUR,
    MINUTE,
    as_instant,
    is_peak_hour,
    period_start,
    seconds_between,
)
from modelyard.operators.alarms import find_alarm_periods, apply_cooldown
from modelyard.operators.ordering import (
    running_sum,
    with_window_measures,
    get_top_k_per_key,
)
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.operators.reshape import stack_rows
from modelyard.session import materialise
from modelyard.sources.tables import read_table

__all__ = [
    "instance_load",
    "step_scaling_actions",
    "capacity_plan",
    "serverless_concurrency",
    "load_test_phases",
    "instance_recommendation",
]

# Invocations per instance per minute: the autoscaling target and the step scaling threshold.
TARGET_LOAD = 70
STEP_THRESHOLD = 100
# Step scaling policy: breaching minutes needed to trigger it, instances to add by excess load, and the cooldown.
STEP_MINUTES = 2
STEP_BANDS = {1: (0, 50), 2: (50, math.inf)}
STEP_COOLDOWN = timedelta(seconds=120)

# Scheduled (min, max) instance counts, and the concurrency limit of a serverless endpoint.
PEAK_INSTANCES = (3, 4)
OFF_PEAK_INSTANCES = (1, 2)
MAX_CONCURRENCY = 5

# Utilisation percentages below which an instance type is oversized, and above which it is undersized.
IDLE_PCT = 20
BUSY_PCT = 80

# Load test phase boundaries, in seconds from the start of the test.
LOAD_PHASES = {"ramp_up": (0, 600), "sustain": (600, 1800), "spike": (1800, 2100)}


def instance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's hourly load and utilisation per instance, with a peak flag and sizing recommendation.

    ``sizing`` is ``upgrade`` if CPU or memory is above ``BUSY_PCT`` and ``downsize`` if both are below ``IDLE_PCT``.
    ``over_target`` flags the hours that needed scaling out rather than scaling up.
    """
    samples = load_distinct_samples(
        spark, data_dir, *VARIANT_KEYS, "invocation_count", "cpu_pct", "memory_pct"
    )
    agg_exprs = alias_columns(
        instances="count(distinct instance_id)",
        load_per_instance="avg(invocation_count)",
        cpu_avg="avg(cpu_pct)",
        memory_avg="avg(memory_pct)",
    )
    cpu = F.col("cpu_avg")
    memory = F.col("memory_avg")
    is_busy = (cpu > BUSY_PCT) | (memory > BUSY_PCT)
    is_idle = (cpu < IDLE_PCT) & (memory < IDLE_PCT)
    sizing_cols = alias_columns(
        over_target=F.col("load_per_instance") > TARGET_LOAD,
        sizing=F.when(is_busy, "upgrade").when(is_idle, "downsize").otherwise("keep"),
        is_peak=is_peak_hour("hour_start"),
    )
    return (
        samples.groupBy(*VARIANT_KEYS, period_start("ts", HOUR).alias("hour_start"))
        .agg(*agg_exprs)
        .select("*", *sizing_cols)
    )


def step_scaling_actions(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STEP_THRESHOLD,
    cooldown: timedelta = STEP_COOLDOWN,
) -> DataFrame:
    """Return the scale-out actions that the step scaling policy would trigger, after applying its cooldown.

    Backtesting on historical load shows how often a policy would trigger before it is enabled. Two consecutive
    minutes above the threshold add one or two instances, depending on the excess load.
    """
    samples = load_distinct_samples(spark, data_dir, *VARIANT_KEYS, "invocation_count")
    by_minute = samples.groupBy(
        *VARIANT_KEYS, period_start("ts", MINUTE).alias("period_start")
    )
    breaches = by_minute.agg(
        *alias_columns(instance_load="avg(invocation_count)")
    ).filter(F.col("instance_load") > threshold)
    action_cols = alias_columns(
        action_at=F.col("period_start") + F.lit(MINUTE),
        instance_load="instance_load",
        add_instances=band_lookup(F.col("instance_load") - threshold, STEP_BANDS),
    )
    candidate_actions = find_alarm_periods(
        breaches, VARIANT_KEYS, MINUTE, STEP_MINUTES
    ).select(*VARIANT_KEYS, *action_cols)
    return apply_cooldown(
        candidate_actions, VARIANT_KEYS, "action_at", F.lit(cooldown.total_seconds())
    )


def capacity_plan(
    spark: SparkSession, data_dir: str, target_load: float = TARGET_LOAD
) -> DataFrame:
    """Return the hourly instance count each variant needed to meet the target load, with the scheduled limits.

    ``short_minutes`` counts the minutes in which the required instance count exceeded the scheduled maximum.
    """
    samples = load_distinct_samples(
        spark, data_dir, *VARIANT_KEYS, "invocation_count"
    ).dropna(subset=["invocation_count"])
    by_minute = samples.groupBy(
        *VARIANT_KEYS, period_start("ts", MINUTE).alias("minute_start")
    )
    calls = F.sum("invocation_count")
    demand = by_minute.agg(
        *alias_columns(calls=calls, needed=F.ceil(calls / target_load))
    )
    min_instances, max_instances = (
        F.when(is_peak_hour("minute_start"), peak_limit).otherwise(off_peak_limit)
        for peak_limit, off_peak_limit in zip(PEAK_INSTANCES, OFF_PEAK_INSTANCES)
    )
    schedule_cols = alias_columns(
        hour_start=period_start("minute_start", HOUR),
        min_instances=min_instances,
        max_instances=max_instances,
    )
    agg_exprs = alias_columns(
        peak_calls="max(calls)",
        needed_instances="max(needed)",
        planned_instances="least(greatest(max(needed), min_instances), max_instances)",
        short_minutes="count_if(needed > max_instances)",
    )
    by_hour = demand.select("*", *schedule_cols).groupBy(
        *VARIANT_KEYS, "hour_start", "min_instances", "max_instances"
    )
    return by_hour.agg(*agg_exprs)


def serverless_concurrency(
    spark: SparkSession, data_dir: str, max_concurrency: int = MAX_CONCURRENCY
) -> DataFrame:
    """Compare each serverless endpoint's hourly peak concurrency with its limit.

    A request is in flight for its latency plus overhead, with a minimum of one microsecond. ``over_limit`` counts
    the requests that arrived when the limit had already been reached.
    """
    requests = load_distinct_requests(
        spark, data_dir, *VARIANT_KEYS, "ts", "latency_ms", "overhead_ms"
    )
    duration_us = F.expr(
        "greatest(floor(1000 * (coalesce(latency_ms, 0) + coalesce(overhead_ms, 0)) + 0.5D), 1)"
    )
    start_us = F.unix_micros(as_instant("ts"))
    start_and_end = stack_rows(
        [(start_us, F.lit(1)), (F.try_add(start_us, duration_us), F.lit(-1))],
        "at",
        "change",
    )
    events = requests.filter("variant_name = 'serverless'").select(
        "endpoint_name", "request_id", "ts", start_and_end
    )
    # On timestamp ties, end events sort before start events.
    order_by = ["at", "change", "request_id"]
    concurrency = with_window_measures(
        materialise(events.dropna()),
        ["endpoint_name"],
        order_by,
        in_flight=running_sum("change"),
    )
    agg_exprs = alias_columns(
        requests="count(*)",
        peak_concurrency="max(in_flight)",
        over_limit=f"count_if(in_flight > {max_concurrency})",
    )
    by_hour = concurrency.filter("change = 1").groupBy(
        "endpoint_name", period_start("ts", HOUR).alias("hour_start")
    )
    return by_hour.agg(*agg_exprs)


def load_test_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise latency, failures and throughput in each phase of each load test.

    An instance type that handles sustained load may still fail during the spike. Latency and throughput use
    successful probes only; probes sent before or after the test are labelled ``outside``.
    """
    phase = F.coalesce(
        band_lookup(seconds_between("started_at", "sent_at"), LOAD_PHASES),
        F.lit("outside"),
    )
    probes = read_table(spark, data_dir, "load_probes").withColumns(
        {"phase": phase, "latency_ms": F.expr(f"if({IS_SUCCESS}, latency_ms, null)")}
    )
    group_keys = ["test_id", "instance_type", "phase"]
    percentiles = {"latency_p50": 0.5, "latency_p99": 0.99}
    count_exprs = alias_columns(probes="count(*)", successes=f"count_if({IS_SUCCESS})")
    phase_stats = aggregate_with_percentiles(
        probes, group_keys, {"latency_ms": percentiles}, *count_exprs
    )
    phase_seconds = F.coalesce(
        *[
            F.when(F.col("phase") == name, end - start)
            for name, (start, end) in LOAD_PHASES.items()
        ]
    )
    throughput = (F.col("successes") / phase_seconds).alias("successes_per_second")
    return phase_stats.select(
        *group_keys,
        "probes",
        *alias_columns(failures="probes - successes"),
        *percentiles,
        throughput,
    )


def instance_recommendation(
    spark: SparkSession,
    data_dir: str,
    max_p99_seconds: float = 0.05,
    min_per_minute: int = 10,
    top_k: int = 5,
) -> DataFrame:
    """List each load test's cheapest instance types and recommend the first to meet latency and throughput targets.

    Hourly price alone is misleading because a larger instance serves more calls, so types are ranked by cost per
    thousand calls at their peak per-minute throughput. A test may have no recommendation.
    """
    group_keys = ["test_id", "instance_type"]
    probes = read_table(spark, data_dir, "load_probes").filter(IS_SUCCESS)
    latency_stats = aggregate_with_percentiles(
        probes,
        group_keys,
        {"latency_ms": {"p99_ms": 0.99}},
        *alias_columns(cost="max(hourly_cost)"),
    )
    minute_counts = probes.groupBy(*group_keys, period_start("sent_at", MINUTE)).count()
    candidates = latency_stats.join(
        minute_counts.groupBy(*group_keys).agg(
            *alias_columns(peak_per_minute="max(count)")
        ),
        group_keys,
    ).select(
        "*",
        *alias_columns(
            p99_seconds="p99_ms / 1000",
            cost_per_1k="1000 * cost / (60 * peak_per_minute)",
        ),
    )
    order_by = [F.round("cost_per_1k", 6).asc_nulls_last(), "instance_type"]
    cheapest = get_top_k_per_key(
        candidates, ["test_id"], order_by, top_k, rank="cost_rank"
    )

    meets_targets = (F.col("p99_seconds") < max_p99_seconds) & (
        F.col("peak_per_minute") >= min_per_minute
    )
    best_eligible_rank = F.min(
        F.when(meets_targets & F.isnotnull("cost"), F.col("cost_rank"))
    ).over(Window.partitionBy("test_id"))
    is_recommended = F.col("cost_rank").eqNullSafe(best_eligible_rank).alias("is_pick")
    return cheapest.select(
        *group_keys,
        "cost_rank",
        "p99_seconds",
        "peak_per_minute",
        "cost_per_1k",
        is_recommended,
    )
