"""Alarm states and scaling signals.

Both depend on the order of a variant's periods, so one late row can change or retract subsequent signals. Each job
therefore keeps a table of per-period statistics, and recomputes a variant's signals from the earliest period
affected by a batch.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.traffic import VARIANT_KEYS
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import (
    FIVE_MINUTES,
    MINUTE,
    timestamp_literal,
    period_start,
)
from modelyard.operators.alarms import apply_cooldown, find_state_changes
from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.plans.operations.capacity import TARGET_LOAD
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources.formats import append_folder, read_folder
from modelyard.sources.literals import create_empty_df
from modelyard.streaming.live_table import LiveTable
from modelyard.streaming.running import StreamOptions, aggregate_time_windows

__all__ = ["stream_alarm_states", "stream_scaling_cooldown"]

# A variant's alarm fires when its p99 latency exceeds ALARM_P99_MS for ALARM_PERIODS consecutive periods.
ALARM_P99_MS = 500
ALARM_PERIODS = 2

# Minimum time after any signal before the next one can be emitted, keyed by the next signal's direction.
COOLDOWNS = {"scale_out": timedelta(seconds=60), "scale_in": timedelta(seconds=300)}

PERIOD_KEYS = (*VARIANT_KEYS, "period_start")
_PERIOD_SCHEMA = "endpoint_name string, variant_name string, period_start timestamp_ntz"


def detect_latency_alarm_transitions(percentiles: DataFrame) -> DataFrame:
    """Return each variant's alarm state transitions, given its ``p99_ms`` per period."""
    return find_state_changes(
        percentiles, VARIANT_KEYS, FIVE_MINUTES, "p99_ms", ALARM_P99_MS, ALARM_PERIODS
    )


def compute_candidate_signals(loads: DataFrame) -> DataFrame:
    """Return a candidate scaling signal for each minute whose ``instance_load`` differs from the target."""
    signal_columns = alias_columns(
        signal_at=F.col("period_start") + F.lit(MINUTE),
        direction=F.when(F.col("instance_load") > TARGET_LOAD, "scale_out").otherwise(
            "scale_in"
        ),
    )
    return loads.filter(F.col("instance_load") != TARGET_LOAD).select(
        *VARIANT_KEYS, *signal_columns, "instance_load"
    )


def apply_cooldowns(candidates: DataFrame) -> DataFrame:
    """Drop candidate signals that fall within the cooldown for their direction."""
    seconds = [
        F.when(F.col("direction") == name, cooldown.total_seconds())
        for name, cooldown in COOLDOWNS.items()
    ]
    return apply_cooldown(candidates, VARIANT_KEYS, "signal_at", F.coalesce(*seconds))


class RecomputeScope:
    """The variants affected by a batch, each with its earliest affected period as the recompute start time."""

    def __init__(self, periods: DataFrame):
        # This is only joined to tables with one row per variant and period, so the join keys are not skewed.
        self._starts = broadcast_if_small(
            periods.groupBy(*VARIANT_KEYS).agg(F.min("period_start").alias("since"))
        )
        self.earliest = self._starts.agg(F.min("since")).first()[0]

    def since(
        self, df: DataFrame, time_column: str, lookback: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return each affected variant's rows from ``lookback`` before its start time, which is added as ``since``."""
        # Only the filter on the global earliest start is pushed down to the file scan.
        recent = df.filter(
            F.col(time_column) >= timestamp_literal(self.earliest - lookback)
        ).join(self._starts, list(VARIANT_KEYS))
        return recent.filter(F.col(time_column) >= F.col("since") - F.lit(lookback))

    def after(self, time_column: str) -> Callable[[DataFrame], DataFrame]:
        """Return a filter that keeps rows strictly after their variant's start time."""
        return lambda df: self.since(df, time_column).filter(
            F.col(time_column) > F.col("since")
        )


def stream_alarm_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track latency alarm state transitions for every blue and green variant.

    An exact percentile needs every latency in its period, which is too much for one row of streaming state. Latencies
    are instead stored in files partitioned by day, and each batch reads back those of its affected periods.
    """
    folder = resolve_work_folder(spark, "live-alarms", output)
    source = options.read(spark, data_dir, "endpoint_requests")
    latencies = source.filter(
        "variant_name in ('blue', 'green') and latency_ms is not null"
    ).select(
        "request_id",
        *VARIANT_KEYS,
        "latency_ms",
        *alias_columns(period_start=period_start("ts", FIVE_MINUTES), day="date(ts)"),
    )
    template_df = create_empty_df(spark, f"{_PERIOD_SCHEMA}, p99_ms double")
    percentiles = LiveTable(f"{folder}/percentiles", template_df, PERIOD_KEYS)
    transitions = LiveTable(
        f"{folder}/changes",
        detect_latency_alarm_transitions(template_df),
        [*VARIANT_KEYS, "changed_at"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_periods = materialise(batch_df.select("day", *PERIOD_KEYS).distinct())
        if (scope := RecomputeScope(affected_periods)).earliest is None:
            return
        append_folder(batch_df, f"{folder}/latencies", partition_by=["day"])
        stored = read_folder(spark, f"{folder}/latencies", latencies.schema)
        days = [day for (day,) in affected_periods.select("day").distinct().collect()]
        recent = stored.filter(
            F.col("day").isin(days)
            & (F.col("period_start") >= timestamp_literal(scope.earliest))
        )
        affected_rows = recent.join(
            affected_periods, affected_periods.columns, "left_semi"
        )
        percentiles.update(
            aggregate_with_percentiles(
                affected_rows,
                PERIOD_KEYS,
                {"latency_ms": {"p99_ms": 0.99}},
                distinct=True,
            ),
            batch_id,
        )
        recent_p99 = scope.since(
            percentiles.read(), "period_start", ALARM_PERIODS * FIVE_MINUTES
        ).drop("since")
        transitions.replace(
            detect_latency_alarm_transitions(recent_p99),
            scope.after("changed_at"),
            batch_id,
        )

    options.run(
        spark, folder, {"changes": latencies.writeStream.foreachBatch(process_batch)}
    )
    return transitions.read()


def stream_scaling_cooldown(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit scale-out and scale-in signals based on instance load, suppressing those within a cooldown."""
    folder = resolve_work_folder(spark, "live-scaling", output)
    source = options.read(spark, data_dir, "instance_metrics")
    samples = options.once_each(
        source.select("instance_id", "ts", *VARIANT_KEYS, "invocation_count"),
        "instance_id",
    )
    minute_loads = aggregate_time_windows(
        samples,
        VARIANT_KEYS,
        MINUTE,
        *alias_columns(instance_load="avg(invocation_count)"),
    )
    loads = LiveTable(f"{folder}/loads", minute_loads, PERIOD_KEYS)
    signals = LiveTable(
        f"{folder}/signals",
        compute_candidate_signals(minute_loads),
        [*VARIANT_KEYS, "signal_at"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_loads = materialise(batch_df)
        if (scope := RecomputeScope(updated_loads)).earliest is None:
            return
        loads.update(updated_loads, batch_id)
        prior_signals = scope.since(
            signals.read(), "signal_at", max(COOLDOWNS.values())
        ).filter("signal_at <= since")
        candidates = compute_candidate_signals(
            scope.since(loads.read(), "period_start")
        ).unionByName(prior_signals.drop("since"))
        signals.replace(apply_cooldowns(candidates), scope.after("signal_at"), batch_id)

    options.run(
        spark,
        folder,
        {
            "signals": minute_loads.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        },
        source,
    )
    return signals.read()
