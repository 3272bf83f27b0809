"""Alarms and cooldowns over metric time series.

Inputs are pre-aggregated to one row per series and fixed period, starting at ``period_start``. The size of a series
therefore depends on its time span rather than its traffic, so plain window functions are safe from skew.
"""

import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import (
    EPOCH,
    timestamp_literal,
    periods_between,
    seconds_between,
)
from modelyard.operators.reshape import stack_rows

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_breach_runs(
    breaches: DataFrame,
    series_keys: Sequence[str],
    period: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Group consecutive breaching periods into maximal runs, each with its ``run_start`` and number of ``periods``."""
    row_num = F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("period_start")
    )
    # Gaps and islands: period_start - row_num * period is constant within a run, so it serves as the run ID.
    runs = breaches.withColumn(
        "_run", F.col("period_start") - row_num * F.lit(period)
    ).groupBy(*series_keys, "_run")
    return runs.agg(
        *alias_columns(run_start="min(period_start)", periods="count(*)"), *aggregates
    ).drop("_run")


def find_alarm_periods(
    breaches: DataFrame, series_keys: Sequence[str], period: timedelta, min_periods: int
) -> DataFrame:
    """Return each period that completes a window of ``min_periods`` consecutive breaches."""
    lagged_start = F.lag("period_start", min_periods - 1).over(
        Window.partitionBy(*series_keys).orderBy("period_start")
    )
    is_complete = lagged_start == F.col("period_start") - F.lit(
        (min_periods - 1) * period
    )
    return (
        breaches.withColumn("_complete", is_complete)
        .filter("_complete")
        .drop("_complete")
    )


def find_state_changes(
    metrics: DataFrame,
    series_keys: Sequence[str],
    period: timedelta,
    statistic: str,
    threshold: float,
    min_periods: int,
) -> DataFrame:
    """Return the ``ALARM`` and ``OK`` transitions of each series, with the statistic of the triggering period.

    The alarm fires after ``min_periods`` consecutive periods above the threshold. Any non-breaching period clears
    it, including one with missing data.
    """
    runs = find_breach_runs(
        metrics.filter(F.col(statistic) > threshold), series_keys, period
    ).filter(F.col("periods") >= min_periods)
    start, step = F.col("run_start"), F.lit(period)
    triggers = [
        (start + (min_periods - 1) * step, F.lit("ALARM")),
        (start + F.col("periods") * step, F.lit("OK")),
    ]
    transitions = runs.select(
        *series_keys, stack_rows(triggers, "period_start", "new_state")
    )
    enriched = transitions.join(metrics, [*series_keys, "period_start"], "left")
    return enriched.select(
        *series_keys,
        (F.col("period_start") + step).alias("changed_at"),
        "new_state",
        statistic
    )


def find_inactive_runs(
    active: DataFrame, series_keys: Sequence[str], period: timedelta, min_periods: int
) -> DataFrame:
    """Return the maximal runs of at least ``min_periods`` periods in which a series has no row in ``active``.

    The time range spans the first to the last period across all series. Runs are derived from the gaps between
    active periods, which avoids a cross join of all series and periods.
    """
    start = F.col("period_start")
    end = F.col("period_start") + F.lit(period)
    window = Window.partitionBy(*series_keys).orderBy(start)
    time_bounds = active.select(
        F.struct(*alias_columns(opens=F.min(start), closes=F.max(end)))
    ).scalar()
    adjacent_starts = alias_columns(
        previous=F.lag(start).over(window), following=F.lead(start).over(window)
    )
    leading_gap = (
        F.when(F.isnull("previous"), F.col("grid.opens")),
        start,
        F.lit(False),
    )
    following_gap = (end, F.coalesce("following", "grid.closes"), F.isnull("following"))
    gaps = (
        active.select(*series_keys, start, *adjacent_starts)
        .withColumn("grid", time_bounds)
        .select(
            *series_keys,
            stack_rows(
                [leading_gap, following_gap], "silent_from", "silent_until", "ongoing"
            )
        )
    )
    measures = alias_columns(
        periods=periods_between("silent_from", "silent_until", period),
        fired_at=F.col("silent_from") + F.lit(min_periods * period),
    )
    inactive_runs = gaps.select(
        *series_keys, "silent_from", "silent_until", *measures, "ongoing"
    )
    return inactive_runs.filter(F.col("periods") >= min_periods)


def apply_cooldown(
    events: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    cooldown_seconds: Column,
) -> DataFrame:
    """Throttle each series: keep its first row, then each row at least ``cooldown_seconds`` after the last kept one.

    Each decision depends on the previous one, which window functions can't express. Instead, the sorted rows are
    streamed through Python with a single timestamp as state.
    """
    helper_columns = alias_columns(
        _is_first=F.row_number().over(
            Window.partitionBy(*series_keys).orderBy(time_col)
        )
        == 1,
        _second=seconds_between(timestamp_literal(EPOCH), time_col),
        _cooldown=cooldown_seconds,
    )
    sorted_events = events.select("*", *helper_columns).sortWithinPartitions(
        *series_keys, time_col
    )
    return sorted_events.mapInArrow(
        _drop_rows_in_cooldown, sorted_events.schema
    ).select(*events.columns)


def _drop_rows_in_cooldown(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_kept_time = None
    for batch in batches:
        keep_mask = []
        helper_columns = batch.select(["_is_first", "_second", "_cooldown"]).to_pydict()
        for is_first, event_time, cooldown in zip(*helper_columns.values()):
            keep_mask.append(is_first or event_time - last_kept_time >= cooldown)
            last_kept_time = event_time if keep_mask[-1] else last_kept_time
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
