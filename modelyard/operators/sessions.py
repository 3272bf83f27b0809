"""Sessionisation of requests by inactivity gap. The first request in a session is a cold start.

Requests are pre-aggregated into fragments, one per tumbling window whose length equals the gap. A fragment cannot
contain a session boundary, so only fragments need sorting, and their number is bounded by the number of windows
regardless of an endpoint's traffic. The same aggregation works in batch and streaming queries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns


def session_fragment_aggregates(
    ts_col: str, tie_break_col: str, latency_col: str
) -> list[Column]:
    """Return the per-window aggregate expressions required by ``merge_session_fragments``."""
    return alias_columns(
        first_ts=F.min(ts_col),
        last_ts=F.max(ts_col),
        requests=F.count("*"),
        first_latency=F.min_by(latency_col, F.struct(ts_col, tie_break_col)),
        latency_sum=F.sum(latency_col),
        measured=F.count(latency_col),
    )


def merge_session_fragments(
    fragments: DataFrame, partition_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge fragments into one row per session. Only inactivity strictly longer than ``gap`` starts a new session."""
    window = Window.partitionBy(*partition_cols).orderBy("first_ts")
    is_same_session = F.col("first_ts") <= F.lag("last_ts").over(window) + F.lit(gap)
    sessionised_df = fragments.withColumn(
        "opens", ~is_same_session.eqNullSafe(True)
    ).select(
        "*",
        *alias_columns(
            spell=F.count_if("opens").over(window),
            cold_latency="if(opens, first_latency, null)",
        )
    )
    sessions = sessionised_df.groupBy(*partition_cols, "spell").agg(
        *alias_columns(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            requests="sum(requests)",
            cold_latency="max(cold_latency)",
            warm_latency_sum="sum(latency_sum - coalesce(cold_latency, 0))",
            warm_measured="sum(measured) - count(cold_latency)",
        )
    )
    return sessions.drop("spell")
