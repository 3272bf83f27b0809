"""Skew-resistant joins: broadcast, salted and as-of."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordering import forward_fill, with_window_measures
from modelyard.operators.reshape import columns_except, union_all
from modelyard.session import materialise, get_rows_per_task

MAX_BROADCAST_BYTES = 32 * 2**20
# Broadcast row limit, as a multiple of the per-task row limit for a single group.
MAX_BROADCAST_TASKS = 10

# Only the most frequent keys are salted. Any key past this limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return (
        row_count <= MAX_BROADCAST_TASKS * get_rows_per_task(df.sparkSession)
        and (size_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a join with no hot keys, and add a broadcast hint if it is small enough."""
    df = materialise(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one or a few rows per key, using a ``left`` or ``inner`` join.

    Broadcasts the lookup if its measured size is small enough, and falls back to a salted join otherwise.
    """
    lookup = materialise(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows over as many tasks as needed.

    Only the lookup rows of hot keys are replicated. Hot keys are detected by counting ``df`` by key, unless ``sizes``
    names a lookup column with those counts. Pass ``source`` to count a cheaper DataFrame with the same keys instead.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    join_key = F.struct(*keys)
    if sizes is None:
        counts = (df if source is None else source).groupBy(join_key).count()
    else:
        counts = lookup.select(join_key, sizes)
    tasks_per_key = counts.toDF("_key", "_rows").select(
        "_key", F.ceil(F.col("_rows") / rows_per_task).alias("_tasks")
    )
    hot_keys = F.broadcast(
        materialise(
            tasks_per_key.filter("_tasks > 1")
            .orderBy(F.desc("_tasks"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    if hot_keys.isEmpty():
        return df.join(lookup, list(keys), how)

    def with_task_count(side: DataFrame) -> DataFrame:
        return (
            side.join(hot_keys, join_key == F.col("_key"), "left")
            .drop("_key")
            .fillna({"_tasks": 1})
        )

    salted = with_task_count(df).withColumn(
        "_salt", F.expr("if(_tasks > 1, pmod(xxhash64(*), _tasks), 0)")
    )
    replicated = with_task_count(lookup).withColumn(
        "_salt", F.expr("explode(sequence(0L, _tasks - 1))")
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    valid_from: str,
    tie_break: str,
    event_id: str | None = None,
) -> DataFrame:
    """Join each event to the latest ``history`` row for its key with ``valid_from`` at or before the event time ``at``.

    Ties on ``valid_from`` go to the highest ``tie_break`` (an integer). Unmatched events get nulls, and null keys
    and timestamps never match. Both tables are unioned into one timeline and the history records are
    forward-filled, which avoids joining each event to every version of its key.

    If a bigint column uniquely identifies events, pass it as ``event_id`` to avoid shuffling an extra hash per event.
    """
    records = history.dropna(subset=[key, valid_from]).select(
        key,
        F.col(valid_from).alias(at),
        F.lit(0).alias("_side"),
        F.col(tie_break).cast("bigint").alias("_tie"),
        F.struct(*columns_except(history, key)).alias("_record"),
    )
    # The ID or hash lets many events with the same key and timestamp be split across slices.
    event_tie_break = F.col(event_id) if event_id else F.xxhash64(*events.columns)
    tagged_events = events.withColumns({"_side": F.lit(1), "_tie": event_tie_break})
    timeline = union_all(tagged_events, records.distinct())
    with_duplicates = union_all(tagged_events, records)
    filled = with_window_measures(
        timeline,
        [key],
        [at, "_side", "_tie"],
        with_duplicates,
        _match=forward_fill("_record"),
    )
    if event_id:
        # Restore the ID from the sort key to avoid shuffling it twice.
        filled = filled.withColumn(event_id, F.col("_tie"))
    return filled.filter("_side = 1").select(*events.columns, "_match.*")
