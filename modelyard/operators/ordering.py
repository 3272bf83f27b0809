"""Row numbers, running sums and forward/backward fills over groups of any size.

A window function sorts each group in one task. ``with_window_measures`` uses a plain window only after checking that
every group is small. Otherwise it range-partitions the rows into slices, runs the window within each slice, and
corrects each slice with a one-row summary of the others. The result is the same either way.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.functions.numeric import flag
from modelyard.functions.temporal import MICROSECOND_FORMAT_OPTIONS
from modelyard.session import get_rows_per_task

# Limits the slice boundaries in a query plan, and the broadcast slice summaries (at most two per boundary).
MAX_SLICE_BOUNDARIES = 32_768
# Target rows per task for iterative algorithms, and the chunk size used to spread duplicate rows across tasks.
ROWS_PER_TRAINING_TASK = 50_000
DUPLICATES_PER_CHUNK = 1_000

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate that can be computed slice by slice."""

    value: Column
    fold: Callable[[Column], Column]
    frame: tuple[int, int]
    # Combines the result within a slice with the aggregate of the other slices in the frame.
    merge: Callable[[Column, Column], Column]
    # Selects a slice's first or last non-null value for order-dependent aggregates. Others are summarised by ``fold``.
    pick: Callable[[Column, Column], Column] | None = None
    direction: Callable[[str], Column] = F.asc

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Compute the measure over a window partitioned by ``keys``."""
        return self._over(self.value, keys, order, self.frame)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that reduces a slice to a single value."""
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def across_slices(self, summary_column: str, keys: Sequence[str]) -> Column:
        """Aggregate the summaries of the slices covered by the window frame."""
        return self._over(
            F.col(summary_column),
            keys,
            [_SLICE_COLUMN],
            _UNBOUNDED_FRAME if self.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME,
        )

    def _over(
        self,
        value: Column,
        keys: Sequence[str],
        order: Sequence[str],
        frame: tuple[int, int],
    ) -> Column:
        return self.fold(value).over(
            Window.partitionBy(*keys)
            .orderBy(*map(self.direction, order))
            .rowsBetween(*frame)
        )


def _merge_sums(inside: Column, earlier: Column) -> Column:
    return F.coalesce(inside + earlier, inside, earlier)


def _merge_group_aggregate(inside: Column, whole: Column) -> Column:
    return F.coalesce(whole, inside)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def running_sum(amount: ColumnLike) -> WindowMeasure:
    """Return the sum of ``amount`` up to and including the current row."""
    return WindowMeasure(as_column(amount), F.sum, _CUMULATIVE_FRAME, _merge_sums)


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_sum(amount: ColumnLike) -> WindowMeasure:
    """Return the sum of ``amount`` over the row's whole group."""
    return WindowMeasure(
        as_column(amount), F.sum, _UNBOUNDED_FRAME, _merge_group_aggregate
    )


def group_size() -> WindowMeasure:
    """Return the number of rows in the row's group."""
    return group_sum(F.lit(1))


def group_min(value: ColumnLike) -> WindowMeasure:
    """Return the minimum value in the row's group."""
    return WindowMeasure(
        as_column(value), F.min, _UNBOUNDED_FRAME, _merge_group_aggregate
    )


def group_max(value: ColumnLike) -> WindowMeasure:
    """Return the maximum value in the row's group."""
    return WindowMeasure(
        as_column(value), F.max, _UNBOUNDED_FRAME, _merge_group_aggregate
    )


def forward_fill(value: ColumnLike) -> WindowMeasure:
    """Fill nulls with the nearest preceding non-null value."""
    return WindowMeasure(
        as_column(value), _last_non_null, _CUMULATIVE_FRAME, F.coalesce, F.max_by
    )


def backward_fill(value: ColumnLike) -> WindowMeasure:
    """Fill nulls with the nearest following non-null value."""
    return WindowMeasure(
        as_column(value),
        _last_non_null,
        _CUMULATIVE_FRAME,
        F.coalesce,
        F.min_by,
        F.desc,
    )


def previous_row(*columns: ColumnLike) -> WindowMeasure:
    """Return a struct of the previous row's ``columns``, or null for the first row of a group."""
    return WindowMeasure(
        F.struct(*columns), _last_non_null, _PRECEDING_FRAME, F.coalesce, F.max_by
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    source: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each group of ``keys`` in ascending ``order``.

    ``order`` must be unique within a group, except for exact duplicate rows. If ``df`` was aggregated or deduplicated
    from a table that is cheaper to read and has the same key and order columns, pass that as ``source``: group sizes
    and slice boundaries are then computed from it.
    """
    source = df if source is None else source
    row_count, max_group_size = get_group_size_stats(source, keys)
    if max_group_size <= get_rows_per_task(df.sparkSession):
        return df.withColumns(
            {name: measure.within(keys, order) for name, measure in measures.items()}
        )

    sliced = _with_slice_number(df, source, [*keys, *order], row_count)
    slice_keys = [*keys, _SLICE_COLUMN]
    summaries = sliced.groupBy(*slice_keys).agg(
        *[measure.summary(order).alias(name) for name, measure in measures.items()]
    )
    # Only groups that contain a boundary span multiple slices, so the corrections are small enough to broadcast.
    corrections = summaries.select(
        F.struct(*slice_keys).alias("_place"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *[
            measure.across_slices(name, keys).alias(f"_other_{name}")
            for name, measure in measures.items()
        ],
    ).filter("_slices > 1")
    return (
        sliced.withColumns(
            {
                name: measure.within(slice_keys, order)
                for name, measure in measures.items()
            }
        )
        .join(
            F.broadcast(corrections), F.struct(*slice_keys) == F.col("_place"), "left"
        )
        .withColumns(
            {
                name: measure.merge(F.col(name), F.col(f"_other_{name}"))
                for name, measure in measures.items()
            }
        )
        .drop(_SLICE_COLUMN, *corrections.columns)
    )


def get_group_size_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    row_count, max_group_size = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .agg(F.sum("_rows"), F.max("_rows"))
        .first()
    )
    return row_count or 0, max_group_size or 0


def _with_slice_number(
    df: DataFrame, source: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Add each row's slice number: the count of boundaries at or before it in the sort order.

    The boundaries are sampled from the data and embedded in the plan as literals, so the number depends only on the
    row and a retried task assigns every row to the same slice.
    """
    spark = df.sparkSession
    sort_key = F.struct(*columns)
    target_slices = min(
        max(
            2 * row_count / get_rows_per_task(spark),
            8 * spark.sparkContext.defaultParallelism,
        ),
        MAX_SLICE_BOUNDARIES / 2,
    )
    sample = source.filter(
        uniform(DEFAULT_SEED, "cut point", *columns) < target_slices / row_count
    ).select(sort_key.alias("cut"))
    sorted_sample = (
        sample.distinct()
        .orderBy("cut")
        .select(F.to_json("cut", MICROSECOND_FORMAT_OPTIONS))
    )
    boundaries = [boundary for (boundary,) in sorted_sample.take(MAX_SLICE_BOUNDARIES)]

    # Binary search, unrolled for code generation. Each step embeds only the boundaries it can compare against.
    sliced = df.withColumns({"_position": sort_key, _SLICE_COLUMN: F.lit(0)})
    for step in [2**power for power in reversed(range(len(boundaries).bit_length()))]:
        pivots_json = f"[{','.join(boundaries[step - 1 :: 2 * step])}]"
        pivots = F.from_json(
            F.lit(pivots_json),
            ArrayType(sample.schema["cut"].dataType),
            MICROSECOND_FORMAT_OPTIONS,
        )
        sliced = sliced.withColumn(
            _SLICE_COLUMN,
            2 * F.col(_SLICE_COLUMN)
            + flag(F.get(pivots, _SLICE_COLUMN) <= F.col("_position")),
        )
    return sliced.drop("_position")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], *aggregates: Column
) -> DataFrame:
    """Return each key's entire latest row by ``order``, along with any ``aggregates`` over the key's rows.

    This is an aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest"),
        *aggregates,
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows for each key with their ``rank``.

    Spark applies a rank limit (up to 1000) in each task before the shuffle, so hot keys stay cheap.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= k)


def get_training_task_count(row_count: int) -> int:
    """Return the number of tasks for each pass of an iterative algorithm over ``row_count`` rows."""
    return max(math.ceil(row_count / ROWS_PER_TRAINING_TASK), 2)


def repartition_deterministically(
    df: DataFrame, num_partitions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Partition and sort rows by a hash of the seed and their values, so that training is reproducible on any cluster.

    Duplicate rows are numbered first, so even a row that makes up much of the table is spread across all partitions.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {DUPLICATES_PER_CHUNK}))")
    )
    partitioned = chunks.repartition(
        num_partitions, uniform(seed, "task", *df.columns, "_first")
    )
    copy_number = F.expr(
        f"explode(sequence(_first, least(_first + {DUPLICATES_PER_CHUNK - 1}, _copies)))"
    )
    sort_key = uniform(seed, "place", *df.columns, "_copy")
    return (
        partitioned.withColumn("_copy", copy_number)
        .sortWithinPartitions(sort_key)
        .select(*df.columns)
    )
