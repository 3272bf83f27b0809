"""Exact, linearly interpolated percentiles for groups of any size."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import (
    get_group_size_stats,
    group_sum,
    running_sum,
    with_window_measures,
)
from modelyard.session import materialise, get_rows_per_task

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Each histogram used to narrow the search range has about a thousand bins.
HISTOGRAM_BITS = 10


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Mapping[str, float]],
    *aggregates: Column,
    distinct: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and ``percentiles``: ``{column: {result name: level}}``.

    Spark's ``percentile`` holds a whole group in one task's memory, so it is used only for small groups. For large
    groups, values are counted, ranked in slices and selected by rank. With ``distinct``, rows are deduplicated first.
    """

    def aggregate_in_memory(input_df: DataFrame) -> DataFrame:
        percentile_exprs = []
        for column, levels in percentiles.items():
            values = F.percentile(column, list(levels.values()))
            percentile_exprs += [
                values[index].alias(name) for index, name in enumerate(levels)
            ]
        # Duplicates share the same keys, so one shuffle serves both the deduplication and the aggregation.
        return (
            (input_df.repartition(*keys).distinct() if distinct else input_df)
            .groupBy(*keys)
            .agg(*aggregates, *percentile_exprs)
        )

    def aggregate_by_rank(input_df: DataFrame) -> DataFrame:
        input_df = materialise(input_df.distinct()) if distinct else input_df
        summary = input_df.groupBy(*keys).agg(group_key, *aggregates)
        for column, levels in percentiles.items():
            summary = summary.join(
                _compute_percentiles_by_rank(input_df, keys, column, levels),
                "_group",
                "left",
            )
        return summary.drop("_group")

    # A struct join key makes the joins null-safe.
    rows_per_task = get_rows_per_task(df.sparkSession)
    group_key = F.struct(*keys).alias("_group")
    if get_group_size_stats(df, keys)[1] <= rows_per_task:
        return aggregate_in_memory(df)
    group_sizes = df.groupBy(group_key).agg(F.count("*").alias("_size"))
    with_sizes = lookup_join(
        df.select("*", group_key),
        group_sizes.filter(F.col("_size") > rows_per_task),
        ["_group"],
    )
    small_groups, large_groups = (
        with_sizes.filter(F.isnull("_size") == is_small).select(*df.columns)
        for is_small in (True, False)
    )
    return aggregate_in_memory(small_groups).unionByName(
        aggregate_by_rank(large_groups)
    )


def _compute_percentiles_by_rank(
    df: DataFrame, keys: Sequence[str], column: str, levels: Mapping[str, float]
) -> DataFrame:
    counts = materialise(
        df.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    ranked = with_window_measures(
        counts, keys, [column], _through=running_sum("_rows"), _size=group_sum("_rows")
    )

    def interpolate(level: float) -> Column:
        position = (F.col("_size") - 1) * level
        low, high = (
            F.min(F.when(F.col("_through") > index, F.col(column).cast("double")))
            for index in (F.floor(position), F.ceil(position))
        )
        return F.when(low == high, low).otherwise(
            (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        )

    grouped = ranked.groupBy(F.struct(*keys).alias("_group"), "_size")
    return grouped.agg(
        *[interpolate(level).alias(name) for name, level in levels.items()]
    ).drop("_size")


def find_quantile_cutoff(df: DataFrame, column: str, fraction: float) -> int | None:
    """Return the largest value in the lowest ``fraction`` of an integer column.

    The number of rows in that fraction is rounded down; if it is zero, return ``None``. Input rows are not shuffled:
    histograms narrow the range containing the cutoff until its values fit in one task.
    """
    value = F.col(column)
    values = df.select(column).dropna()
    aggregates = [F.min(value), F.max(value), F.count("*")]
    low, high, row_count = values.agg(*aggregates).first()
    if not (rank := math.floor(Fraction(str(fraction)) * row_count)):
        return None
    while row_count > get_rows_per_task(df.sparkSession) and low < high:
        bin_no = F.shiftright(value, max((high - low).bit_length() - HISTOGRAM_BITS, 0))
        for _, low, high, row_count in sorted(
            values.groupBy(bin_no).agg(*aggregates).collect()
        ):
            if rank <= row_count:
                break
            rank -= row_count
        values = values.filter(value.between(low, high))
    return (
        low
        if low == high
        else values.orderBy(value).limit(rank).agg(F.max(value)).first()[0]
    )
