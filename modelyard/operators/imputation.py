"""Missing-value imputation using column statistics, forward/backward fill or k-nearest neighbours."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import statistics
from modelyard.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from modelyard.functions.numeric import flag
from modelyard.functions.text import empty_as_null
from modelyard.operators.joins import lookup_join
from modelyard.operators.neighbours import to_points, nearest
from modelyard.operators.ordering import (
    forward_fill,
    backward_fill,
    with_window_measures,
)
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.operators.reshape import melt, melt_numbers


def inject_random_nulls(
    df: DataFrame, key: str, fractions: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null out each column in its given fraction of rows, at most one per row. ``blanked`` names the nulled column."""
    choice = weighted_choice(
        uniform(seed, "blanking", key), {**fractions, "": 1 - sum(fractions.values())}
    )
    marked = df.withColumn("blanked", empty_as_null(choice))
    return marked.withColumns(
        {
            name: F.when(~F.col("blanked").eqNullSafe(name), F.col(name))
            for name in fractions
        }
    )


def compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column."""
    means = melt_numbers(df, columns).groupBy("feature").agg(statistics.mean("value"))
    return dict.fromkeys(columns) | dict(means.collect())


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column."""
    medians = aggregate_with_percentiles(
        melt_numbers(df, columns), ["feature"], {"value": {"median": 0.5}}
    )
    return dict.fromkeys(columns) | dict(medians.collect())


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each string column, breaking ties by the smallest value."""
    counts = (
        melt(df, columns)
        .filter("value is not null")
        .groupBy("feature", "value")
        .count()
    )
    modes = counts.groupBy("feature").agg(
        F.expr("min_by(value, struct(-count, value))")
    )
    return dict.fromkeys(columns) | dict(modes.collect())


def fill_nulls(df: DataFrame, values: Mapping[str, float | str | None]) -> DataFrame:
    """Replace nulls. Unlike ``fillna``, this widens integer columns to hold a fractional mean or median."""
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value)) for name, value in values.items()}
    )


def forward_backward_fill(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill nulls within each key, then backward-fill any that remain.

    ``forward_filled`` and ``backward_filled`` count the fills per row. See ``with_window_measures`` for ``source``.
    """
    forward_fills = {f"_earlier_{name}": forward_fill(name) for name in columns}
    backward_fills = {f"_later_{name}": backward_fill(name) for name in columns}
    fill_cols = list(zip(columns, forward_fills, backward_fills))
    filled = {name: F.coalesce(ffill, bfill) for name, ffill, bfill in fill_cols}
    filled["forward_filled"] = sum(
        flag(F.isnull(name) & F.isnotnull(ffill)) for name, ffill, _ in fill_cols
    )
    filled["backward_filled"] = sum(
        flag(F.isnull(ffill) & F.isnotnull(bfill)) for _, ffill, bfill in fill_cols
    )
    return (
        with_window_measures(
            df, [key], order_by, source, **forward_fills, **backward_fills
        )
        .withColumns(filled)
        .drop(*forward_fills, *backward_fills)
    )


def knn_impute(
    df: DataFrame, key: str, target: str, features: Sequence[str], k: int = 5
) -> DataFrame:
    """For each row with a null ``target``, return its ``k`` nearest neighbours with a value and the mean of those values.

    Rows with a null in any of ``features`` are excluded.
    """
    valid_rows = df.dropna(subset=list(features))
    missing = valid_rows.filter(F.isnull(target))
    donors = valid_rows.filter(F.isnotnull(target))
    neighbours = nearest(
        to_points(missing, key, features), to_points(donors, key, features), k
    )
    neighbour_ids = neighbours.select("neighbour_id").distinct()
    donor_values = donors.select(F.col(key).alias("neighbour_id"), target).join(
        neighbour_ids, "neighbour_id"
    )
    imputed = (
        lookup_join(neighbours, donor_values, ["neighbour_id"])
        .groupBy(F.col("id").alias(key))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "neighbour_id")))[
                "neighbour_id"
            ].alias("neighbour_ids"),
            F.avg(target).alias(target),
        )
    )
    empty_ids = F.array().cast("array<bigint>")
    return (
        missing.select(key)
        .join(imputed, key, "left")
        .withColumn("neighbour_ids", F.coalesce("neighbour_ids", empty_ids))
    )
