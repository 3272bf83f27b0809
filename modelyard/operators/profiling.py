"""Data profiling: shape, null counts, distinct counts, summary statistics, histograms and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions import statistics
from modelyard.functions.columns import alias_columns
from modelyard.operators.ordering import (
    group_max,
    group_min,
    group_sum,
    row_number,
    with_window_measures,
)
from modelyard.operators.quantiles import QUARTILES, aggregate_with_percentiles
from modelyard.operators.reshape import (
    melt,
    melt_numbers,
    numeric_columns,
    stack_rows,
    text_columns,
)
from modelyard.session import materialise
from modelyard.sources.literals import create_literal_df

IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 3.0
HISTOGRAM_BINS = 10


def count_nulls(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's null count, computed in a single pass."""
    row_count, *non_null_counts = df.agg(
        F.count("*"), *[F.count(name) for name in df.columns]
    ).first()
    return row_count, {
        name: row_count - count for name, count in zip(df.columns, non_null_counts)
    }


def preview(
    df: DataFrame, order: Sequence[str], num_rows: int = 5, max_width: int = 200
) -> DataFrame:
    """Return the first rows in the given order, with long strings truncated for display."""
    return (
        df.orderBy(*order)
        .limit(num_rows)
        .withColumns(
            {name: F.substring(name, 1, max_width) for name in text_columns(df)}
        )
    )


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), sample: bool = True
) -> DataFrame:
    """Compute summary statistics per group and ``feature``.

    Includes counts, mean, sample or population standard deviation, min, max and exact quartiles.
    """
    aggregates = alias_columns(
        row_count=F.count("*"),
        present=F.count("value"),
        mean=statistics.mean("value"),
        std_dev=statistics.deviation("value", sample),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )
    return aggregate_with_percentiles(
        melt_numbers(df, columns, by),
        [*by, "feature"],
        {"value": QUARTILES},
        *aggregates,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and exact distinct counts, plus summary statistics for numeric types."""
    # Adding zero normalises -0.0 to 0.0; otherwise they would count as distinct values after the cast to string.
    string_exprs = {
        name: (F.col(name) + 0 if dtype in ("double", "float") else F.col(name)).cast(
            "string"
        )
        for name, dtype in df.dtypes
    }
    counts = (
        melt(df, string_exprs)
        .groupBy("feature", "value")
        .count()
        .groupBy("feature")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value is null, count, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    stat_columns = ["mean", "std_dev", "min_value", *QUARTILES, "max_value"]
    profile = (
        build_feature_names_df(df, df.columns).join(counts, "feature", "left").fillna(0)
    )
    if numeric_names := numeric_columns(df):
        profile = profile.join(
            summarise_numeric_columns(df, numeric_names).select(
                "feature", *stat_columns
            ),
            "feature",
            "left",
        )
    else:
        profile = profile.withColumns(
            dict.fromkeys(stat_columns, F.lit(None).cast("double"))
        )
    return profile.selectExpr(
        "feature as column_name",
        "row_count",
        "null_count",
        "row_count - null_count as valid_count",
        "try_divide(100 * null_count, row_count) as null_pct",
        "distinct_count",
        *stat_columns,
    )


def build_feature_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one ``feature`` row per column, for use in a join so that columns without values still appear."""
    return create_literal_df(
        df.sparkSession, [[name] for name in columns], "feature string"
    )


def with_class_distribution(
    counts: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Given the count ``n`` of each class in each group, add its share, frequency rank and the group's imbalance ratio."""
    ranked = with_window_measures(
        materialise(counts.withColumn("rarity", -F.col("n"))),
        by,
        ["rarity", label],
        place=row_number(),
        total=group_sum("n"),
        fewest=group_min("n"),
        most=group_max("n"),
    )
    return ranked.selectExpr(
        *by,
        label,
        "n",
        "n / total as share",
        "int(place) as frequency_rank",
        "fewest / most as imbalance_ratio",
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram from each column's min to max, including empty bins and cumulative shares."""
    values = melt_numbers(df, columns).filter("value is not null")
    bounds = values.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    # Safe to broadcast: one row per column.
    bounds = F.broadcast(materialise(bounds))
    bin_no = F.expr(
        f"int(least(coalesce(floor(try_divide({bins} * (value - lo), hi - lo)), 0), {bins - 1}))"
    )
    counts = (
        values.join(bounds, "feature")
        .groupBy("feature", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )
    all_bins = bounds.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    feature_window = Window.partitionBy("feature")
    return (
        all_bins.join(counts, ["feature", "bin_no"], "left")
        .fillna({"n": 0})
        .select(
            "feature",
            "bin_no",
            F.expr(f"lo + bin_no * (hi - lo) / {bins}").alias("bin_start"),
            F.expr(f"lo + (bin_no + 1) * (hi - lo) / {bins}").alias("bin_end"),
            "n",
            (
                F.sum("n").over(feature_window.orderBy("bin_no"))
                / F.sum("n").over(feature_window)
            ).alias("cumulative_share"),
        )
    )


def iqr_bounds(multiplier: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return outlier bounds ``multiplier`` IQRs below ``q1`` and above ``q3``, for ``summarise_numeric_columns`` rows."""
    margin = multiplier * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def find_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return every value strictly outside the IQR bounds (``iqr``) or the z-score threshold (``stddev``)."""
    mean = F.col("mean")
    margin = z_threshold * F.col("std_dev")
    methods = [
        (F.lit("iqr"), *iqr_bounds(iqr_multiplier)),
        (F.lit("stddev"), mean - margin, mean + margin),
    ]
    bounds = summarise_numeric_columns(df, columns).select(
        "feature",
        "present",
        stack_rows(methods, "method", "lower_bound", "upper_bound"),
    )
    # Safe to broadcast: the bounds and the totals have at most two rows per column.
    outliers = melt_numbers(df, columns, [key]).join(F.broadcast(bounds), "feature")
    outliers = materialise(
        outliers.filter("value < lower_bound or value > upper_bound")
    )
    totals = outliers.groupBy("feature", "method").count()
    return outliers.join(F.broadcast(totals), ["feature", "method"]).selectExpr(
        key,
        "feature as column_name",
        "method",
        "value as observed",
        "lower_bound",
        "upper_bound",
        "100 * count / present as outlier_pct",
    )
