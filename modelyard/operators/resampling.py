"""Class imbalance handling for binary labels: class weights, random over- and undersampling, and SMOTE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.operators.joins import lookup_join
from modelyard.operators.neighbours import to_points, knn_self_join
from modelyard.operators.splitting import random_places
from modelyard.session import materialise, get_rows_per_task


def count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``weight`` that balances the two classes, and ``positive_scale``, the negative-to-positive ratio."""
    negatives, positives = count_classes(df, label_col)
    weight_per_class = (negatives + positives) / (2 if negatives and positives else 1)
    class_size = F.when(F.col(label_col) == 1, positives).otherwise(negatives)
    scale = F.try_divide(F.lit(negatives), F.lit(positives))
    return df.withColumns(
        {
            "weight": F.try_divide(F.lit(weight_per_class), class_size),
            "positive_scale": scale,
        }
    )


def with_resampling_counts(
    df: DataFrame, key_col: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the number of copies of each row needed to balance the classes exactly, either by oversampling the
    minority class (``over_copies``) or by undersampling the majority class (``under_copies``).
    """
    n_minority, n_majority = sorted(count_classes(df, label_col))
    if n_minority in (0, n_majority):
        return df.select("*", *alias_columns(over_copies="1L", under_copies="1"))
    copy_counts = alias_columns(
        over_copies=f"if(stratum_size = {n_minority}, {n_majority // n_minority}L + int(place <= {n_majority % n_minority}), 1L)",
        under_copies=f"int(place <= {n_minority})",
    )
    return random_places(df, key_col, [label_col], "rebalancing", seed).select(
        *df.columns, *copy_counts
    )


def repeat_rows(df: DataFrame, copies_col: str) -> DataFrame:
    """Replicate each row ``copies_col`` times. Large counts are split across tasks to avoid skew."""
    spark = df.sparkSession
    chunk_size = get_rows_per_task(spark)
    replicated_df = (
        df.filter(F.col(copies_col) > 1)
        .withColumn(
            "_from", F.expr(f"explode(sequence(1L, {copies_col}, {chunk_size}))")
        )
        .repartition(spark.sparkContext.defaultParallelism)
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(_from, least(_from + {chunk_size - 1}, {copies_col})))"
            ),
        )
    )
    return df.filter(F.col(copies_col) == 1).unionByName(
        replicated_df.select(*df.columns)
    )


def smote(
    df: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic minority rows that balance the classes, using SMOTE (Chawla et al., 2002).

    Each row is interpolated at a random fraction ``gap`` between a minority row and one of its ``k`` nearest
    minority neighbours. Base rows are chosen round-robin in random order. ``feature_cols`` must not contain nulls.
    """
    negatives, positives = count_classes(df, label_col)
    n_minority = min(negatives, positives)
    minority_label = int(positives < negatives)
    n_synthetic = abs(negatives - positives) if n_minority > 1 else 0

    points = to_points(
        df.filter(F.col(label_col) == minority_label), key_col, feature_cols
    )
    points = materialise(
        random_places(points, "id", [], "synthetic base", seed).drop("stratum_size")
    )
    base_points = points.filter(F.col("place") <= n_synthetic)
    neighbours = points.selectExpr("id as neighbour_id", "point as neighbour")
    pairs = lookup_join(
        knn_self_join(points, k, base_points).join(base_points, "id"),
        neighbours,
        ["neighbour_id"],
    )

    sample_specs = df.sparkSession.range(1, n_synthetic + 1).select(
        *alias_columns(
            synthetic_no="id",
            place=f"(id - 1) % {max(n_minority, 1)} + 1",
            rank=(
                uniform(seed, "synthetic neighbour", "id") * min(k, n_minority - 1)
            ).cast("int")
            + 1,
            gap=uniform(seed, "synthetic gap", "id"),
        )
    )
    return lookup_join(sample_specs, pairs, ["place", "rank"]).selectExpr(
        "synthetic_no",
        f"{minority_label} as {label_col}",
        f"id as base_{key_col}",
        f"neighbour_id as neighbour_{key_col}",
        "gap",
        *[
            f"point[{i}] + gap * (neighbour[{i}] - point[{i}]) as `{name}`"
            for i, name in enumerate(feature_cols)
        ],
    )
