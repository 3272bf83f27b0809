"""Categorical feature encoding and label encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import group_size, row_number, with_window_measures
from modelyard.operators.reshape import (
    melt,
    numeric_columns,
    stack_rows,
    text_columns,
    union_all,
)
from modelyard.operators.scaling import Scaler
from modelyard.session import run_concurrently, materialise
from modelyard.sources.formats import read_folder, round_trip_parquet, write_folder
from modelyard.sources.literals import create_literal_df

# Features are ordered by source column position, then by category.
FEATURE_ORDER = ("column_no", "category")

_CATEGORIES_SCHEMA = "column_name string, category string, count bigint"
_FEATURES_SCHEMA = "column_no int, category string, column_name string, feature string, mean double, deviation double"


class FeatureEncoder:
    """Encode columns as standardised numeric features. Fitted state is stored in tables to support high cardinality.

    Numeric columns and Yes/No columns (as 1/0) each map to one feature. Other string columns are one-hot encoded as
    ``<column>_<value>``, with the first category dropped as redundant.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def learn(self, df: DataFrame) -> None:
        """Fit and save the categories and, unless ``df`` is empty, each feature's mean and population stddev."""
        numeric_cols = numeric_columns(df)
        text_values = melt(df, text_columns(df), name="column_name").dropna()
        counts = text_values.groupBy(
            "column_name", F.col("value").alias("category")
        ).count()
        jobs = [
            lambda: Scaler.fit_and_count(df, numeric_cols),
            lambda: round_trip_parquet(counts, f"{self.folder}/categories"),
        ]
        (scaler, row_count), categories = run_concurrently(self.spark, jobs)

        # One row per column.
        column_stats = categories.groupBy("column_name").agg(
            *alias_columns(
                first="min(category)", is_flag="every(category in ('Yes', 'No'))"
            ),
            *alias_columns(yes="sum(if(category = 'Yes', count, 0))"),
        )
        flags = column_stats.filter("is_flag").select(
            "*", *alias_columns(category="'Yes'", feature="column_name", count="yes")
        )
        dummies = categories.join(F.broadcast(column_stats), "column_name").filter(
            "not is_flag and category != first"
        )
        indicators = union_all(
            flags,
            dummies.withColumn("feature", F.concat_ws("_", "column_name", "category")),
        )
        # A binary feature's mean and standard deviation can be derived from its frequency of 1s.
        frequency = F.try_divide("count", F.lit(row_count))
        indicators = indicators.withColumns(
            {"mean": frequency, "deviation": F.sqrt(frequency * (1 - frequency))}
        )

        numeric_stats = [
            (None, None, name, name, stats.mean, stats.deviation)
            for name, stats in scaler.spreads.items()
        ]
        numeric_features = create_literal_df(
            self.spark, numeric_stats if row_count else [], _FEATURES_SCHEMA
        )
        column_no = F.array_position(F.lit(df.columns), F.col("column_name")).cast(
            "int"
        )
        features = (
            union_all(numeric_features, indicators)
            .withColumn("column_no", column_no)
            .select(*numeric_features.columns)
        )
        write_folder(features, f"{self.folder}/features")

    def features(self) -> DataFrame:
        """Return each ``feature`` with its column, category, mean and stddev. Use ``FEATURE_ORDER`` to sort them."""
        return read_folder(self.spark, f"{self.folder}/features", _FEATURES_SCHEMA)

    def apply(
        self, df: DataFrame, id_cols: Sequence[str], new_rows: bool = True
    ) -> DataFrame:
        """Encode ``df`` as one row per input row and feature, with ``id_cols``, ``scaled_value`` and ``FEATURE_ORDER``.

        Null strings and unknown categories encode as 0 (before scaling) in all of their column's features, and the
        latter are flagged ``unseen``. Pass ``new_rows=False`` for training data to skip the unknown-category lookup.
        """
        text_cols = text_columns(df)
        null_double = F.lit(None).cast("double")
        null_string = F.lit(None).cast("string")
        cells = [
            (
                F.lit(name),
                *(
                    (null_double, F.col(name))
                    if name in text_cols
                    else (F.col(name).cast("double"), null_string)
                ),
            )
            for name in df.drop(*id_cols).columns
        ]
        values = df.select(
            *id_cols, stack_rows(cells, "column_name", "number", "text")
        ).withColumn("count", F.lit(1))
        if new_rows:
            known_categories = read_folder(
                self.spark, f"{self.folder}/categories", _CATEGORIES_SCHEMA
            )
            known_categories = known_categories.withColumnRenamed("category", "text")
            values = lookup_join(
                values.drop("count"), known_categories, ["column_name", "text"]
            )
        value_sql = "if(category is null, number, double(count is not null and text <=> category))"
        return lookup_join(values, self.features(), ["column_name"], "inner").select(
            *[*id_cols, *FEATURE_ORDER, "feature"],
            *alias_columns(
                scaled_value=f"({value_sql} - mean) / if(deviation = 0, 1, deviation)"
            ),
            *alias_columns(unseen="text is not null and count is null"),
        )

    def csv_lines(
        self, df: DataFrame, id_cols: Sequence[str], new_rows: bool = True
    ) -> DataFrame:
        """Encode like ``apply``, but return one CSV ``line`` per row. ``id_cols`` must uniquely identify each row."""
        # Repartition by key before unpivoting, so regrouping each row's features needs no further shuffle.
        # Pin the partition count, because the work per shuffled byte is far higher than Spark assumes.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        encoded = self.apply(
            df.repartition(num_partitions, *id_cols), id_cols, new_rows
        )
        ordered_values = F.sort_array(
            F.collect_list(F.struct(*FEATURE_ORDER, "scaled_value"))
        )["scaled_value"]
        return encoded.groupBy(*id_cols).agg(
            F.array_join(ordered_values.cast("array<string>"), ",", "").alias("line")
        )


def build_label_mapping(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct non-null value to a zero-based ``class_index`` in sorted order, and add ``class_count``."""
    classes = materialise(df.select(column).dropna().distinct())
    numbered = with_window_measures(
        classes, [], [column], place=row_number(), class_count=group_size()
    )
    return numbered.select(
        column, (F.col("place") - 1).alias("class_index"), "class_count"
    )
