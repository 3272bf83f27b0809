"""Exploratory profiling of the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSING_NUMERIC_COLUMNS, load_housing_writes
from modelyard.functions.columns import alias_columns
from modelyard.operators.profiling import (
    with_class_distribution,
    profile_columns,
    count_nulls,
    find_outliers,
    preview,
)
from modelyard.operators.reshape import stack_rows
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.tables import read_with_inferred_schema, read_table

__all__ = ["churn_column_profile", "label_distribution", "numeric_outliers"]


def churn_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each subscriber column's nulls, distinct values and summary statistics, and report the table's shape.

    Use this before choosing imputation strategies and validation rules. Counts and quartiles are exact, blank
    strings are not treated as null, and summary statistics are computed only for columns with a numeric type.
    """
    subscribers = read_with_inferred_schema(spark, data_dir, "subscribers")
    (row_count, null_counts), preview_rows = run_concurrently(
        spark,
        [lambda: count_nulls(subscribers), preview(subscribers, ["row_id"]).collect],
    )
    files.write_report(
        spark,
        f"{resolve_work_folder(spark, 'profile', output)}/report.json",
        rows=row_count,
        columns=len(null_counts),
        types=dict(subscribers.dtypes),
        cells=row_count * len(null_counts),
        null_cells=sum(null_counts.values()),
        preview=[row.asDict() for row in preview_rows],
    )
    return profile_columns(subscribers.drop("row_id"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn class counts, proportions and imbalance, overall and by gender.

    Labels are not normalised, so dirty values show up as separate classes. ``imbalance_ratio``, the minority class
    count divided by the majority class count, indicates whether training needs class weights or resampling.
    """
    counts = (
        read_table(spark, data_dir, "subscribers")
        .dropna(subset=["churn"])
        .groupBy("gender", "churn")
        .count()
    )
    scopes = stack_rows(
        [(F.lit("all"), F.lit("*")), (F.lit("gender"), F.col("gender"))],
        "scope",
        "gender",
    )
    scoped_counts = counts.select(scopes, "churn", "count").dropna(subset=["gender"])
    class_counts = scoped_counts.groupBy("scope", "gender", "churn").agg(
        *alias_columns(n="sum(count)")
    )
    return with_class_distribution(class_counts, ["scope", "gender"], "churn")


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the housing values outside the IQR fences or more than three standard deviations from the mean.

    Returns one row per write, column and ``method``. The two methods are complementary: a few extreme values inflate
    the standard deviation and mask other outliers, but do not affect the quartiles.
    """
    return find_outliers(
        materialise(load_housing_writes(spark, data_dir, *HOUSING_NUMERIC_COLUMNS)),
        "write_id",
        HOUSING_NUMERIC_COLUMNS,
    )
