"""Data cleaning: deduplication, imputation, out-of-range handling, text standardisation and PII masking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_RULES, with_numeric_total
from modelyard.datasets.housing import HOUSING_KEYS, load_housing_writes
from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.functions.numeric import flag
from modelyard.operators import cleaning, imputation
from modelyard.session import (
    run_concurrently,
    materialise,
    ensure_min_partitions,
    resolve_work_folder,
)
from modelyard.sources import files
from modelyard.sources.formats import round_trip_parquet
from modelyard.sources.tables import read_table

__all__ = [
    "customer_deduplication",
    "missing_value_injection",
    "median_mode_imputation",
    "feature_history_fill",
    "knn_imputation",
    "drop_sparse_data",
    "range_remedy",
    "text_standardisation",
    "pii_masking",
]

# Fraction of rows set to null in each column when injecting missing values.
INJECTED_NULL_FRACTIONS = {"monthly_charges": 0.06, "tenure": 0.04}


def customer_deduplication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the latest row for each customer, and distinguish exact duplicates from conflicting versions.

    A duplicated customer would be overweighted in training and could leak into the test set. ``copies`` counts a
    customer's rows and ``versions`` the distinct ones. IDs are matched exactly, and rows with a null ID are
    dropped.
    """
    output_dir = resolve_work_folder(spark, "customers", output)
    subscribers = read_table(spark, data_dir, "subscribers")
    valid_df = subscribers.dropna(subset=["customer_id"])
    latest_df = cleaning.get_latest_rows(
        valid_df, "customer_id", ["extract_date"], "row_id"
    )
    customers = round_trip_parquet(
        latest_df.withColumn("exact_repeats", F.expr("copies - versions")),
        f"{output_dir}/customers",
    )
    agg_exprs = alias_columns(
        rows_after="count(*)",
        surplus_by_row="coalesce(sum(exact_repeats), 0)",
        surplus_by_key="coalesce(sum(copies - 1), 0)",
    )
    rows_before, dedup_stats = run_concurrently(
        spark, [subscribers.count, customers.agg(*agg_exprs).first]
    )
    files.write_report(
        spark,
        f"{output_dir}/report.json",
        rows_before=rows_before,
        **dedup_stats.asDict(),
    )
    customer_cols = [
        "customer_id",
        "row_id",
        "extract_date",
        "tenure",
        "monthly_charges",
        "churn",
    ]
    return customers.select(*customer_cols, "copies", "versions", "exact_repeats")


def missing_value_injection(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly replace known values with nulls to evaluate an imputation method.

    Comparing the imputed values with the originals measures the imputation error. ``blanked`` names the one column
    that was set to null in a row, if any.
    """
    injected_df = imputation.inject_random_nulls(
        read_table(spark, data_dir, "subscribers"),
        "row_id",
        INJECTED_NULL_FRACTIONS,
        seed,
    )
    return injected_df.select("row_id", "blanked", "tenure", "monthly_charges")


def median_mode_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing housing features with the median for numeric columns and the mode for categorical ones.

    Unlike the mean, the median is robust to outliers. Returns one row per write, where ``filled`` is the number of
    imputed values.
    """
    numeric_cols = [
        "housing_median_age",
        "total_bedrooms",
        "population",
        "median_income",
    ]
    categorical_cols = ["ocean_proximity"]
    writes = materialise(
        load_housing_writes(spark, data_dir, *numeric_cols, *categorical_cols)
    )
    medians, modes = run_concurrently(
        spark,
        [
            lambda: imputation.compute_medians(writes, numeric_cols),
            lambda: imputation.compute_modes(writes, categorical_cols),
        ],
    )
    fill_values = medians | modes
    # Nulls remain only in columns that are entirely null.
    remaining_nulls = {
        name: writes.count() if value is None else 0
        for name, value in fill_values.items()
    }
    report_path = f"{resolve_work_folder(spark, 'imputation', output)}/report.json"
    files.write_report(
        spark, report_path, fill_values=fill_values, nulls_left=remaining_nulls
    )

    null_flags = [
        flag(F.isnull(name)) for name, value in fill_values.items() if value is not None
    ]
    imputed_df = imputation.fill_nulls(
        writes.withColumn("filled", sum(null_flags, F.lit(0))), fill_values
    )
    return imputed_df.withColumns(
        {name: F.col(name).cast("double") for name in numeric_cols}
    )


def feature_history_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each block's history, and backward-fill leading nulls.

    Blocks change slowly, so their own history is a better estimate than an average. Backward fills leak future
    data; use ``backward_filled`` to exclude those rows from a training set.
    """
    feature_cols = ["total_bedrooms", "median_income", "ocean_proximity"]
    records = HOUSING_KEYS.accepted(read_table(spark, data_dir, "housing_blocks"))
    writes = cleaning.once_each(
        records, ["write_id"], "block_id", "event_time", *feature_cols
    )
    return imputation.forward_backward_fill(
        writes, "block_id", ["event_time", "write_id"], feature_cols, source=records
    )


def knn_imputation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Impute missing bedroom totals with the mean of the ``k`` nearest neighbours by block size.

    Bedrooms correlate strongly with rooms, households and population, which a global median would ignore. Only
    records with a missing value are returned, each with its exact nearest neighbours in ``neighbour_ids``.
    """
    feature_cols = ["total_rooms", "households", "population"]
    writes = materialise(
        load_housing_writes(spark, data_dir, "total_bedrooms", *feature_cols)
    )
    return imputation.knn_impute(writes, "write_id", "total_bedrooms", feature_cols, k)


def drop_sparse_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_null_pct: float = CHURN_RULES.max_null_pct,
) -> DataFrame:
    """Drop subscriber columns with too many nulls, then drop the rows that still contain nulls.

    Columns are dropped first because one sparse column would otherwise eliminate a large share of the rows. The
    remaining rows are written in full, and their IDs are returned.
    """
    output_dir = resolve_work_folder(spark, "complete-rows", output)
    subscribers = read_table(spark, data_dir, "subscribers")
    complete_df = round_trip_parquet(
        cleaning.drop_sparse(subscribers, max_null_pct), f"{output_dir}/subscribers"
    )
    dropped_cols = sorted(set(subscribers.columns) - set(complete_df.columns))
    rows_before, rows_after = run_concurrently(
        spark, [subscribers.count, complete_df.count]
    )
    files.write_report(
        spark,
        f"{output_dir}/report.json",
        rows_dropped=rows_before - rows_after,
        columns_dropped=dropped_cols,
    )
    summary_cols = alias_columns(
        dropped_columns=F.lit(",".join(dropped_cols)),
        kept_columns=F.lit(len(complete_df.columns)),
    )
    return complete_df.select("row_id", "extract_date", *summary_cols)


def range_remedy(
    spark: SparkSession, data_dir: str, strategy: str = "clip"
) -> DataFrame:
    """Handle out-of-range subscriber values: ``clip`` them, only ``flag`` them, or ``remove`` their rows.

    ``removed`` flags the rows that the ``remove`` strategy would drop.
    """
    subscribers = with_numeric_total(read_table(spark, data_dir, "subscribers")).select(
        "row_id", *CHURN_RULES.ranges
    )
    cleaned_df = cleaning.handle_out_of_range(subscribers, CHURN_RULES.ranges, strategy)
    return cleaned_df.withColumn("removed", F.col("flagged_columns") != "")


def text_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise whitespace and case in IDs and categorical columns so that equivalent values match.

    Otherwise each variant is treated as a separate customer or feature. IDs are uppercased, categories are
    lowercased and blank strings become null. ``changed`` counts the modified values in each row.
    """
    categorical_cols = ["gender", "payment_method", "churn"]
    subscribers = read_table(spark, data_dir, "subscribers").select(
        "row_id", "customer_id", *categorical_cols
    )
    return cleaning.standardise_text(
        subscribers, upper=["customer_id"], lower=categorical_cols
    )


def pii_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses, keys, card numbers and phone numbers in free text, and count the matches by type.

    Models can memorise and leak training data, so text is masked before it is used for training. Text outside a
    match is left unchanged.
    """
    documents = ensure_min_partitions(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("text", "masked_text")
    return cleaning.mask_personal_data(documents, "masked_text")
