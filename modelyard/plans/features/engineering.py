"""Jobs that derive, encode and scale individual features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import household_ratios, load_housing_writes
from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import log1p_or_zero
from modelyard.operators.encoding import build_label_mapping
from modelyard.operators.joins import lookup_join
from modelyard.operators.reshape import stack_rows
from modelyard.operators.scaling import Scaler
from modelyard.operators.splitting import ordered_split
from modelyard.session import resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import round_trip_parquet
from modelyard.sources.tables import read_table

__all__ = ["interaction_features", "zip_label_encoding", "scaler_fit_apply"]

SCALED_FEATURES = ("age", "tenure", "monthly_charges", "num_services")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratio, product and log features from the housing columns.

    Totals mostly measure a block's size, while their ratios describe its homes. Ratios with an invalid
    denominator default to 0, so no value is ever NaN or infinite.
    """
    input_cols = [
        "total_rooms",
        "total_bedrooms",
        "households",
        "population",
        "median_income",
        "housing_median_age",
    ]
    derived_cols = alias_columns(
        **household_ratios(),
        income_by_age="median_income * housing_median_age",
        log_population=log1p_or_zero("population"),
    )
    return load_housing_writes(spark, data_dir, *input_cols).select(
        "write_id", *derived_cols
    )


def zip_label_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode each sale's zip code as a zero-based index in sorted order, and save the mapping.

    Zip code cardinality is too high for one-hot encoding. The saved mapping lets scoring reuse the same indices
    and decode them. A null zip code gets a null index.
    """
    sales = read_table(spark, data_dir, "home_sales").select("row_id", "zipcode")
    mapping = round_trip_parquet(
        build_label_mapping(sales, "zipcode"),
        f"{resolve_work_folder(spark, 'zip-codes', output)}/mapping",
    )
    class_count = mapping.selectExpr("coalesce(max(class_count), 0)").scalar()
    encoded_df = lookup_join(sales, mapping.drop("class_count"), ["zipcode"])
    return encoded_df.select(
        "row_id",
        "zipcode",
        *alias_columns(zip_index="class_index", class_count=class_count),
    )


def scaler_fit_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    validation_share: float = 0.2,
) -> DataFrame:
    """Fit standard and min-max scaling on the training split, save the scaler, and apply it to all rows.

    The validation split (the first rows by ``row_id``) is excluded from fitting to prevent data leakage. Returns
    one row per subscriber row and feature; validation values are not clipped to the fitted range.
    """
    folder = resolve_work_folder(spark, "scaler", output)
    subscribers = read_table(spark, data_dir, "subscribers")
    split_df = ordered_split(
        subscribers, "row_id", validation_share, first="validation", rest="train"
    )
    train_df = split_df.filter("split = 'train'")
    Scaler.fit(train_df, SCALED_FEATURES).save(spark, f"{folder}/scaler.json")

    scaler = Scaler.load(spark, f"{folder}/scaler.json")
    scaled_cols = {
        f"{name}_standardised": scaler.standardised(name) for name in SCALED_FEATURES
    }
    scaled_cols |= {f"{name}_minmax": scaler.minmax(name) for name in SCALED_FEATURES}
    scaled_stats = Scaler.fit(train_df.withColumns(scaled_cols), list(scaled_cols))
    files.write_report(
        spark, f"{folder}/report.json", train_after_scaling=scaled_stats.as_dict()
    )

    feature_rows = [
        (F.lit(name), scaler.standardised(name), scaler.minmax(name))
        for name in SCALED_FEATURES
    ]
    scaled_df = split_df.select(
        "row_id", "split", stack_rows(feature_rows, "feature", "standardised", "minmax")
    )
    return scaled_df.select("row_id", "feature", "split", "standardised", "minmax")
