"""Preprocessing of subscriber extracts into numeric input channels for churn model training."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import with_label, with_numeric_total
from modelyard.functions import statistics
from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.functions.numeric import (
    flag,
    log1p_or_zero,
    ratio_or_zero,
    right_closed_bins,
)
from modelyard.operators import imputation
from modelyard.operators.cleaning import deduplicate_rows
from modelyard.operators.encoding import FeatureEncoder
from modelyard.operators.profiling import count_nulls
from modelyard.operators.reshape import numeric_columns, text_columns
from modelyard.operators.splitting import SPLIT_SHARES, split_audit, stratified_split
from modelyard.session import (
    run_concurrently,
    materialise,
    ensure_min_partitions,
    resolve_work_folder,
)
from modelyard.sources import files
from modelyard.sources.formats import read_csv, round_trip_csv, write_folder
from modelyard.sources.tables import SCHEMAS, read_table

__all__ = [
    "prepare_churn_files",
    "churn_preparation",
    "prepare_new_churn_files",
    "churn_preparation_apply",
]

log = logging.getLogger(__name__)

# Tenure in months: the lower edge and label of each bin, and the maximum tenure of a new customer.
TENURE_EDGES = (0, 12, 24, 48, 72)
TENURE_GROUPS = ("0-12m", "13-24m", "25-48m", "49-72m", "72m+")
NEW_CUSTOMER_MONTHS = 6

# Cutoff date: ``churn_preparation_apply`` fits on earlier extracts and transforms those on or after it.
FIRST_NEW_EXTRACT = date(2024, 1, 1)

SCALING_TOLERANCE = 1e-6
_NON_FEATURE_COLUMNS = ("row_id", "customer_id", "label")


def clean_extracts(extracts: DataFrame) -> tuple[DataFrame, dict]:
    """Return the labelled rows after mean/mode imputation and deduplication, along with a cleaning report."""
    spark = extracts.sparkSession
    labelled_df = materialise(
        with_numeric_total(with_label(extracts)).drop("extract_date", "churn")
    )
    features = labelled_df.drop(*_NON_FEATURE_COLUMNS)
    null_counts_expr = F.struct(
        *[F.count_if(F.isnull(name)).alias(name) for name in features.columns]
    )
    means_expr = F.struct(
        *[statistics.mean(name).alias(name) for name in numeric_columns(features)]
    )
    actions = [
        features.agg(F.count("*"), null_counts_expr, means_expr).first,
        lambda: imputation.compute_modes(features, text_columns(features)),
    ]
    (rows_before, nulls_before, means), modes = run_concurrently(spark, actions)
    nulls_before = nulls_before.asDict()
    means = means.asDict()
    cleaned_df = materialise(
        deduplicate_rows(imputation.fill_nulls(labelled_df, means | modes), "row_id")
    )
    rows_after, nulls_after = count_nulls(cleaned_df.drop(*_NON_FEATURE_COLUMNS))
    report = {
        "fill_values": means | modes,
        "nulls_before": nulls_before,
        "nulls_after": nulls_after,
    }
    return cleaned_df, {**report, "repeats_removed": rows_before - rows_after}


def with_derived_features(subscribers: DataFrame) -> DataFrame:
    """Add the tenure group, monthly-to-total charges ratio, log of total charges and new customer flag."""
    derived_cols = alias_columns(
        tenure_group=right_closed_bins("tenure", TENURE_EDGES, TENURE_GROUPS),
        charges_ratio=ratio_or_zero("monthly_charges", "total_charges"),
        log_total_charges=log1p_or_zero("total_charges"),
        is_new_customer=flag(F.col("tenure") <= NEW_CUSTOMER_MONTHS),
    )
    return subscribers.select("*", *derived_cols)


def fit_preparation(extracts: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """Fit and save the fill values, categories, features and scaling. Return the unencoded rows and cleaning report."""
    spark = extracts.sparkSession
    cleaned_df, report = clean_extracts(extracts)
    derived_df = with_derived_features(cleaned_df).drop("customer_id")
    FeatureEncoder(spark, folder).learn(derived_df.drop(*_NON_FEATURE_COLUMNS))
    files.write_json(spark, f"{folder}/fill_values.json", report["fill_values"])
    return derived_df, report


def prepare_extracts(
    extracts: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, dict]:
    """Clean, derive features, encode, scale and split, writing ``channels``, ``preparation`` and ``report.json``.

    Scaling is fitted on all rows, so the channels share one scale. Returns every row's features and the report.
    """
    spark = extracts.sparkSession
    id_cols = ["row_id", "label", "split"]
    derived_df, report = fit_preparation(extracts, f"{folder}/preparation")
    split_df = materialise(
        stratified_split(derived_df, "row_id", "label", seed=seed).hint("rebalance")
    )
    encoder = FeatureEncoder(spark, f"{folder}/preparation")
    transforms = [
        partial(fn, ensure_min_partitions(split_df), id_cols, new_rows=False)
        for fn in (encoder.apply, encoder.csv_lines)
    ]
    scaled_df, csv_lines = run_concurrently(spark, transforms)

    def write_channel(split: str) -> None:
        labelled_lines = csv_lines.filter(F.col("split") == split).select(
            F.concat_ws(",", "label", "line")
        )
        write_folder(labelled_lines, f"{folder}/channels/{split}", "text")

    checks = [
        lambda: _check_scaling(scaled_df),
        lambda: split_audit(split_df, "split", "label"),
    ]
    writes = [partial(write_channel, split) for split in SPLIT_SHARES]
    *_, report["scaling"], report["splits"] = run_concurrently(
        spark, [*writes, *checks], limit=5
    )
    files.write_report(spark, f"{folder}/report.json", **report)
    return scaled_df, report


def prepare_new_extracts(
    extracts: DataFrame, preparation_folder: str, output_folder: str
) -> DataFrame:
    """Apply saved preprocessing to new rows and write the features as headerless CSV in training column order."""
    spark = extracts.sparkSession
    input_df = with_numeric_total(extracts).drop("extract_date", "churn", "customer_id")
    imputed_df = imputation.fill_nulls(
        input_df, files.read_json(spark, f"{preparation_folder}/fill_values.json")
    )
    derived_df = with_derived_features(imputed_df)
    encoder = FeatureEncoder(spark, preparation_folder)
    write_folder(
        encoder.csv_lines(derived_df, ["row_id"]).select("line"), output_folder, "text"
    )
    return encoder.apply(derived_df, ["row_id"]).select(
        "row_id", "feature", "scaled_value", "unseen"
    )


def _check_scaling(scaled_df: DataFrame) -> dict:
    """Return the maximum errors from zero mean and unit standard deviation, warning if either exceeds the tolerance.

    Constant features are excluded from the standard deviation check.
    """
    moments = alias_columns(
        mean="avg(scaled_value)", deviation=statistics.deviation("scaled_value")
    )
    errors = alias_columns(
        mean_error="max(abs(mean))",
        deviation_error="max(abs(nullif(deviation, 0) - 1))",
    )
    summary = (
        scaled_df.groupBy("feature")
        .agg(*moments)
        .agg(*alias_columns(features="count(*)"), *errors)
        .first()
    )
    if max(summary.mean_error or 0, summary.deviation_error or 0) > SCALING_TOLERANCE:
        log.warning("some features are not standardised: %s", summary)
    return summary.asDict()


def prepare_churn_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
    seed: int = DEFAULT_SEED,
) -> dict:
    """Preprocess a folder of CSV extracts with headers and return the report."""
    extracts = read_csv(
        spark, input_folder, SCHEMAS["subscribers"], multiline=multiline
    )
    return prepare_extracts(extracts, output_folder, seed)[1]


def churn_preparation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Preprocess the subscriber table for training and return the scaled features in long format.

    Imputes nulls, deduplicates rows, encodes categoricals and standardises all features, since a neural network needs
    numeric inputs on a similar scale. The 70/15/15 split is stratified, so all channels have the same churn rate.
    """
    folder = resolve_work_folder(spark, "churn-preparation", output)
    scaled_df, _ = prepare_extracts(
        round_trip_csv(read_table(spark, data_dir, "subscribers"), f"{folder}/raw"),
        folder,
        seed,
    )
    return scaled_df.select("row_id", "feature", "label", "scaled_value", "split")


def prepare_new_churn_files(
    spark: SparkSession,
    preparation_folder: str,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
) -> DataFrame:
    """Transform new CSV extracts with headers into model features, using only the saved preprocessing artifacts."""
    extracts = read_csv(
        spark, input_folder, SCHEMAS["subscribers"], multiline=multiline
    )
    return prepare_new_extracts(extracts, preparation_folder, output_folder)


def churn_preparation_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_extract: date = FIRST_NEW_EXTRACT,
) -> DataFrame:
    """Fit preprocessing on extracts before ``first_new_extract`` and apply it to all rows from that date onwards.

    New rows do not affect the fitted parameters. A category not seen in training is encoded as 0 in all of its
    column's one-hot features, which are flagged ``unseen``.
    """
    folder = resolve_work_folder(spark, "churn-preparation", output)
    subscribers = read_table(spark, data_dir, "subscribers")
    is_new = F.col("extract_date") >= first_new_extract
    fit_preparation(subscribers.filter(~is_new), f"{folder}/preparation")
    return prepare_new_extracts(
        subscribers.filter(is_new), f"{folder}/preparation", f"{folder}/new_rows"
    )
