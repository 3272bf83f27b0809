"""Stratified folds, class weights and resampling for the imbalanced churn label."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets.churn import with_label
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.operators.resampling import (
    repeat_rows,
    smote,
    with_resampling_counts,
    with_class_weights,
)
from modelyard.operators.splitting import split_audit, stratified_folds
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import write_folder
from modelyard.sources.tables import read_table

__all__ = [
    "class_weights",
    "stratified_kfold",
    "class_rebalancing",
    "smote_oversampling",
]


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled subscriber a weight that balances the two classes.

    Without weights, a classifier can score well by always predicting the majority class. ``positive_scale`` is the
    same correction as a single factor, for algorithms that weight only the positive class.
    """
    labelled_df = with_label(read_table(spark, data_dir, "subscribers")).select(
        "row_id", "label"
    )
    return with_class_weights(labelled_df, "label")


def stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign labelled subscribers to stratified folds with the same churn rate.

    With a rare label, unstratified folds would vary in difficulty. Within each class, fold sizes differ by at most
    one row. Fold sizes and churn rates are written to ``report.json``.
    """
    labelled_df = with_label(read_table(spark, data_dir, "subscribers")).select(
        "row_id", "label"
    )
    folds_df = materialise(
        stratified_folds(labelled_df, "row_id", "label", folds, seed)
    )
    report_path = f"{resolve_work_folder(spark, 'folds', output)}/report.json"
    files.write_report(spark, report_path, folds=split_audit(folds_df, "fold", "label"))
    return folds_df


def class_rebalancing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write oversampled and undersampled subscriber tables, and return each row's copy count in both.

    Intended for algorithms without sample weight support. Oversampling replicates minority rows as evenly as
    possible, and undersampling keeps a random subset of the majority class. Both balance the classes exactly.
    """
    folder = resolve_work_folder(spark, "rebalanced", output)
    labelled_df = with_label(read_table(spark, data_dir, "subscribers"))
    counts_df = materialise(
        with_resampling_counts(labelled_df, "row_id", "label", seed)
    )

    def write_resampled(table_name: str, copies_col: str) -> None:
        write_folder(
            repeat_rows(counts_df, copies_col).select(*labelled_df.columns),
            f"{folder}/{table_name}",
        )

    run_concurrently(
        spark,
        [
            partial(write_resampled, "oversampled", "over_copies"),
            partial(write_resampled, "undersampled", "under_copies"),
        ],
    )
    return counts_df.select("row_id", "label", "over_copies", "under_copies")


def smote_oversampling(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic minority-class customers with SMOTE until the classes are balanced.

    Interpolated rows are less prone to overfitting than duplicates. Returns only the synthetic rows, each with the
    IDs of the two source rows it was interpolated between.
    """
    feature_cols = ["age", "tenure", "monthly_charges"]
    non_null_df = with_label(read_table(spark, data_dir, "subscribers")).dropna(
        subset=feature_cols
    )
    return smote(non_null_df, "row_id", "label", feature_cols, k, seed)
