"""Holdout evaluation metrics for previously trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import evaluation
from modelyard.operators.reshape import columns_except
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources.formats import write_folder
from modelyard.sources.tables import read_table

__all__ = [
    "classification_evaluation",
    "roc_curve",
    "threshold_sweep",
    "regression_evaluation",
]


def read_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classification holdout scores that are valid probabilities."""
    return read_table(spark, data_dir, "holdout_scores").filter(
        "task = 'classification' and y_pred between 0 and 1"
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_classifier_scores(spark, data_dir).filter("y_true in (0, 1)")


def classification_evaluation(
    spark: SparkSession, data_dir: str, threshold: float = evaluation.DECISION_THRESHOLD
) -> DataFrame:
    """Compute each classifier's confusion matrix, rates, exact AUC, log loss and fitness tier.

    Accuracy alone is misleading on imbalanced classes; AUC and log loss do not depend on the threshold. Rows with
    a label other than 0 or 1, or a score outside [0, 1], are excluded.
    """
    scores = _read_labelled_scores(spark, data_dir)
    return evaluation.compute_classification_metrics(
        scores, ["model_name"], "y_true", "y_pred", threshold
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC curve and flag the threshold that maximises Youden's J.

    The curve shows the trade-off between true and false positive rates, with one point per distinct score. No
    threshold is flagged if a model's test set contains only one class.
    """
    return evaluation.compute_roc_curve(
        _read_labelled_scores(spark, data_dir), ["model_name"], "y_true", "y_pred"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, percentages: Sequence[int] = (30, 50, 70)
) -> DataFrame:
    """Compute each classifier's precision-recall trade-off at the given decision thresholds.

    A low threshold suits a cheap retention offer and a high one a costly offer. Rates with a zero denominator are 0.
    """
    scores = _read_labelled_scores(spark, data_dir)
    return evaluation.compute_metrics_at_thresholds(
        scores, ["model_name"], "y_true", "y_pred", percentages
    )


def regression_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Give each price model's errors, and write them as JSON lines with paths such as ``metrics.rmse``.

    RMSE stresses large misses and MAE the typical one. A true price of 0 makes ``mape`` huge, so ``mape_nonzero``
    leaves such rows out.
    """
    predictions = read_table(spark, data_dir, "holdout_scores").filter(
        "task = 'regression'"
    )
    metrics = materialise(
        evaluation.regression_metrics(predictions, ["model_name"], "y_true", "y_pred")
    )
    report = metrics.select(
        "model_name", F.struct(*columns_except(metrics, "model_name")).alias("metrics")
    )
    write_folder(
        report,
        f"{resolve_work_folder(spark, 'regression-metrics', output)}/report",
        "json",
    )
    return metrics
