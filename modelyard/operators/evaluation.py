"""Exact classification and regression metrics, computed for any number of models at once.

For classifiers, ``label`` is 0 or 1 and ``score`` is the positive-class probability. Neither may be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions import statistics
from modelyard.functions.columns import ColumnLike, as_column, alias_columns
from modelyard.functions.numeric import exact_product, ratio_or_zero
from modelyard.operators.ordering import (
    group_max,
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
)

DECISION_THRESHOLD = 0.5
MAX_LOSS = 100.0
# Lower bound on the MAPE denominator.
MACHINE_EPSILON = 2.0**-52

_FIT_TIER_SQL = """case when accuracy > 0.85D and recall_rate > 0.80D then 'strong'
                    when accuracy > 0.75D then 'acceptable' else 'weak' end"""


def capped_log_loss(probability: ColumnLike) -> Column:
    """Return the log loss for the probability assigned to the true class, capped at ``MAX_LOSS``."""
    return F.least(-F.ln(probability), F.lit(MAX_LOSS))


def log_loss(label: ColumnLike, score: ColumnLike) -> Column:
    """Return the per-row binary cross-entropy."""
    score = as_column(score)
    return capped_log_loss(F.when(as_column(label) == 1, score).otherwise(1 - score))


def compute_classification_metrics(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    score: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion matrix at ``score >= threshold``, derived rates, AUC, log loss and fit tier."""
    predicted_positive = F.col("score") >= threshold
    losses = F.col("positives") * capped_log_loss("score") + F.col(
        "negatives"
    ) * capped_log_loss(1 - F.col("score"))
    sums = alias_columns(
        n="sum(positives + negatives)",
        tp=F.sum(F.when(predicted_positive, F.col("positives")).otherwise(0)),
        fp=F.sum(F.when(predicted_positive, F.col("negatives")).otherwise(0)),
        fn=F.sum(F.when(~predicted_positive, F.col("positives")).otherwise(0)),
        tn=F.sum(F.when(~predicted_positive, F.col("negatives")).otherwise(0)),
        # Concordant pairs for AUC: for each negative, count the higher-scoring positives, with ties counting half.
        ordered_pairs="sum(negatives * (tp - positives / 2))",
        loss=F.sum(losses),
    )
    metrics = alias_columns(
        actual_rate="(tp + fn) / n",
        predicted_rate="(tp + fp) / n",
        accuracy="(tp + tn) / n",
        precision_rate=_precision(),
        recall_rate=_recall(),
        specificity=ratio_or_zero("tn", F.expr("tn + fp")),
        f1=_f1(),
        auc="try_divide(ordered_pairs, double(tp + fn) * (fp + tn))",
        log_loss="loss / n",
    )
    totals = (
        _cumulative_counts(_with_rank_key(df, by, label, score), by)
        .groupBy(*by)
        .agg(*sums)
    )
    return totals.select(*by, "n", "tp", "fp", "fn", "tn", *metrics).withColumn(
        "fit_tier", F.expr(_FIT_TIER_SQL)
    )


def compute_roc_curve(
    df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Compute each group's ROC curve: the origin, then one point per distinct score in descending order.

    ``is_best`` marks the first point with the largest Youden's J, ``tpr - fpr``, compared as exact fractions.
    """
    predictions = _with_rank_key(df, by, label, score)
    youden = exact_product("tp", "all_negatives") - exact_product("fp", "all_positives")
    points = _cumulative_counts(predictions, by).withColumn(
        "merit", F.struct(*alias_columns(youden=youden, earliness="-point_no"))
    )
    # Explode the first point to add the origin, which is the best point if no J is above 0.
    with_origin = with_window_measures(
        points, by, ["rank_key"], predictions, best=group_max("merit")
    ).withColumn(
        "is_origin",
        F.expr("explode(if(point_no = 1, array(true, false), array(false)))"),
    )
    curve = with_origin.selectExpr(
        *by,
        "all_positives",
        "all_negatives",
        "if(is_origin, 0, point_no) as point_no",
        "if(is_origin, null, score) as threshold",
        "if(is_origin, 0, tp) as tp",
        "if(is_origin, 0, fp) as fp",
        "if(best.youden > 0, merit = best and not is_origin, is_origin) as is_best",
    )
    return curve.selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, all_positives) as tpr",
        "try_divide(fp, all_negatives) as fpr",
        "is_best and all_positives > 0 and all_negatives > 0 as is_best",
    )


def compute_metrics_at_thresholds(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    score: str,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per group and ``threshold_pct`` in one aggregation."""
    is_positive = F.col(label) == 1

    def build_confusion_matrix(threshold_pct: int) -> Column:
        predicted_positive = F.col(score) >= threshold_pct / 100
        counts = alias_columns(
            tp=F.count_if(predicted_positive & is_positive),
            fp=F.count_if(predicted_positive & ~is_positive),
            fn=F.count_if(~predicted_positive & is_positive),
            tn=F.count_if(~predicted_positive & ~is_positive),
        )
        return F.struct(F.lit(threshold_pct).alias("threshold_pct"), *counts)

    matrices = df.groupBy(*by).agg(
        F.array(*map(build_confusion_matrix, threshold_pcts)).alias("matrices")
    )
    rates = alias_columns(precision_rate=_precision(), recall_rate=_recall(), f1=_f1())
    return matrices.select(*by, F.inline("matrices")).select("*", *rates)


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return F.sqrt(F.avg(error * error))


def regression_metrics(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute each group's RMSE, MAE, R-squared and MAPE (as a fraction, with and without zero actuals)."""
    y_true = F.col(actual)
    error = F.col(actual) - F.col(predicted)
    relative_error = F.abs(error) / F.greatest(F.abs(y_true), F.lit(MACHINE_EPSILON))
    metrics = alias_columns(
        n=F.count("*"),
        rmse=rmse(actual, predicted),
        mae=F.avg(F.abs(error)),
        r2=1 - F.try_divide(F.avg(error * error), statistics.variance(y_true)),
        mape=F.avg(relative_error),
        mape_nonzero=F.avg(F.when(y_true != 0, relative_error)),
    )
    return df.dropna(subset=[actual, predicted]).groupBy(*by).agg(*metrics)


def _with_rank_key(
    df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Select the grouping columns, ``is_positive`` and a ``rank_key`` that sorts by descending score."""
    return df.select(
        *by, *alias_columns(is_positive=F.col(label) == 1, rank_key=0.0 - F.col(score))
    )


def _cumulative_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct ``score``, plus cumulative counts at or above that score (``tp``, ``fp``)."""
    class_counts = alias_columns(
        positives="count_if(is_positive)", negatives="count_if(not is_positive)"
    )
    counts = (
        predictions.groupBy(*by, "rank_key")
        .agg(*class_counts)
        .withColumn("score", 0.0 - F.col("rank_key"))
    )
    return with_window_measures(
        counts,
        by,
        ["rank_key"],
        predictions,
        point_no=row_number(),
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    )


def _precision() -> Column:
    return ratio_or_zero("tp", F.expr("tp + fp"))


def _recall() -> Column:
    return ratio_or_zero("tp", F.expr("tp + fn"))


def _f1() -> Column:
    return ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))
