"""Out-of-fold predictions from a class-weighted logistic regression."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.models.logistic import LogisticModel
from modelyard.operators.resampling import count_classes
from modelyard.session import run_concurrently


def out_of_fold_probability(
    df: DataFrame, label: str, features: Sequence[str], num_folds: int
) -> Column:
    """Return each row's positive-class probability from a model trained with that row's ``fold`` held out.

    Each fit rescans ``df``, so materialise it first. All folds are then scored in a single pass.
    """
    fit_jobs = [
        partial(_fit_balanced, df.filter(F.col("fold") != fold), label, features)
        for fold in range(num_folds)
    ]
    return F.array(
        *[
            model.probability()
            for model in run_concurrently(df.sparkSession, fit_jobs, num_folds)
        ]
    )[F.col("fold")]


def _fit_balanced(
    train: DataFrame, label: str, features: Sequence[str]
) -> LogisticModel:
    """Fit a logistic regression with balanced class weights."""
    negatives, positives = count_classes(train, label)
    if not (negatives and positives):
        return LogisticModel(0.0, {})
    return LogisticModel.fit(
        train,
        label,
        features,
        F.when(F.col(label) == 1, negatives / positives).otherwise(1.0),
    )
