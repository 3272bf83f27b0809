"""Longer-term drift detection: daily feature drift, categorical drift between extracts, and prediction drift."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_CATEGORIES, CHURN_FEATURES
from modelyard.datasets.traffic import (
    VARIANT_KEYS,
    load_evaluated_predictions,
    parse_valid_requests,
)
from modelyard.functions.columns import alias_columns
from modelyard.operators.cleaning import once_each
from modelyard.operators.drift import (
    category_changes,
    chi_square_test,
    constraint_violations,
    mean_shift,
)
from modelyard.operators.evaluation import (
    DECISION_THRESHOLD,
    compute_classification_metrics,
)
from modelyard.operators.reshape import melt, melt_numbers
from modelyard.plans.monitoring.baselines import MAX_MISSING_PCT
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources.tables import read_table
from modelyard.stores.baseline import Baseline

__all__ = [
    "feature_mean_shift",
    "chi_square_drift",
    "category_diff",
    "prediction_drift",
    "model_quality_monitor",
    "extract_constraint_violations",
]

# Extracts on or after this date form the current period; earlier ones form the baseline.
CURRENT_PERIOD_START = date(2023, 10, 1)

ENDPOINT_DAY_KEYS = ("endpoint_name", "request_date")


def feature_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily shifts in the mean and variance of each endpoint's features against the training data.

    A model is only known to work on inputs similar to its training data. ``mean_drift`` is a two-sample z-test at
    the 5% significance level, and ``variance_drift`` means that the standard deviation has at least doubled.
    """
    valid_df = parse_valid_requests(
        read_table(spark, data_dir, "endpoint_requests"),
        "request_id",
        "endpoint_name",
        "ts",
    )
    requests = once_each(
        valid_df,
        ["request_id"],
        "endpoint_name",
        *alias_columns(request_date="date(ts)"),
        *CHURN_FEATURES
    )
    baseline = melt_numbers(read_table(spark, data_dir, "subscribers"), CHURN_FEATURES)
    return mean_shift(
        melt(requests, CHURN_FEATURES, ENDPOINT_DAY_KEYS), baseline, ENDPOINT_DAY_KEYS
    )


def chi_square_drift(
    spark: SparkSession, data_dir: str, current_from: date = CURRENT_PERIOD_START
) -> DataFrame:
    """Test whether the distribution of each categorical subscriber feature has changed since the baseline extracts.

    Returns one row per feature; use ``category_diff`` to see which categories changed. A feature with a single
    category, or with no values in one of the periods, cannot be tested and is not flagged as ``drifted``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return chi_square_test(
        subscribers, CHURN_CATEGORIES, F.col("extract_date") < current_from
    )


def category_diff(
    spark: SparkSession, data_dir: str, current_from: date = CURRENT_PERIOD_START
) -> DataFrame:
    """Find the subscriber categories that have appeared or disappeared since the baseline extracts.

    The encoder has no feature for a ``current_only`` category, so the model silently treats it as another category.
    Returns one row per feature and category, with its proportion in each period.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return category_changes(
        subscribers, CHURN_CATEGORIES, F.col("extract_date") < current_from
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each endpoint's daily mean prediction, confidence and error rate, using its first day as the baseline.

    The first two need no ground truth, so they give an early warning. The error rate covers only the ``labelled``
    predictions, evaluated against their latest reported outcome.
    """
    predictions = load_evaluated_predictions(spark, data_dir, "endpoint_name", "ts")
    aggs = alias_columns(
        predictions="count(*)",
        mean_probability="avg(churn_probability)",
        mean_confidence="avg(greatest(churn_probability, 1 - churn_probability))",
        labelled="count(is_correct)",
        error_rate="avg(int(not is_correct))",
    )
    daily_metrics = predictions.groupBy(
        "endpoint_name", *alias_columns(request_date="date(ts)")
    ).agg(*aggs)
    # Window partitions stay small: one row per day.
    endpoint_window = Window.partitionBy("endpoint_name").orderBy("request_date")
    baseline_columns = alias_columns(
        baseline_probability=F.first("mean_probability").over(endpoint_window),
        baseline_confidence=F.first("mean_confidence").over(endpoint_window),
        baseline_error_rate=F.first("error_rate").over(endpoint_window),
    )
    return daily_metrics.select("*", *baseline_columns)


def model_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's daily classification metrics over the served predictions that have ground truth.

    The metrics match those of the pre-release evaluation, so production quality can be compared with test set
    performance.
    """
    labelled = load_evaluated_predictions(spark, data_dir, *VARIANT_KEYS, "ts").filter(
        "churned is not null"
    )
    scores = materialise(
        labelled.select(
            *VARIANT_KEYS,
            *alias_columns(request_date="date(ts)"),
            "churned",
            "churn_probability"
        )
    )
    # Endpoints predict Yes only when the probability is strictly greater than the threshold.
    threshold = math.nextafter(DECISION_THRESHOLD, 1)
    return compute_classification_metrics(
        scores,
        [*VARIANT_KEYS, "request_date"],
        "churned",
        "churn_probability",
        threshold,
    )


def extract_constraint_violations(
    spark: SparkSession,
    data_dir: str,
    baseline_folder: str | None = None,
    current_from: date = CURRENT_PERIOD_START,
) -> DataFrame:
    """Check each current extract against a saved baseline for missing or out-of-range values and unseen categories.

    A feature is flagged as ``missing`` if its completeness fell by more than ``MAX_MISSING_PCT`` percentage points.
    If the folder has no baseline, one is created from the earlier extracts.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    is_current = F.col("extract_date") >= current_from
    baseline = Baseline(spark, resolve_work_folder(spark, "baseline", baseline_folder))
    if not baseline.has_constraints():
        baseline.save_constraints(
            subscribers.filter(~is_current), CHURN_FEATURES, CHURN_CATEGORIES
        )
    current_df = subscribers.filter(is_current)
    numeric_df = melt_numbers(current_df, CHURN_FEATURES, ["extract_date"])
    categorical_df = melt(current_df, CHURN_CATEGORIES, ["extract_date"])
    constraints = baseline.constraints()
    domains = baseline.domains()
    return constraint_violations(
        numeric_df,
        categorical_df,
        constraints,
        domains,
        ["extract_date"],
        MAX_MISSING_PCT,
    )
