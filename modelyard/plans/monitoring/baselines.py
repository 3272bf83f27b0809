"""Training data baselines, and sampling of the requests to compare against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_CATEGORIES, CHURN_FEATURES
from modelyard.datasets.traffic import load_distinct_requests
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.operators.profiling import HISTOGRAM_BINS, compute_histograms
from modelyard.operators.reshape import to_numeric_columns
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources.formats import round_trip_csv
from modelyard.sources.tables import read_table
from modelyard.stores.baseline import Baseline

__all__ = ["monitoring_baseline", "baseline_histograms", "capture_sampling"]

# Maximum percentage of an hour's requests in which a feature may be missing.
MAX_MISSING_PCT = 5


def monitoring_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save statistics and constraints for the churn features. The monitors use ``output`` as their baseline.

    Returns one row per feature. Numeric features have moments, exact quartiles and a range; categorical features
    have the ``domain`` of values seen in training.
    """
    folder = resolve_work_folder(spark, "baseline", output)
    features = read_table(spark, data_dir, "subscribers").select(
        *CHURN_FEATURES, *CHURN_CATEGORIES
    )
    raw_df = round_trip_csv(features, f"{folder}/data")
    train_df = materialise(
        raw_df.withColumns(to_numeric_columns(raw_df, CHURN_FEATURES))
    )
    baseline = Baseline(spark, folder)
    write_tasks = [
        lambda: baseline.save_constraints(train_df, CHURN_FEATURES, CHURN_CATEGORIES),
        lambda: baseline.save_statistics(train_df, CHURN_FEATURES),
        lambda: baseline.save_distribution(train_df, CHURN_FEATURES),
    ]
    run_concurrently(spark, write_tasks)
    profile = baseline.constraints().join(
        baseline.statistics().select("feature", "q1", "q2", "q3"), "feature", "left"
    )
    stat_columns = ["mean", "std_dev", "min_value", "q1", "q2", "q3", "max_value"]
    domains = (
        baseline.domains()
        .groupBy("feature")
        .agg(F.expr("sort_array(collect_list(value)) as seen"))
    )
    domain = F.expr("if(kind = 'categorical', coalesce(seen, array()), null) as domain")
    return profile.join(domains, "feature", "left").select(
        "feature", "kind", "present", "completeness", *stat_columns, domain
    )


def get_or_create_request_constraints(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Return the saved request feature constraints, creating them from the subscribers table if none exist."""
    baseline = Baseline(spark, folder)
    if not baseline.has_constraints():
        baseline.save_constraints(
            read_table(spark, data_dir, "subscribers"), CHURN_FEATURES
        )
    constraints = baseline.constraints()
    return constraints.filter(constraints["feature"].isin(*CHURN_FEATURES))


def baseline_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram with cumulative proportions for each churn feature.

    The histograms show the expected distribution of live data. The bins span each feature's training range, and
    empty bins are included.
    """
    return compute_histograms(
        read_table(spark, data_dir, "subscribers"), CHURN_FEATURES, bins
    )


def is_captured(percentage: float, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a request is sampled. Raising the percentage only adds requests, and 100 selects them all."""
    if not 0 <= percentage <= 100:
        raise ValueError(f"a percentage lies from 0 to 100, not at {percentage}")
    return uniform(seed, "capture", "request_id") < percentage / 100


def capture_sampling(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = (10, 50),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag whether each request is captured at each sampling percentage.

    Capturing everything is expensive on a busy endpoint. Sampling depends only on ``request_id`` and the seed, so
    duplicate requests get the same result and a smaller sample is a subset of a larger one.
    """
    sample_flags = {
        f"in_{percentage}_pct": is_captured(percentage, seed)
        for percentage in percentages
    }
    return load_distinct_requests(spark, data_dir, "endpoint_name").withColumns(
        sample_flags
    )
