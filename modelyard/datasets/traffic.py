"""Captured endpoint requests, their delayed ground truth, and metric samples from the serving instances.

Requests and samples may be logged more than once. Functions that take a DataFrame preserve duplicates and also
support streaming; those that take a data directory return deduplicated requests or samples.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_FEATURES, predicts_churn
from modelyard.functions.columns import ColumnLike, alias_columns
from modelyard.functions.parsing import parse_json_field, filter_without_pushdown
from modelyard.functions.temporal import period_start
from modelyard.operators.cleaning import once_each
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.session import ensure_min_partitions
from modelyard.sources.tables import read_table

VARIANT_KEYS = ("endpoint_name", "variant_name")
SAMPLE_KEYS = ("instance_id", "ts")

IS_SUCCESS = "status_code between 200 and 299"
IS_CLIENT_ERROR = "status_code between 400 and 499"
IS_SERVER_ERROR = "status_code between 500 and 599"
IS_JSON = "content_type <=> 'application/json'"

# A serverless endpoint incurs a cold start after being idle for longer than this.
IDLE_GAP = timedelta(seconds=300)


def load_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: ColumnLike
) -> DataFrame:
    """Load the given request columns, deduplicated by ``request_id``."""
    return once_each(
        read_table(spark, data_dir, "endpoint_requests"), ["request_id"], *columns
    )


def load_distinct_samples(
    spark: SparkSession, data_dir: str, *columns: ColumnLike
) -> DataFrame:
    """Load the given instance metric columns, deduplicated by instance and timestamp."""
    return once_each(
        read_table(spark, data_dir, "instance_metrics"), SAMPLE_KEYS, *columns
    )


def summarise_periods(
    requests: DataFrame,
    duration: timedelta,
    percentiles: dict[str, dict[str, float]],
    *aggregates: Column
) -> DataFrame:
    """Apply ``aggregate_with_percentiles`` to distinct requests per ``endpoint_name`` and ``period_start``.

    The aggregates may reference ``status_code`` and the columns in ``percentiles``.
    """
    period = period_start("ts", duration).alias("period_start")
    windowed_df = requests.select(
        "request_id", "endpoint_name", period, "status_code", *percentiles
    )
    return aggregate_with_percentiles(
        windowed_df,
        ["endpoint_name", "period_start"],
        percentiles,
        *aggregates,
        distinct=True
    )


def request_features() -> Column:
    """Parse ``features`` from a JSON ``request_body`` as an array of nullable doubles."""
    return parse_json_field("request_body", "features", "array<double>")


def feature_columns(features_col: str) -> list[Column]:
    """Expand a feature array into one column per churn feature."""
    return [
        F.col(features_col)[index].alias(name)
        for index, name in enumerate(CHURN_FEATURES)
    ]


def parse_valid_requests(requests: DataFrame, *keep_cols: str) -> DataFrame:
    """Keep JSON requests with exactly one number or null per churn feature, and expand the features into columns."""
    bodies_df = ensure_min_partitions(
        requests.filter(IS_JSON).select(*keep_cols, "request_body")
    )
    features = filter_without_pushdown(
        request_features(), lambda values: F.size(values) == len(CHURN_FEATURES)
    )
    return bodies_df.select(*keep_cols, features.alias("_features")).select(
        *keep_cols, *feature_columns("_features")
    )


def parse_served_predictions(requests: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse ``churn_probability`` from HTTP 200 responses, keeping rows where it is in ``[0, 1]``."""
    responses_df = requests.filter(F.col("status_code") == 200).filter(
        F.col("response_body").contains("{")
    )
    probability = parse_json_field("response_body", "churn_probability", "double")
    valid_probability = filter_without_pushdown(
        probability, lambda value: value.between(0, 1)
    )
    return ensure_min_partitions(
        responses_df.select(*keep_cols, "response_body")
    ).select(*keep_cols, valid_probability.alias("churn_probability"))


def load_latest_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid ``churned`` label for each request. Ties on ``reported_at`` resolve to 1."""
    outcomes = read_table(spark, data_dir, "request_outcomes").filter(
        "churned in (0, 1)"
    )
    return outcomes.groupBy("request_id").agg(
        *alias_columns(
            churned="int(max(if(churned = 1, reported_at, null)) <=> max(reported_at))"
        )
    )


def is_correct(prediction_col: str | None = None) -> Column:
    """Return whether the prediction matches ``churned``, or null if there is no ground truth.

    Uses the boolean ``prediction_col`` if given, otherwise the thresholded ``churn_probability``.
    """
    return (F.col(prediction_col) if prediction_col else predicts_churn()) == (
        F.col("churned") == 1
    )


def load_evaluated_predictions(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    """Load deduplicated served predictions and add ``is_correct`` based on the latest ground truth."""
    logged_df = parse_served_predictions(
        read_table(spark, data_dir, "endpoint_requests"), "request_id", *keep_cols
    )
    # Deduplicating on the join key leaves the rows already partitioned for the join.
    predictions = logged_df.dropDuplicates(["request_id"])
    return predictions.join(
        load_latest_ground_truth(spark, data_dir), "request_id", "left"
    ).withColumn("is_correct", is_correct())
