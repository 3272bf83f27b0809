"""Monthly extracts of telecom subscribers with churn labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.parsing import parse_decimal
from modelyard.operators.evaluation import DECISION_THRESHOLD
from modelyard.operators.quality import QualityRules
from modelyard.sources.tables import read_table

# Churn model features, in the order they appear in a request.
CHURN_FEATURES = ("age", "tenure", "monthly_charges", "total_charges", "num_services")
CHURN_CATEGORIES = ("gender", "contract", "internet_service", "payment_method")

# Valid ranges and categories for subscriber records.
CHURN_RULES = QualityRules(
    key="customer_id",
    ranges={
        "age": (18, 100),
        "tenure": (0, 120),
        "monthly_charges": (0, 1000),
        "total_charges": (0, 100_000),
    },
    categories={"gender": ("Male", "Female", "Other"), "churn": ("Yes", "No")},
)


def with_label(subscribers: DataFrame) -> DataFrame:
    """Keep rows where ``churn`` is exactly Yes or No, and add a ``label`` of 1 or 0."""
    return subscribers.filter("churn in ('Yes', 'No')").withColumn(
        "label", F.expr("int(churn = 'Yes')")
    )


def with_numeric_total(subscribers: DataFrame) -> DataFrame:
    """Parse ``total_charges``, which arrives as a string, to a double."""
    return subscribers.withColumn("total_charges", parse_decimal("total_charges"))


def load_valid_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``row_id``, ``label`` and the feature columns, dropping rows with missing values."""
    subscribers = with_numeric_total(
        with_label(read_table(spark, data_dir, "subscribers"))
    )
    return subscribers.select("row_id", "label", *CHURN_FEATURES).dropna()


def predicts_churn() -> Column:
    """Return whether ``churn_probability`` exceeds the decision threshold."""
    return F.col("churn_probability") > DECISION_THRESHOLD


def predicted_churn_label() -> Column:
    """Return ``predicts_churn`` as Yes or No, or null if the probability is null."""
    return F.when(predicts_churn(), "Yes").when(~predicts_churn(), "No")
