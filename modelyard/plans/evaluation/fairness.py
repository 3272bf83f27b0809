"""Fairness metrics for labels and predictions, by default comparing women with all other customers."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import flag
from modelyard.operators.bias import (
    FACET_COUNT_COLUMNS,
    FAIRNESS_THRESHOLD,
    facet_counts,
    compute_label_bias,
    with_rates,
)
from modelyard.operators.evaluation import DECISION_THRESHOLD
from modelyard.operators.ordering import get_latest_per_key
from modelyard.operators.reshape import validate_required_columns
from modelyard.plans.evaluation.metrics import read_classifier_scores
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import read_csv, write_folder
from modelyard.sources.tables import read_table

__all__ = ["measure_label_bias", "churn_bias_report", "bias_drift", "disparate_impact"]


@dataclass(frozen=True)
class BiasSettings:
    """Bias analysis settings: the label and its classes, the facet and its reference value, and the strata column."""

    label: str = "churn"
    positive: str = "Yes"
    negative: str = "No"
    facet: str = "gender"
    reference: str = "Female"
    group: str = "contract"

    def counts(self, df: DataFrame, group_col: str) -> DataFrame:
        """Compute ``facet_counts`` per ``group_col`` value, using only rows with the positive or negative label."""
        labelled_df = df.filter(F.col(self.label).isin(self.positive, self.negative))
        return facet_counts(
            labelled_df,
            self.facet,
            self.reference,
            [group_col],
            flag(F.col(self.label) == self.positive),
        )


def measure_label_bias(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
    settings: BiasSettings = BiasSettings(),
) -> DataFrame:
    """Compute pre-training bias metrics for a folder of CSV files with headers, and write ``analysis.json``."""
    df = read_csv(spark, input_folder, multiline=multiline)
    validate_required_columns(df, [settings.label, settings.facet, settings.group])
    stratum_counts = materialise(settings.counts(df, settings.group))
    metrics = compute_label_bias(stratum_counts)
    totals = stratum_counts.agg(
        *[F.sum(name).alias(name) for name in FACET_COUNT_COLUMNS]
    )
    label_counts, metric_rows = run_concurrently(spark, [totals.first, metrics.collect])
    files.write_report(
        spark,
        f"{output_folder}/analysis.json",
        settings=asdict(settings),
        label_counts=label_counts.asDict(),
        metrics={
            name: {"value": value, "unfair": unfair}
            for name, value, unfair in metric_rows
        },
    )
    return metrics


def churn_bias_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BiasSettings = BiasSettings(),
) -> DataFrame:
    """Measure bias in the subscriber churn labels, overall and stratified by contract type.

    Models inherit bias from their labels, so this runs before training. Returns one row per metric from
    ``compute_label_bias``; ``unfair`` flags distance metrics that exceed the fairness threshold.
    """
    folder = resolve_work_folder(spark, "bias", output)
    required_cols = dict.fromkeys(
        ["row_id", settings.label, settings.facet, settings.group]
    )
    write_folder(
        read_table(spark, data_dir, "subscribers").select(*required_cols),
        f"{folder}/raw",
        "csv",
    )
    return measure_label_bias(
        spark, f"{folder}/raw", folder, multiline=True, settings=settings
    )


def bias_drift(
    spark: SparkSession, data_dir: str, settings: BiasSettings = BiasSettings()
) -> DataFrame:
    """Track churn label bias across extracts, using the earliest non-null ``dpl`` as the baseline.

    Bias can appear after the initial training. ``dpl`` (difference in proportions of labels) is the reference
    group's churn rate minus the comparison group's, and is null if an extract is missing either group.
    """
    rates = materialise(
        with_rates(
            settings.counts(read_table(spark, data_dir, "subscribers"), "extract_date")
        )
    )
    baseline_dpl = (
        rates.dropna(subset=["dpl"]).select(F.min_by("dpl", "extract_date")).scalar()
    )
    return rates.select(
        "extract_date",
        "reference_n",
        "compared_n",
        "dpl",
        baseline_dpl.alias("baseline_dpl"),
    ).select(
        "*",
        *alias_columns(
            dpl_change="dpl - baseline_dpl", unfair=F.abs("dpl") > FAIRNESS_THRESHOLD
        ),
    )


def disparate_impact(
    spark: SparkSession, data_dir: str, facet: str = "gender", reference: str = "Female"
) -> DataFrame:
    """Compare each classifier's predicted churn rate between the reference group and all other customers.

    An ``impact_ratio`` far from 1 indicates disparate impact, regardless of model accuracy. Each customer's group
    comes from their latest subscriber record.
    """
    subscribers = read_table(spark, data_dir, "subscribers").select(
        "customer_id", "extract_date", "row_id", facet
    )
    customers = get_latest_per_key(
        subscribers, ["customer_id"], ["extract_date", "row_id"]
    )
    # Pre-aggregate to one row per model and customer so frequently scored customers do not skew the join.
    count_exprs = alias_columns(
        scores="count(*)", flagged=F.count_if(F.col("y_pred") >= DECISION_THRESHOLD)
    )
    score_counts = (
        read_classifier_scores(spark, data_dir)
        .groupBy("model_name", "customer_id")
        .agg(*count_exprs)
    )
    group_counts = facet_counts(
        score_counts.join(customers, "customer_id"),
        facet,
        reference,
        ["model_name"],
        F.col("flagged"),
        F.col("scores"),
    )
    metric_cols = [
        "reference_n",
        "compared_n",
        "reference_rate",
        "compared_rate",
        "impact_ratio",
    ]
    return with_rates(group_counts).select("model_name", *metric_cols)
