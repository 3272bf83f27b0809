"""Mitigate a churn model's bias between two groups by reweighing the training data (Kamiran and Calders, 2012)."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import (
    CHURN_FEATURES,
    CHURN_RULES,
    with_label,
    with_numeric_total,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import clip
from modelyard.models.logistic import LogisticModel
from modelyard.operators.evaluation import (
    DECISION_THRESHOLD,
    compute_classification_metrics,
)
from modelyard.operators.reshape import melt
from modelyard.operators.splitting import ordered_split
from modelyard.plans.training.churn import TRAIN_FRACTION
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.tables import read_table

__all__ = ["bias_mitigation_training"]


def bias_mitigation_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    facet: str = "gender",
    reference: str = "Female",
) -> DataFrame:
    """Train and compare churn classifiers with and without sample weights that make label and group independent.

    Rows whose ``facet`` equals ``reference`` form one group and the rest form the other. The first 80% of the rows by
    ``row_id`` are used for training. ``report.json`` contains the mean score gap between groups, disparate impact and
    AUC per model and split. ``model.json`` contains the weighted model, whose features are clipped to their valid ranges.
    """
    folder = resolve_work_folder(spark, "bias-mitigation", output)
    subscribers = with_numeric_total(
        with_label(read_table(spark, data_dir, "subscribers"))
    )
    in_reference = (F.col(facet).cast("string") == reference).alias("in_reference")
    valid_subscribers = subscribers.select(
        "row_id", "label", *CHURN_FEATURES, in_reference
    ).dropna()
    clipped_columns = {
        name: clip(name, low, high) for name, (low, high) in CHURN_RULES.ranges.items()
    }
    dataset = ordered_split(
        materialise(valid_subscribers.withColumns(clipped_columns)),
        "row_id",
        TRAIN_FRACTION,
    )

    train = dataset.filter("split = 'train'")
    weight = _compute_reweighing_weights(train)
    fit = partial(LogisticModel.fit, train, "label", [*CHURN_FEATURES, "in_reference"])
    baseline_model, weighted_model = run_concurrently(
        spark, [fit, partial(fit, weight)]
    )
    weighted_model.save(spark, f"{folder}/model.json")

    scored = dataset.select(
        *["row_id", "split", "label", "in_reference"],
        F.when(F.col("split") == "train", weight).alias("weight"),
        *alias_columns(
            plain_probability=baseline_model.probability(),
            fair_probability=weighted_model.probability(),
        ),
    )
    files.write_report(
        spark,
        f"{folder}/report.json",
        facet=facet,
        reference=reference,
        models=_compare_models(scored),
    )
    return scored.withColumnRenamed("in_reference", f"is_{reference.lower()}")


def _compute_reweighing_weights(train: DataFrame) -> Column:
    """Return the sample weight: each (group, label) cell's expected count under independence over its observed count."""
    cells = train.groupBy("in_reference", "label").count().collect()
    weight = F.lit(None).cast("double")
    for group, label, cell_count in cells:
        group_count = sum(n for g, _, n in cells if g == group)
        label_count = sum(n for _, y, n in cells if y == label)
        in_cell = (F.col("in_reference") == group) & (F.col("label") == label)
        weight = F.when(
            in_cell,
            group_count * label_count / (sum(n for *_, n in cells) * cell_count),
        ).otherwise(weight)
    return weight


def _compare_models(scored: DataFrame) -> list[dict]:
    """Return fairness metrics and AUC per model and split.

    Disparate impact is the reference group's predicted churn rate divided by the other group's.
    """
    score_columns = {"plain": "plain_probability", "fair": "fair_probability"}
    group_keys = ["model", "split"]
    scores = melt(scored, score_columns, ["split", "label", "in_reference"], "model")
    prediction_sql = f"int(value > {DECISION_THRESHOLD})"
    fairness_aggs = alias_columns(
        gap="abs(avg(if(in_reference, value, null)) - avg(if(in_reference, null, value)))",
        disparate_impact=f"try_divide(avg(if(in_reference, {prediction_sql}, null)), avg(if(in_reference, null, {prediction_sql})))",
    )
    auc = compute_classification_metrics(scores, group_keys, "label", "value").select(
        *group_keys, "auc"
    )
    return [
        row.asDict()
        for row in scores.groupBy(*group_keys)
        .agg(*fairness_aggs)
        .join(auc, group_keys)
        .orderBy(*group_keys)
        .collect()
    ]
