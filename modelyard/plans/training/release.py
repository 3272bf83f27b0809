"""Resumable pipeline that preprocesses data, then trains, evaluates, gates and registers the house value model."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSE_VALUE, HOUSING_KEYS
from modelyard.functions.columns import alias_columns
from modelyard.models.boosting import BoostedTrees, TreeSettings, TreeTrainer
from modelyard.models.house_value import BlockFeatures
from modelyard.operators.evaluation import regression_metrics
from modelyard.operators.splitting import stratified_split
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import read_folder, round_trip_parquet, write_folder
from modelyard.sources.literals import create_literal_df
from modelyard.sources.tables import read_table
from modelyard.stores.journal import CommitLog
from modelyard.stores.registry import APPROVED, ModelRegistry

__all__ = ["train_gate_register"]

# Predictions and the quality gate's RMSE are expressed in units of this many dollars.
VALUE_UNIT = 100_000

METRICS = ("rmse", "mae", "r2")
# Maps each split to its name in the registry.
REGISTRY_SPLITS = {"train": "training", "validation": "validation", "test": "test"}

_PREDICTIONS_SCHEMA = "block_id bigint, actual double, split string, predicted double"


@dataclass(frozen=True)
class ReleaseSettings:
    """Boosting hyperparameters, the quality gate's RMSE threshold, and registration settings for a passing model."""

    num_round: int = 100
    max_depth: int = 5
    eta: float = 0.1
    max_rmse: float = 0.5
    approval_status: str = APPROVED
    model_group: str = "house-value"


def preprocess(records: DataFrame, folder: str) -> dict:
    """Split the latest block records, stratified by location, and write them with features fitted on train only."""
    blocks = HOUSING_KEYS.newest(records).dropna(subset=[HOUSE_VALUE])
    blocks = materialise(blocks.withColumn("actual", F.col(HOUSE_VALUE) / VALUE_UNIT))
    blocks = materialise(stratified_split(blocks, "block_id", "ocean_proximity"))

    features = BlockFeatures(records.sparkSession, f"{folder}/learned")
    features.learn(blocks.filter("split = 'train'"))
    dataset = features.apply(blocks).select(
        "block_id", "actual", *features.names, "split"
    )
    write_folder(dataset, f"{folder}/blocks", partition_by=["split"])
    feature_metadata = {"features": features.names, "learned": features.folder}
    return {
        "folder": f"{folder}/blocks",
        "schema": dataset.schema.simpleString(),
        **feature_metadata,
    }


def train(
    spark: SparkSession, prepared: dict, settings: ReleaseSettings, folder: str
) -> dict:
    """Fit boosted trees on the train split only, and save the model."""
    blocks = read_folder(spark, prepared["folder"], prepared["schema"])
    trainer = TreeTrainer(
        blocks.filter("split = 'train'"), "actual", prepared["features"]
    )
    trainer.fit(
        TreeSettings(
            settings.num_round, settings.max_depth, settings.eta, colsample=1.0
        )
    ).save(folder)
    return {"name": files.generate_unique_name(), "folder": folder}


def evaluate(spark: SparkSession, prepared: dict, model: dict, folder: str) -> dict:
    """Score every block, and write a JSON report with test metrics in ``metrics`` and per-split ones in ``splits``."""
    blocks = read_folder(spark, prepared["folder"], prepared["schema"])
    scored = BoostedTrees.load(model["folder"]).predict(blocks, "predicted")
    scored = round_trip_parquet(
        scored.select("block_id", "actual", "split", "predicted"),
        f"{folder}/predictions",
    )
    metric_rows = regression_metrics(scored, ["split"], "actual", "predicted").collect()
    split_metrics = {
        REGISTRY_SPLITS[row["split"]]: {name: row[name] for name in METRICS}
        for row in metric_rows
    }
    test_metrics = split_metrics.get("test", dict.fromkeys(METRICS))
    files.write_report(
        spark, f"{folder}/metrics.json", metrics=test_metrics, splits=split_metrics
    )
    return {"predictions": f"{folder}/predictions", "report": f"{folder}/metrics.json"}


def gate(spark: SparkSession, evaluation: dict, max_rmse: float) -> dict:
    """Check whether the test RMSE in the evaluation report is below ``max_rmse``."""
    rmse = files.read_json(spark, evaluation["report"], "metrics.rmse")
    return {"rmse": rmse, "passed": rmse is not None and rmse < max_rmse}


def register(
    registry: ModelRegistry, model: dict, evaluation: dict, settings: ReleaseSettings
) -> dict:
    """Register the model as the next version in its model group. Registration is idempotent."""
    metrics = {
        "metrics": files.read_json(registry.spark, evaluation["report"], "splits")
    }
    row = [
        settings.model_group,
        model["folder"],
        json.dumps(metrics),
        settings.approval_status,
    ]
    schema = "model_group string, artifact_uri string, metrics_json string, approval_status string"
    registered = registry.register(
        f"release-{model['name']}", create_literal_df(registry.spark, [row], schema)
    )
    return (
        registered.select("model_group", "model_version", "approval_status")
        .first()
        .asDict()
    )


def train_gate_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_folder: str | None = None,
    settings: ReleaseSettings = ReleaseSettings(),
) -> DataFrame:
    """Train the house value model and register it only if its test RMSE passes the quality gate.

    Rerunning with the same ``output`` resumes from the failed step. Returns every block's prediction.
    """
    folder = resolve_work_folder(spark, "release", output)
    commit_log = CommitLog(spark, folder)
    registry = ModelRegistry(spark, registry_folder or f"{folder}/registry")

    def run_step(name: str, step_fn: Callable[[str], dict]) -> dict:
        """Run a step unless it is already committed, and return its outputs. ``step_fn`` receives an output folder."""
        return commit_log.outputs(
            commit_log.run_once(name, lambda attempt: step_fn(attempt.path(name)))
        )

    if run_step("parameters", lambda _: asdict(settings)) != asdict(settings):
        raise ValueError(f"{folder} holds a run with other settings")
    prepared = run_step(
        "preprocess",
        lambda target: preprocess(
            read_table(spark, data_dir, "housing_blocks"), target
        ),
    )
    model = run_step("train", lambda target: train(spark, prepared, settings, target))
    evaluation = run_step(
        "evaluate", lambda target: evaluate(spark, prepared, model, target)
    )
    if passed := run_step("gate", lambda _: gate(spark, evaluation, settings.max_rmse))[
        "passed"
    ]:
        run_step("register", lambda _: register(registry, model, evaluation, settings))

    metrics = files.read_json(spark, evaluation["report"], "metrics")
    metric_columns = {
        f"test_{name}": F.lit(value).cast("double") for name, value in metrics.items()
    }
    predictions = read_folder(spark, evaluation["predictions"], _PREDICTIONS_SCHEMA)
    return predictions.select(
        "*", *alias_columns(**metric_columns, registered=F.lit(passed))
    )
