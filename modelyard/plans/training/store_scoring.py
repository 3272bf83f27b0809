"""Train a model from a feature group's history and serve it from the group's online table.

Training and serving read the same stored records, which prevents training-serving skew from features being computed
differently.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSE_VALUE, HOUSING_KEYS
from modelyard.functions.temporal import timestamp_literal, month_label
from modelyard.models.boosting import BoostedTrees, TreeSettings, TreeTrainer
from modelyard.models.house_value import BlockFeatures
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import round_trip_parquet
from modelyard.sources.tables import read_table
from modelyard.stores.feature_group import FeatureGroup

__all__ = ["train_from_feature_group", "score_block_keys", "feature_store_scoring"]

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 1, 1)
VALUE_MODEL_SETTINGS = TreeSettings(eta=0.1)


def train_from_feature_group(
    spark: SparkSession,
    feature_group: str,
    model_folder: str,
    until: datetime = TRAINING_CUTOFF,
    settings: TreeSettings = VALUE_MODEL_SETTINGS,
) -> dict:
    """Train a house value model on each block's latest record before ``until``; save it with its imputation values."""
    history = FeatureGroup(spark, feature_group).history(
        F.col("event_month") <= month_label(timestamp_literal(until))
    )
    latest_records = HOUSING_KEYS.newest(
        history.filter(F.col("event_time") < timestamp_literal(until))
    )
    train = materialise(latest_records.dropna(subset=[HOUSE_VALUE]))
    features = BlockFeatures(spark, model_folder)
    if row_count := train.count():
        features.learn(train)
        TreeTrainer(features.apply(train), HOUSE_VALUE, features.names).fit(
            settings
        ).save(f"{model_folder}/trees")
    report = {"train_rows": row_count, "until": until}
    files.write_report(spark, f"{model_folder}/metadata.json", **report)
    return report


def score_from_feature_store(
    requests: DataFrame, feature_group: str, model_folder: str, missing_folder: str
) -> DataFrame:
    """Enrich requests with the current record and prediction for their ``block_id``, and write out the missing keys.

    Keys are deduplicated, so each block is fetched and scored once. A model without training rows predicts null.
    """
    spark = requests.sparkSession
    keys = materialise(requests.select("block_id").dropna().distinct())
    online_records = materialise(FeatureGroup(spark, feature_group).online(keys))
    missing_keys = round_trip_parquet(
        keys.join(online_records, "block_id", "left_anti"), missing_folder
    )
    log.info(
        "the feature group lacks %d keys, which are listed in %s",
        missing_keys.count(),
        missing_folder,
    )

    if files.read_json(spark, f"{model_folder}/metadata.json", "train_rows"):
        features = BlockFeatures(spark, model_folder).apply(online_records)
        scored = BoostedTrees.load(f"{model_folder}/trees").predict(
            features, "predicted_value"
        )
    else:
        scored = online_records.withColumn(
            "predicted_value", F.lit(None).cast("double")
        )
    result_columns = ["write_id", HOUSE_VALUE, "predicted_value"]
    enriched = lookup_join(
        requests, scored.select("block_id", *result_columns), ["block_id"]
    )
    return enriched.select(
        *requests.columns, F.isnotnull("write_id").alias("found"), *result_columns
    )


def score_block_keys(
    spark: SparkSession,
    keys_folder: str,
    feature_group: str,
    model_folder: str,
    output: str | None = None,
) -> DataFrame:
    """Score each ``block_id`` in a Parquet table, using a saved model and a feature group's online table."""
    missing_folder = (
        f"{resolve_work_folder(spark, 'store-scoring', output)}/missing_keys"
    )
    return score_from_feature_store(
        spark.read.parquet(keys_folder), feature_group, model_folder, missing_folder
    )


def feature_store_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feature_group: str | None = None,
    until: datetime = TRAINING_CUTOFF,
    settings: TreeSettings = VALUE_MODEL_SETTINGS,
) -> DataFrame:
    """Train on the feature history, then score every sale by looking up the current features for its ``block_id``.

    The housing table is ingested into a new feature group first, unless an existing ``feature_group`` is given.
    """
    folder = resolve_work_folder(spark, "store-scoring", output)
    if feature_group is None:
        feature_group = f"{folder}/features"
        records = read_table(spark, data_dir, "housing_blocks")
        FeatureGroup.create(feature_group, records, HOUSING_KEYS).ingest(
            records, "housing-table"
        )
    train_from_feature_group(spark, feature_group, f"{folder}/model", until, settings)
    sales = read_table(spark, data_dir, "home_sales").select("row_id", "block_id")
    return score_from_feature_store(
        sales, feature_group, f"{folder}/model", f"{folder}/missing_keys"
    )
