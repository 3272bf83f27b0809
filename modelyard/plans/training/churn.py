"""Training and cross-validating churn classifiers."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import (
    CHURN_FEATURES,
    CHURN_RULES,
    predicted_churn_label,
    load_valid_subscribers,
)
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.functions.numeric import clip
from modelyard.models.network import Network, NetworkSettings, train_network
from modelyard.models.validation import out_of_fold_probability
from modelyard.operators.evaluation import compute_classification_metrics
from modelyard.operators.splitting import ordered_split, stratified_folds
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.channels import read_label_first, write_channels
from modelyard.sources.lines import with_file_row_number

__all__ = ["train_churn_model", "churn_network_training", "churn_cross_validation"]

TRAIN_FRACTION = 0.8
FALLBACK_HOLDOUT_FRACTION = 0.2


def train_churn_model(
    spark: SparkSession,
    train_folder: str,
    model_folder: str,
    validation_folder: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> dict:
    """Train the churn network from label-first channels, and save it with its scaler and ``metadata.json``.

    Without a validation channel, the first fifth of the training rows is held out instead.
    """
    train = read_label_first(spark, train_folder, "label", CHURN_FEATURES)
    if validation_folder:
        validation = materialise(
            read_label_first(spark, validation_folder, "label", CHURN_FEATURES)
        )
    else:
        numbered = materialise(with_file_row_number(train))
        dataset = ordered_split(
            numbered,
            "row_no",
            FALLBACK_HOLDOUT_FRACTION,
            first="validation",
            rest="train",
        )
        train = dataset.filter("split = 'train'")
        validation = dataset.filter("split = 'validation'")

    network, history = train_network(
        train.dropna(), "label", CHURN_FEATURES, settings, validation.dropna()
    )
    network.save(spark, model_folder)
    metadata = {
        "settings": asdict(settings),
        "features": CHURN_FEATURES,
        "final": history[-1],
        "history": history,
    }
    files.write_report(spark, f"{model_folder}/metadata.json", **metadata)
    return metadata


def churn_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> Network:
    """Load the churn network. If no ``model_folder`` is given, first train one on all valid subscribers and save it."""
    if model_folder is None:
        model_folder = resolve_work_folder(spark, "churn-model")
        network, _ = train_network(
            load_valid_subscribers(spark, data_dir), "label", CHURN_FEATURES
        )
        network.save(spark, model_folder)
    return Network.load(spark, model_folder)


def churn_network_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train and save the churn network, and return the saved model's prediction for every valid subscriber.

    The first 80% of the rows by ``row_id`` are used for training and the rest for validation, because the model will
    score future customers. The scaler is saved with the weights so that scoring applies the same scaling.
    """
    folder = resolve_work_folder(spark, "churn-training", output)
    dataset = ordered_split(
        materialise(load_valid_subscribers(spark, data_dir)), "row_id", TRAIN_FRACTION
    )
    write_channels(
        dataset,
        f"{folder}/channels",
        ["train", "validation"],
        ["label", *CHURN_FEATURES],
    )
    train_churn_model(
        spark,
        f"{folder}/channels/train",
        f"{folder}/model",
        f"{folder}/channels/validation",
        settings,
    )

    probability = (
        Network.load(spark, f"{folder}/model").probability().alias("churn_probability")
    )
    return dataset.select("row_id", "split", "label", probability).withColumn(
        "predicted_churn", predicted_churn_label()
    )


def churn_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each subscriber's out-of-fold prediction from a class-weighted model, along with the fold's AUC.

    No row is scored by a model that was trained on it. The spread of ``fold_auc`` shows how unreliable a single
    validation split could be.
    """
    # Clip outliers, which a linear model is sensitive to. The bounds are fixed, so there is no leakage between folds.
    clipped_columns = {
        name: clip(name, low, high) for name, (low, high) in CHURN_RULES.ranges.items()
    }
    dataset = load_valid_subscribers(spark, data_dir).withColumns(clipped_columns)
    dataset = materialise(stratified_folds(dataset, "row_id", "label", folds, seed))

    probability = out_of_fold_probability(dataset, "label", CHURN_FEATURES, folds)
    scored = dataset.select(
        "row_id", "label", "fold", probability.alias("churn_probability")
    )
    fold_metrics = compute_classification_metrics(
        scored, ["fold"], "label", "churn_probability"
    )
    # Safe to broadcast: the metrics have one row per fold.
    return scored.join(F.broadcast(fold_metrics), "fold").select(
        *scored.columns, F.col("auc").alias("fold_auc")
    )
