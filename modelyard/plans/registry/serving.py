"""Serving jobs for registered models: roll back rejected versions and generate model cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import predicts_churn
from modelyard.datasets.traffic import (
    VARIANT_KEYS,
    load_distinct_requests,
    is_correct,
    load_latest_ground_truth,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.parsing import parse_json_field
from modelyard.operators.joins import as_of_join, lookup_join
from modelyard.operators.ordering import forward_fill, with_window_measures
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.operators.reshape import union_all
from modelyard.plans.registry.versions import open_registry
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources.formats import write_folder
from modelyard.sources.tables import read_table
from modelyard.stores.deployments import DeploymentLog, get_latest_deployments
from modelyard.stores.journal import CommitLog
from modelyard.stores.registry import APPROVED, REJECTED, VERSION_KEYS

__all__ = ["model_rollback", "model_cards", "stored_model_cards"]

_COUNT_COLUMNS = ("requests", "endpoints", "labelled")
_LINEAGE_COLUMNS = ("package_id", *VERSION_KEYS, "job_name", "artifact_uri")
_METRIC_COLUMNS = (
    "validation_rmse",
    "dpl",
    "requests",
    "endpoints",
    "served_p99_ms",
    "labelled",
    "served_accuracy",
)


def model_rollback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_folder: str | None = None,
) -> DataFrame:
    """Roll back each variant deployed with a rejected model to the closest earlier approved version.

    The ``action`` is ``keep``, ``roll_back``, ``no_fallback`` if no earlier version is approved, or ``unknown`` if the
    deployed version is not in the registry. Each rollback is appended exactly once to the deployment log in ``output``.
    """
    deployment_log = DeploymentLog(
        spark, resolve_work_folder(spark, "deployments", output)
    )
    import_tasks = [
        lambda: open_registry(spark, data_dir, registry_folder),
        lambda: deployment_log.import_deployments(
            read_table(spark, data_dir, "endpoint_deployments")
        ),
    ]
    registry, _ = run_concurrently(spark, import_tasks)

    version_info = F.struct("model_version", "package_id", "job_id", "artifact_uri")
    versions = materialise(
        registry.current().select(
            *VERSION_KEYS, "approval_status", version_info.alias("own")
        )
    )
    last_approved = forward_fill(
        F.when(F.col("approval_status") == APPROVED, F.col("own"))
    )
    fallbacks = with_window_measures(
        versions, ["model_group"], ["model_version"], fallback=last_approved
    )
    action = (
        F.when(F.isnull("own"), "unknown")
        .when(F.col("approval_status") != REJECTED, "keep")
        .when(F.isnotnull("fallback"), "roll_back")
        .otherwise("no_fallback")
    )
    deployed = lookup_join(
        get_latest_deployments(deployment_log.read().filter("rolls_back is null")),
        fallbacks,
        VERSION_KEYS,
    )
    decisions = deployed.withColumn("action", action).withColumn(
        "own", F.expr("if(action = 'roll_back', fallback, own)")
    )
    deployment_columns = alias_columns(
        deployed_version="model_version", rolls_back="deployment_id"
    )
    decisions = materialise(
        decisions.select(
            *VARIANT_KEYS, "model_group", *deployment_columns, "action", "own.*"
        )
    )
    deployment_log.switch(decisions.select(*VARIANT_KEYS, *VERSION_KEYS, "rolls_back"))

    jobs = read_table(spark, data_dir, "training_jobs").select(
        "job_id", F.col("artifact_uri").alias("job_artifact")
    )
    return lookup_join(decisions, jobs, ["job_id"]).select(
        *[*VARIANT_KEYS, "model_group", "deployed_version", "action"],
        *alias_columns(
            serving_version="coalesce(model_version, deployed_version)",
            package_id="package_id",
        ),
        *alias_columns(artifact_uri="coalesce(artifact_uri, job_artifact)"),
    )


def model_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_folder: str | None = None,
) -> DataFrame:
    """Write a JSON model card for every registered model, with its lineage, reported metrics and serving metrics.

    Each request is attributed to the version deployed on its variant at request time. Rerunning with the same
    ``output`` replaces the cards that ``stored_model_cards`` reads.
    """
    tasks = [
        lambda: open_registry(spark, data_dir, registry_folder),
        lambda: _compute_serving_metrics(spark, data_dir),
    ]
    registry, serving_metrics = run_concurrently(spark, tasks)
    training_columns = alias_columns(
        job_artifact="artifact_uri", hyperparameters="params"
    )
    jobs = read_table(spark, data_dir, "training_jobs").select(
        "job_id", "job_name", *training_columns
    )
    derived_columns = {
        "artifact_uri": F.coalesce("artifact_uri", "job_artifact"),
        "validation_rmse": parse_json_field("metrics_json", "metrics.validation.rmse"),
        "dpl": parse_json_field("metrics_json", "dpl"),
    }
    versions = lookup_join(registry.current(), jobs, ["job_id"]).join(
        serving_metrics, list(VERSION_KEYS), "left"
    )
    cards = materialise(versions.withColumns(derived_columns).fillna(0, _COUNT_COLUMNS))

    extra_columns = [
        "created_at",
        "approval_status",
        "hyperparameters",
        F.try_parse_json("metrics_json").alias("reported"),
    ]
    documents = cards.select(
        F.to_json(F.struct(*_LINEAGE_COLUMNS, *_METRIC_COLUMNS, *extra_columns))
    )
    commit_log = CommitLog(spark, resolve_work_folder(spark, "model-cards", output))
    commit_log.run(
        "cards", lambda attempt: write_folder(documents, attempt.path("cards"), "text")
    )
    return cards.select(*_LINEAGE_COLUMNS, *_METRIC_COLUMNS)


def stored_model_cards(spark: SparkSession, cards_folder: str) -> DataFrame:
    """Read the current JSON ``card`` of each package from the ``output`` folder of ``model_cards``."""
    commit_log = CommitLog(spark, cards_folder)
    lines = commit_log.read("cards", "value string", commit_log.finished()[-1:], "text")
    return lines.select(
        *alias_columns(
            package_id=parse_json_field("value", "package_id", "bigint"), card="value"
        )
    )


def _compute_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, endpoint count, p99 latency and accuracy of each deployed version."""
    variant_key = F.to_json(F.array(*VARIANT_KEYS)).alias("variant")
    probability = F.when(
        F.col("status_code") == 200,
        parse_json_field("response_body", "churn_probability"),
    )
    columns = [
        variant_key,
        "endpoint_name",
        "ts",
        "latency_ms",
        probability.alias("churn_probability"),
    ]
    requests = load_distinct_requests(spark, data_dir, *columns)
    predicted = F.when(F.col("churn_probability").between(0, 1), predicts_churn())
    requests = materialise(
        requests.withColumn("predicted", predicted).drop("churn_probability")
    )

    deployments = read_table(spark, data_dir, "endpoint_deployments")
    history = deployments.select(
        variant_key, "deployed_at", "deployment_id", *VERSION_KEYS
    )
    served = as_of_join(
        requests,
        history,
        "variant",
        "ts",
        "deployed_at",
        "deployment_id",
        event_id="request_id",
    )
    served = served.dropna(subset=VERSION_KEYS).select(
        *VERSION_KEYS, "endpoint_name", "latency_ms", "request_id", "predicted"
    )
    served = materialise(served)

    # Join the ground truth last, so only the predictions, request IDs and version keys need to be shuffled.
    # These rows compress so well that size-based partition coalescing would give a task too many rows to sort.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    predictions = served.dropna(subset=["predicted"]).repartition(
        num_partitions, "request_id"
    )
    labelled = predictions.join(load_latest_ground_truth(spark, data_dir), "request_id")
    evaluated = materialise(
        labelled.select(
            *VERSION_KEYS, is_correct("predicted").cast("int").alias("is_correct")
        )
    )

    request_metrics = aggregate_with_percentiles(
        served,
        VERSION_KEYS,
        {"latency_ms": {"served_p99_ms": 0.99}},
        *alias_columns(requests="count(*)"),
    )
    accuracy_aggs = alias_columns(
        labelled="count(is_correct)", served_accuracy="avg(is_correct)"
    )
    by_version = union_all(
        served.select(*VERSION_KEYS, "endpoint_name"), evaluated
    ).groupBy(*VERSION_KEYS)
    return request_metrics.join(
        by_version.agg(
            *alias_columns(endpoints="count(distinct endpoint_name)"), *accuracy_aggs
        ),
        list(VERSION_KEYS),
    )
