"""Manual review and approval of individual model versions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise
from modelyard.sources.formats import to_schema, read_csv
from modelyard.sources.literals import create_literal_df
from modelyard.stores.registry import (
    APPROVED,
    PENDING,
    REJECTED,
    VERSION_KEYS,
    ModelRegistry,
)

__all__ = ["review_version", "review_versions", "stored_versions"]

log = logging.getLogger(__name__)

REVIEWS_SCHEMA = (
    "model_group string, model_version bigint, approval_status string, reason string"
)


def apply_reviews(registry: ModelRegistry, reviews: DataFrame) -> DataFrame:
    """Store each review's status and reason, and return the deduplicated reviews with their ``outcome``.

    The outcome is ``applied``, ``unchanged`` if the version already has that status, or ``refused`` with the cause:
    an unknown version, an invalid status, or conflicting reviews of the same version. A refused review does not
    block the others, and previous statuses remain in the audit trail.
    """
    deduped_df = (
        reviews.to(to_schema(REVIEWS_SCHEMA))
        .groupBy(*VERSION_KEYS, "approval_status")
        .agg(*alias_columns(reason="max(reason)"))
    )
    deduped_df = materialise(deduped_df)
    is_valid_status = F.col("approval_status").isin(PENDING, APPROVED, REJECTED)
    status_counts = deduped_df.groupBy(*VERSION_KEYS).agg(
        F.count_if(is_valid_status).alias("opinions")
    )
    current_statuses = (
        registry.current()
        .select(*VERSION_KEYS, F.col("approval_status").alias("held"))
        .join(status_counts, list(VERSION_KEYS))
    )
    outcome = (
        F.when(F.isnull("held"), "refused: no such version")
        .when(~is_valid_status.eqNullSafe(True), "refused: no such status")
        .when(F.col("opinions") > 1, "refused: reviews disagree")
        .when(F.col("held") == F.col("approval_status"), "unchanged")
        .otherwise("applied")
    )
    review_outcomes = materialise(
        lookup_join(deduped_df, current_statuses, VERSION_KEYS).select(
            *deduped_df.columns, outcome.alias("outcome")
        )
    )
    applied_count = registry.set_status(
        "reviews", review_outcomes.filter("outcome = 'applied'")
    )
    log.info(
        "%d reviews applied, %d refused",
        applied_count,
        review_outcomes.filter("outcome like 'refused%'").count(),
    )
    return review_outcomes


def review_version(
    spark: SparkSession,
    registry_folder: str,
    model_group: str,
    model_version: int,
    approval_status: str,
    reason: str,
) -> DataFrame:
    """Manually approve or reject one model version in a registry, and return the review with its outcome."""
    review = create_literal_df(
        spark, [(model_group, model_version, approval_status, reason)], REVIEWS_SCHEMA
    )
    return apply_reviews(ModelRegistry(spark, registry_folder), review)


def review_versions(
    spark: SparkSession, registry_folder: str, reviews_folder: str
) -> DataFrame:
    """Apply reviews from CSV files with a header row of model_group, model_version, approval_status and reason."""
    return apply_reviews(
        ModelRegistry(spark, registry_folder),
        read_csv(spark, reviews_folder, REVIEWS_SCHEMA),
    )


def stored_versions(spark: SparkSession, registry_folder: str) -> DataFrame:
    """List every registered version with its status at ingestion (``old_status``), current status and change reason.

    ``old_status`` defaults to pending for versions registered by this library or ingested without a status log.
    """
    registry = ModelRegistry(spark, registry_folder)
    ingested_statuses = registry.delivered_statuses().select(
        *VERSION_KEYS, F.col("approval_status").alias("old_status")
    )
    versions = (
        registry.current()
        .join(ingested_statuses, list(VERSION_KEYS), "left")
        .fillna({"old_status": PENDING})
    )
    reason = alias_columns(reason="if(approval_status = old_status, null, reason)")
    return versions.select(
        *VERSION_KEYS, "job_id", "old_status", "approval_status", *reason
    )
