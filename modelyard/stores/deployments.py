"""The history of model versions deployed to each endpoint variant."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.traffic import VARIANT_KEYS
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import timestamp_literal
from modelyard.operators.ordering import get_latest_per_key
from modelyard.session import materialise
from modelyard.sources.formats import to_schema, write_folder
from modelyard.stores.journal import CommitLog
from modelyard.stores.registry import VERSION_KEYS, surrogate_id

_LOG_SCHEMA = """deployment_id bigint, endpoint_name string, variant_name string, deployed_at timestamp_ntz,
          model_group string, model_version bigint, rolls_back bigint"""


def get_latest_deployments(deployments_df: DataFrame) -> DataFrame:
    """Return the latest deployment for each variant."""
    return get_latest_per_key(
        deployments_df, VARIANT_KEYS, ["deployed_at", "deployment_id"]
    )


class DeploymentLog:
    """An append-only log of imported deployments and rollbacks. ``rolls_back`` is the id of the reverted deployment."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = CommitLog(spark, folder)

    def read(self) -> DataFrame:
        """Read all deployments."""
        return self._journal.read("deployments", _LOG_SCHEMA).drop("attempt")

    def import_deployments(self, source_df: DataFrame) -> None:
        """Append the rows of the ``endpoint_deployments`` table that are not yet in the log."""
        self._append(
            "import", source_df.join(self.read(), "deployment_id", "left_anti")
        )

    def switch(self, targets_df: DataFrame) -> None:
        """Record a rollback to each variant's target version, skipping variants that already run it."""
        current_df = get_latest_deployments(self.read()).select(
            *VARIANT_KEYS, "deployed_at", F.struct(*VERSION_KEYS).alias("running")
        )
        rollbacks_df = targets_df.join(current_df, list(VARIANT_KEYS)).filter(
            F.struct(*VERSION_KEYS) != F.col("running")
        )
        # An imported timestamp may be ahead of the local clock, and the new deployment must still sort after it.
        deployed_at = F.greatest(
            timestamp_literal(datetime.now(UTC)),
            F.expr("deployed_at + interval 1 microsecond"),
        )
        id_columns = alias_columns(
            deployment_id=surrogate_id(*VARIANT_KEYS, "deployed_at")
        )
        self._append(
            "rollback",
            rollbacks_df.withColumn("deployed_at", deployed_at).select(
                "*", *id_columns
            ),
        )

    def _append(self, step: str, df: DataFrame) -> None:
        df = materialise(df.to(to_schema(_LOG_SCHEMA)))
        if not df.isEmpty():
            self._journal.run(
                step, lambda attempt: write_folder(df, attempt.path("deployments"))
            )
