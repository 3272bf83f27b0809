"""The model registry: numbered versions per model group, with their full approval status history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import timestamp_literal
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import (
    get_latest_per_key,
    row_number,
    with_window_measures,
)
from modelyard.operators.reshape import union_all
from modelyard.session import run_concurrently, materialise
from modelyard.sources.formats import to_schema, read_folder, write_folder
from modelyard.sources.literals import create_empty_df
from modelyard.stores.journal import StepAttempt, CommitLog

PENDING = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

VERSION_KEYS = ("model_group", "model_version")
_VERSIONS_SCHEMA = """model_group string, model_version bigint, package_id bigint, job_id bigint, created_at timestamp_ntz,
               artifact_uri string, metrics_json string"""
_STATUSES_SCHEMA = """model_group string, model_version bigint, changed_at timestamp_ntz, position int,
               approval_status string, reason string"""


def sorted_status_history(changes_column: str = "status_changes") -> Column:
    """Sort a package's status changes by time and array ``position``, dropping those with a null time or status."""
    entries = F.transform(
        changes_column,
        lambda entry, position: F.struct(
            *alias_columns(
                changed_at=entry["changed_at"],
                position=position,
                approval_status=entry["approval_status"],
            )
        ),
    )
    return F.sort_array(
        F.filter(
            entries,
            lambda entry: entry["changed_at"].isNotNull()
            & entry["approval_status"].isNotNull(),
        )
    )


def surrogate_id(*key_columns: str) -> Column:
    """Hash columns into a surrogate id for a library-generated row. It is negative to avoid colliding with source ids."""
    return -1 - F.shiftrightunsigned(F.xxhash64(*key_columns), 1)


class ModelRegistry:
    """Append-only version and status tables. Jobs may share a registry folder in any order, but not concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, folder)

    def import_packages(self, packages_df: DataFrame) -> None:
        """Incrementally import new packages and status changes from the ``model_packages`` table.

        New packages are assigned their group's next version numbers in creation order.
        """
        existing_df = self.versions().select("package_id", *VERSION_KEYS)
        new_packages_df = packages_df.join(existing_df, "package_id", "left_anti")
        ranked_df = with_window_measures(
            new_packages_df,
            ["model_group"],
            ["created_at", "package_id"],
            packages_df,
            place=row_number(),
        )
        new_versions_df = materialise(self._after_newest(ranked_df, F.col("place")))

        status_logs_df = packages_df.select("package_id", "status_changes").join(
            existing_df, "package_id"
        )
        statuses_df = union_all(status_logs_df, new_versions_df).select(
            *VERSION_KEYS, F.inline(sorted_status_history())
        )
        last_imported_df = self.delivered_statuses().select(
            *VERSION_KEYS, F.struct("changed_at", "position").alias("last")
        )
        new_statuses_df = statuses_df.join(
            last_imported_df, list(VERSION_KEYS), "left"
        ).filter("last is null or struct(changed_at, position) > last")
        new_statuses_df = materialise(new_statuses_df)
        if not (new_versions_df.isEmpty() and new_statuses_df.isEmpty()):
            self._journal.run(
                "import",
                lambda attempt: self._write(attempt, new_versions_df, new_statuses_df),
            )

    def register(self, step: str, models_df: DataFrame) -> DataFrame:
        """Register one model per group as its next version, and return the versions added by this step.

        ``models_df`` requires ``model_group``, ``artifact_uri`` and ``approval_status``; ``job_id``,
        ``metrics_json`` and ``reason`` are optional. A new group starts at version 1. Registration is idempotent:
        a step already committed under the same name is not run again.
        """

        def write_versions(attempt: StepAttempt) -> None:
            now = timestamp_literal(datetime.now(UTC))
            metadata_columns = alias_columns(
                package_id=surrogate_id(*VERSION_KEYS), created_at=now, changed_at=now
            )
            versioned_df = self._after_newest(models_df, F.lit(1)).select(
                "*", *metadata_columns
            )
            self._write(attempt, versioned_df, versioned_df)

        attempt = self._journal.run_once(step, write_versions)
        statuses_df = read_folder(
            self.spark, attempt.path("statuses"), _STATUSES_SCHEMA
        ).select(*VERSION_KEYS, "approval_status")
        return read_folder(self.spark, attempt.path("versions"), _VERSIONS_SCHEMA).join(
            statuses_df, list(VERSION_KEYS)
        )

    def set_status(self, step: str, updates_df: DataFrame) -> int:
        """Update the ``approval_status`` and ``reason`` of the given versions, and return how many changed."""
        current_df = self.current().select(
            *VERSION_KEYS, F.struct("approval_status", "reason").alias("held")
        )
        changed_df = materialise(
            updates_df.join(current_df, list(VERSION_KEYS)).filter(
                "held != struct(approval_status, reason)"
            )
        )
        if changed_count := changed_df.count():
            timestamped_df = changed_df.withColumn(
                "changed_at", timestamp_literal(datetime.now(UTC))
            )
            self._journal.run(
                step,
                lambda attempt: self._write(
                    attempt,
                    create_empty_df(self.spark, _VERSIONS_SCHEMA),
                    timestamped_df,
                ),
            )
        return changed_count

    def versions(self) -> DataFrame:
        """Return all versions with their lineage and metrics."""
        return self._journal.read("versions", _VERSIONS_SCHEMA).drop("attempt")

    def audit_trail(self) -> DataFrame:
        """Return all status changes. Their sequence is defined by ``attempt``, ``changed_at`` and ``position``."""
        return self._journal.read("statuses", _STATUSES_SCHEMA)

    def current(self) -> DataFrame:
        """Return all versions with their current ``approval_status`` and ``reason``."""
        latest_df = get_latest_per_key(
            self.audit_trail(), VERSION_KEYS, ["attempt", "changed_at", "position"]
        )
        statuses_df = latest_df.select(*VERSION_KEYS, "approval_status", "reason")
        return (
            self.versions()
            .join(statuses_df, list(VERSION_KEYS), "left")
            .fillna({"approval_status": PENDING})
        )

    def delivered_statuses(self) -> DataFrame:
        """Return the latest imported status change for each version that has one."""
        return get_latest_per_key(
            self.audit_trail().filter("position is not null"),
            VERSION_KEYS,
            ["changed_at", "position"],
        )

    def _after_newest(self, models_df: DataFrame, version_offset: Column) -> DataFrame:
        max_versions_df = (
            self.versions()
            .groupBy("model_group")
            .agg(*alias_columns(newest="max(model_version)"))
        )
        joined_df = lookup_join(models_df, max_versions_df, ["model_group"])
        return joined_df.withColumn(
            "model_version", F.coalesce("newest", F.lit(0)) + version_offset
        )

    def _write(
        self, attempt: StepAttempt, versions_df: DataFrame, statuses_df: DataFrame
    ) -> None:
        write_actions = [
            lambda: write_folder(
                versions_df.to(to_schema(_VERSIONS_SCHEMA)), attempt.path("versions")
            ),
            lambda: write_folder(
                statuses_df.to(to_schema(_STATUSES_SCHEMA)), attempt.path("statuses")
            ),
        ]
        run_concurrently(self.spark, write_actions)
