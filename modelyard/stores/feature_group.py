"""Feature groups, which store the full record history for training and the latest record per key for serving."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructType

from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import month_label
from modelyard.operators.ordering import get_latest_per_key
from modelyard.operators.reshape import normalise_names
from modelyard.session import run_concurrently, materialise
from modelyard.sources import files
from modelyard.sources.formats import write_folder
from modelyard.stores.journal import StepAttempt, CommitLog
from modelyard.stores.keyed import KeyedTable


@dataclass(frozen=True)
class RecordKeys:
    """The names of the record id, event time and write id columns."""

    record_id: str
    event_time: str
    write_id: str

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the records with a non-null record id and event time."""
        return df.dropna(subset=[self.record_id, self.event_time])

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the entire latest valid record per key by event time, breaking ties by write id."""
        return get_latest_per_key(
            self.accepted(df), [self.record_id], [self.event_time, self.write_id]
        )

    def online_table(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> KeyedTable:
        """Return a ``KeyedTable`` that keeps the latest record per record id."""
        return KeyedTable(
            spark, folder, schema, [self.record_id], [self.event_time, self.write_id]
        )


def infer_feature_definitions(schema: StructType) -> dict[str, str]:
    """Map each column to its feature type: ``integral``, ``fractional`` or ``string``."""
    feature_types = {IntegralType: "integral", FractionalType: "fractional"}
    return {
        field.name: next(
            (
                feature_type
                for spark_type, feature_type in feature_types.items()
                if isinstance(field.dataType, spark_type)
            ),
            "string",
        )
        for field in schema
    }


class FeatureGroup:
    """An append-only ``offline`` store partitioned by month, and an ``online`` store with one record per key."""

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing feature group."""
        definition = files.read_json(spark, f"{folder}/definition.json")
        self.keys = RecordKeys(**definition["keys"])
        self.schema = StructType.fromDDL(definition["schema"])
        self._online = self.keys.online_table(spark, f"{folder}/online", self.schema)
        self._offline = CommitLog(spark, f"{folder}/offline")

    @classmethod
    def create(cls, folder: str, sample_df: DataFrame, keys: RecordKeys) -> Self:
        """Create a feature group from the schema of ``sample_df``, or open an existing one with the same definition."""
        spark = sample_df.sparkSession
        path = f"{folder}/definition.json"
        schema = normalise_names(sample_df).schema
        definition = {
            "keys": asdict(keys),
            "features": infer_feature_definitions(schema),
            "schema": schema.simpleString(),
        }
        if not files.exists(spark, path):
            files.write_json(spark, path, definition)
        elif files.read_json(spark, path) != definition:
            raise ValueError(f"{folder} holds a feature group with another definition")
        return cls(spark, folder)

    def ingest(self, df: DataFrame, batch_name: str) -> dict[str, int]:
        """Ingest a batch and return the counts of records ``received``, ``rejected`` and ``added`` to the history.

        Ingestion is idempotent: a batch already committed under this name is skipped, and write ids already in
        the history are never added again, whichever batch contains them.
        """
        attempt = self._offline.run_once(
            batch_name, partial(self._store, normalise_names(df))
        )
        return self._offline.outputs(attempt)

    def history(self, month_filter: Column | None = None) -> DataFrame:
        """Read the deduplicated history of valid records. An optional filter on ``event_month`` prunes partitions."""
        history_df = self._offline.read(
            "history", StructType([*self.schema]).add("event_month", "string")
        )
        return (
            history_df if month_filter is None else history_df.filter(month_filter)
        ).drop("event_month", "attempt")

    def rejected(self) -> DataFrame:
        """Read the records rejected for a null record id or event time."""
        return self._offline.read("rejected", self.schema).drop("attempt").distinct()

    def online(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest record per key, optionally restricted to the keys in ``keys_df``."""
        return self._online.read(keys_df)

    def _store(self, df: DataFrame, attempt: StepAttempt) -> dict[str, int]:
        deduplicated_df = materialise(df.to(self.schema).distinct())
        event_time = F.col(self.keys.event_time)
        is_rejected = F.isnull(self.keys.record_id) | event_time.isNull()
        count_aggs = alias_columns(
            received=F.count("*"), rejected=F.count_if(is_rejected)
        )
        received_count, rejected_count, months = deduplicated_df.agg(
            *count_aggs, F.collect_set(month_label(event_time))
        ).first()

        new_df = self.keys.accepted(deduplicated_df)
        if self._offline.finished():
            # Duplicates share an event time, so only the month partitions in this batch need to be scanned.
            existing_df = self.history(F.col("event_month").isin(months))
            new_df = materialise(
                new_df.join(existing_df, self.keys.write_id, "left_anti")
            )
        with_month_df = new_df.withColumn("event_month", month_label(event_time))
        actions = [
            new_df.count,
            lambda: write_folder(
                with_month_df, attempt.path("history"), partition_by=["event_month"]
            ),
            lambda: write_folder(
                deduplicated_df.filter(is_rejected), attempt.path("rejected")
            ),
            lambda: self._online.upsert(self.keys.newest(new_df)),
        ]
        added_count, *_ = run_concurrently(df.sparkSession, actions)
        return {
            "received": received_count,
            "rejected": rejected_count,
            "added": added_count,
        }
