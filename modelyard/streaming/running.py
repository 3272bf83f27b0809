"""Utilities for reading tables as streams, deduplicating replayed rows and running streaming queries."""

import sys
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.functions.temporal import as_instant, format_duration, from_instant
from modelyard.sources.formats import round_trip_parquet
from modelyard.sources.tables import SCHEMAS, read_table_stream
from modelyard.stores.journal import StepAttempt, CommitLog

__all__ = ["rows_beyond_horizon"]

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT_TIME_COLUMN = "_event_time"
BEYOND_HORIZON = "beyond_horizon"

# Keep state off-heap in RocksDB, with changelog checkpointing so that each batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark filters late rows using the previous batch's watermark, so it would count rows stored as late.
HORIZON_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``interval`` is the trigger interval; if set, the job polls for new files indefinitely. ``horizon`` is the
    watermark delay. Without it, late rows are always processed and state grows unbounded. With it, stateful jobs
    exclude rows that lag earlier batches by more than the delay, and evict expired state. The excluded rows are
    stored and counted in ``beyond_horizon``.

    ``state_partitions`` cannot be changed after a stream first starts, so size it for future growth. It
    defaults to the session's shuffle partitions.
    """

    files_per_batch: int = 10_000
    interval: timedelta | None = None
    horizon: timedelta | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read a table as a stream."""
        return read_table_stream(spark, data_dir, table, self.files_per_batch)

    def once_each(
        self, stream: DataFrame, id_column: str, clock: str = "ts"
    ) -> DataFrame:
        """Deduplicate on ``id_column`` and the ``clock`` timestamp, and add that timestamp as the event time."""
        events = deduplicate_locally(stream, [id_column, clock]).withColumn(
            EVENT_TIME_COLUMN, as_instant(clock)
        )
        events = (
            events.withWatermark(EVENT_TIME_COLUMN, format_duration(self.horizon))
            if self.horizon
            else events
        )
        return events.dropDuplicates([id_column, EVENT_TIME_COLUMN])

    def run(
        self,
        spark: SparkSession,
        folder: str,
        writers: Mapping[str, DataStreamWriter],
        source: DataFrame | None = None,
        clock: str = "ts",
    ) -> None:
        """Run the queries concurrently until all terminate or one fails. Each is checkpointed under ``folder``.

        Pass ``source`` for stateful queries, so that rows behind the watermark can be written to a side output.
        """
        required = (
            {_SHUFFLE_PARTITIONS_KEY: self.state_partitions}
            if self.state_partitions
            else {}
        )
        if self.horizon and source is not None:
            required |= HORIZON_SETTINGS
            store_late = partial(
                _store_late_rows,
                CommitLog(spark, f"{folder}/{BEYOND_HORIZON}"),
                clock,
                self.horizon,
            )
            writers = {
                **writers,
                BEYOND_HORIZON: source.writeStream.foreachBatch(store_late),
            }
        trigger = (
            {"processingTime": format_duration(self.interval)}
            if self.interval
            else {"availableNow": True}
        )
        with ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                with _apply_state_settings(spark, required):
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{folder}/progress/{name}"
                        )
                    )
                stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]


def rows_beyond_horizon(
    spark: SparkSession, stream_folder: str, table: str = "endpoint_requests"
) -> DataFrame:
    """Read a table's rows that arrived behind the watermark, from the stream's ``output`` folder."""
    return (
        CommitLog(spark, f"{stream_folder}/{BEYOND_HORIZON}")
        .read("rows", SCHEMAS[table])
        .drop("attempt")
    )


def _store_late_rows(
    journal: CommitLog, clock: str, horizon: timedelta, batch: DataFrame, number: int
) -> None:
    """Store rows at least ``horizon`` behind the maximum event time of earlier batches, mirroring Spark's watermark."""
    event_time_ms = F.unix_millis(as_instant(clock))

    def write_batch(attempt: StepAttempt) -> dict:
        committed = journal.finished()
        previous_max_ms = F.lit(
            journal.outputs(committed[-1])["newest_millis"] if committed else None
        ).cast("bigint")
        is_late = event_time_ms <= previous_max_ms - horizon // timedelta(
            milliseconds=1
        )
        late_rows = round_trip_parquet(batch.filter(is_late), attempt.path("rows"))
        return {
            "rows": late_rows.count(),
            "newest_millis": batch.agg(
                F.greatest(F.max(event_time_ms), previous_max_ms)
            ).first()[0],
        }

    journal.run_once(f"batch-{number}", write_batch)


@contextmanager
def _apply_state_settings(
    spark: SparkSession, required: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``required`` settings, plus defaults for unset keys, for a query to copy at startup."""
    defaults = dict(STATE_SETTINGS)
    # A cluster may be scaled down when a stream starts, so derive the partition count from cores only in local mode.
    if spark.sparkContext.master.partition("[")[0] == "local":
        defaults[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    with _QUERY_START_LOCK, ExitStack() as stack:
        missing_defaults = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in {**missing_defaults, **required}.items():
            previous = spark.conf.get(key, None)
            stack.callback(
                partial(spark.conf.set, key, previous)
                if previous
                else partial(spark.conf.unset, key)
            )
            spark.conf.set(key, value)
        yield


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch of a task, before any shuffle.

    Unlike aggregations, streaming deduplication and joins would shuffle every duplicate of a row to the same task.
    Only the ``keys`` columns are serialised to Python; the other columns stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        row_indices = pa.array(np.arange(len(columns[0])))
        groups = pa.table([*columns, row_indices], [*keys, "_place"]).group_by(
            keys, use_threads=False
        )
        return pc.is_in(
            row_indices, groups.aggregate([("_place", "min")])["_place_min"]
        )

    return stream.filter(is_first_occurrence.asNondeterministic()(*keys))


def aggregate_time_windows(
    events: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    *aggregates: Column,
    every: timedelta | None = None,
) -> DataFrame:
    """Aggregate by ``keys`` and event-time window (``period_start``). ``every`` is the optional slide interval."""
    window = F.window(
        EVENT_TIME_COLUMN, format_duration(duration), format_duration(every or duration)
    )
    aggregated = events.groupBy(*keys, window).agg(*aggregates)
    return aggregated.withColumn(
        "window", from_instant("window.start")
    ).withColumnRenamed("window", "period_start")
