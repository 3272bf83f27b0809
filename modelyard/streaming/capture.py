"""Streaming jobs that capture requests and join their predictions with delayed ground truth."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.traffic import is_correct, parse_served_predictions
from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import HOUR, period_start
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import get_latest_per_key
from modelyard.operators.reshape import union_all
from modelyard.plans.monitoring.baselines import is_captured
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources.formats import append_folder, read_folder
from modelyard.stores.keyed import KeyedTable
from modelyard.streaming.running import StreamOptions

__all__ = ["capture_stream_sink", "stream_outcome_join"]

DAY = timedelta(days=1)


def capture_stream_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    percentage: float = 100,
    writers_per_folder: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Write deduplicated request and response payloads, partitioned by variant and request hour.

    Partitioning lets monitoring and retraining read only the hours they need. A batch may be skewed towards one
    partition, so by default each partition's writes are spread over a quarter of all cores.
    """
    folder = resolve_work_folder(spark, "capture", output)
    columns = [
        "ts",
        "endpoint_name",
        "variant_name",
        "content_type",
        "request_body",
        "response_body",
    ]
    sampled = options.read(spark, data_dir, "endpoint_requests").filter(
        is_captured(percentage)
    )
    requests = options.once_each(sampled.select("request_id", *columns), "request_id")
    captured = requests.select(
        "request_id", period_start("ts", HOUR).alias("capture_hour"), *columns
    )

    num_writers = writers_per_folder or math.ceil(
        spark.sparkContext.defaultParallelism / 4
    )
    salted = captured.repartition(
        "variant_name",
        "capture_hour",
        F.pmod(F.xxhash64("request_id"), F.lit(num_writers)),
    )
    writer = salted.writeStream.format("parquet").partitionBy(
        "variant_name", "capture_hour"
    )
    options.run(
        spark, folder, {"capture": writer.option("path", f"{folder}/capture")}, sampled
    )
    # Partition paths do not distinguish empty strings from nulls, and variant_name is never null.
    return read_folder(spark, f"{folder}/capture", captured.schema).fillna(
        {"variant_name": ""}
    )


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay: timedelta = DAY,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Label each streamed prediction with the first outcome reported within ``max_delay`` (one day by default).

    The result shows the models' live accuracy. Predictions are written immediately, without waiting for an outcome.
    Matches are upserted as they are found, and the earliest outcome is kept.

    A stream-stream join would hold all outcomes for a request under one state key, in one task. Instead, both sides
    are stored partitioned by day, and each batch joins its affected requests using a skew-aware join. There is no
    streaming state to bound, so late rows are never dropped.
    """
    folder = resolve_work_folder(spark, "labelled-predictions", output)
    requests = options.read(spark, data_dir, "endpoint_requests")
    predictions = parse_served_predictions(
        requests, "request_id", "endpoint_name", "ts"
    )
    outcomes = options.read(spark, data_dir, "request_outcomes").filter(
        "churned in (0, 1)"
    )
    events = union_all(predictions, outcomes)
    arrivals = events.select(
        "*",
        *alias_columns(is_outcome="ts is null", day="date(coalesce(ts, reported_at))"),
    )

    # Prefer the shortest delay, breaking ties in favour of churned = 1. Unmatched predictions rank lowest.
    delay = F.col("reported_at") - F.col("ts")
    labelled = events.withColumn("is_correct", is_correct())
    table = KeyedTable(
        spark,
        f"{folder}/predictions",
        labelled.schema,
        ["request_id"],
        [-delay, "churned"],
    )
    day_offsets = [
        timedelta(days=days)
        for days in range(-math.ceil(max_delay / DAY), math.ceil(max_delay / DAY) + 1)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = materialise(batch_df.distinct())
        append_folder(rows, f"{folder}/arrivals", partition_by=["day"])
        if batch_id > 0:
            days = {
                day + offset
                for (day,) in rows.select("day").distinct().collect()
                for offset in day_offsets
            }
            stored = read_folder(spark, f"{folder}/arrivals", arrivals.schema).filter(
                F.col("day").isin(days)
            )
            rows = materialise(
                lookup_join(
                    stored,
                    rows.select("request_id").distinct(),
                    ["request_id"],
                    "inner",
                )
            )
        unlabelled = rows.filter("not is_outcome").select(*predictions.columns)
        # Each batch is already deduplicated, but duplicates can still occur across batches.
        unlabelled = materialise(unlabelled.distinct()) if batch_id > 0 else unlabelled
        joined = lookup_join(
            rows.filter("is_outcome").select(*outcomes.columns),
            unlabelled,
            ["request_id"],
            "inner",
        )
        matches = joined.filter(delay.between(F.lit(timedelta(0)), F.lit(max_delay)))
        # The upsert prefers a match to an unlabelled prediction, so a union is enough and avoids a shuffle here.
        updates = union_all(
            unlabelled, get_latest_per_key(matches, table.keys, table.order)
        )
        table.upsert(updates.withColumn("is_correct", is_correct()))

    options.run(
        spark, folder, {"predictions": arrivals.writeStream.foreachBatch(process_batch)}
    )
    return table.read()
