"""Streaming upserts into the online feature store."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets.housing import HOUSING_FEATURES, HOUSING_KEYS
from modelyard.session import resolve_work_folder
from modelyard.streaming.running import StreamOptions

__all__ = ["stream_feature_upsert"]


def stream_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert streamed housing records into the online store. A late, older record never overwrites a newer one.

    The store resolves conflicts itself, so the stream is stateless and batch replays are idempotent.
    """
    folder = resolve_work_folder(spark, "online-features", output)
    records = options.read(spark, data_dir, "housing_blocks")
    online_table = HOUSING_KEYS.online_table(spark, f"{folder}/online", records.schema)
    writer = records.writeStream.foreachBatch(
        lambda batch_df, _: online_table.upsert(HOUSING_KEYS.newest(batch_df))
    )
    options.run(spark, folder, {"online": writer})
    return online_table.read().select(
        "block_id", "write_id", "event_time", *HOUSING_FEATURES
    )
