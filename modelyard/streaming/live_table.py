"""A persisted table that is updated incrementally by streaming micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.stores.keyed import KeyedTable


class LiveTable:
    """A table that keeps each key's row from the latest batch to write it. Batch replays are idempotent."""

    def __init__(self, folder: str, template_df: DataFrame, keys: Sequence[str]):
        """Open or create a table with the schema of ``template_df``."""
        self.keys = list(keys)
        self.columns = template_df.columns
        self._table = KeyedTable(
            template_df.sparkSession,
            folder,
            _with_batch_metadata(template_df, 0).schema,
            keys,
            ["_batch"],
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self._table.read().filter("not _withdrawn").select(*self.columns)

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the updated rows of a streaming aggregation."""
        return updates.writeStream.outputMode("update").foreachBatch(self.update)

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key."""
        self._table.upsert(_with_batch_metadata(rows, batch_id))

    def replace(
        self, rows: DataFrame, scope: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Sync the table with ``rows`` within the key filter ``scope``, writing only the changes."""

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            return scope(df).select(*self.keys, F.struct(*self.columns).alias(alias))

        diff = (
            pack_rows(rows, "new")
            .join(pack_rows(self.read(), "old"), self.keys, "full")
            .filter("not new <=> old")
        )
        changes = diff.selectExpr(
            "coalesce(new, old) as row", "new is null as is_gone"
        ).select("row.*", "is_gone")
        self._table.upsert(
            _with_batch_metadata(changes, batch_id, withdrawn=F.col("is_gone"))
        )


def _with_batch_metadata(
    rows: DataFrame, batch_id: int, withdrawn: Column | bool = False
) -> DataFrame:
    return rows.withColumns(
        {"_withdrawn": F.lit(withdrawn), "_batch": F.lit(batch_id).cast("long")}
    )
