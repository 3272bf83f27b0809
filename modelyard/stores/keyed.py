"""Merge-on-read upserts for Parquet, which does not support ``MERGE``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.functions.columns import ColumnLike
from modelyard.operators.ordering import get_latest_per_key
from modelyard.sources import files
from modelyard.sources.formats import (
    append_folder,
    to_schema,
    read_folder,
    write_folder,
)
from modelyard.sources.literals import create_empty_df

SPARE_FILES = 200


class KeyedTable:
    """A table that is deduplicated on read to the latest row per key, according to ``order``.

    Upserts are append-only and idempotent for readers, and their cost depends only on the new rows. Once the file
    count exceeds twice its initial value plus ``SPARE_FILES``, the table is compacted into a new generation. Older
    generations are kept for active readers and may be expired by a retention job. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[ColumnLike],
    ):
        self.spark = spark
        self.folder = folder
        self.schema = to_schema(schema)
        self.keys = list(keys)
        self.order = list(order)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows. Each supersedes the existing row for its key if it sorts later by ``order``."""
        generation_path, initial_file_count = self._generation()
        append_folder(rows.select(*self.schema.names), generation_path)
        if (
            files.count_files(self.spark, generation_path)
            > 2 * initial_file_count + SPARE_FILES
        ):
            self.compact()

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally semi-joined to ``scope``, a DataFrame of one or more key columns."""
        generation_path, _ = self._generation()
        if not files.exists(self.spark, generation_path):
            return create_empty_df(self.spark, self.schema)
        df = read_folder(self.spark, generation_path, self.schema)
        if scope is not None:
            df = df.join(scope, scope.columns, "left_semi")
        return get_latest_per_key(df, self.keys, self.order).select(*self.schema.names)

    def compact(self) -> None:
        """Write a new generation containing only the latest row per key."""
        generation_number = len(self._generations()) + 1
        generation_name = files.generate_unique_name()
        write_folder(self.read(), f"{self.folder}/rows/{generation_name}")
        manifest = {
            "name": generation_name,
            "files": files.count_files(
                self.spark, f"{self.folder}/rows/{generation_name}"
            ),
        }
        files.write_json(
            self.spark,
            f"{self.folder}/generations/{generation_number:09d}.json",
            manifest,
        )

    def _generations(self) -> list[str]:
        return files.list_folder(self.spark, f"{self.folder}/generations")

    def _generation(self) -> tuple[str, int]:
        """Return the current generation's path and initial file count."""
        manifest = {"name": "first", "files": 0}
        if manifest_files := self._generations():
            manifest = files.read_json(
                self.spark, f"{self.folder}/generations/{manifest_files[-1]}"
            )
        return f"{self.folder}/rows/{manifest['name']}", manifest["files"]
