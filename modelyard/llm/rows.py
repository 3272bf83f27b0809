"""Helpers for wide DataFrames that preserve the caller's columns and avoid shuffling rows where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.operators.joins import broadcast_if_small


class PassthroughColumns:
    """Temporarily renames the columns an operator does not read, to avoid collisions with the columns it adds."""

    def __init__(self, rows: DataFrame, *input_cols: str):
        self.names = rows.columns
        input_names = {name.lower() for name in input_cols}
        aliases = [
            name if name.lower() in input_names else f"carried_{idx}"
            for idx, name in enumerate(self.names)
        ]
        self.rows = rows.toDF(*aliases)

    def restore(self, result: DataFrame, *added_cols: str) -> DataFrame:
        """Select only the original columns from ``result``, with their names restored, followed by ``added_cols``."""
        return result.select(*self.rows.columns, *added_cols).toDF(
            *self.names, *added_cols
        )


def semi_join_ids(
    rows: DataFrame, ids: DataFrame, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows whose integer ``key_col`` is in ``ids``, a single-column DataFrame. Null keys never match."""
    return _join_ids(rows, ids, key_col, "left_semi")


def anti_join_ids(
    rows: DataFrame, ids: DataFrame, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that ``semi_join_ids`` filters out, including those with a null key."""
    return _join_ids(rows, ids, key_col, "left_anti")


def _join_ids(rows: DataFrame, ids: DataFrame, key_col: str, how: str) -> DataFrame:
    """Join against the ids packed into a bitmap of 64-bit words, so that much larger id sets can be broadcast."""
    non_null_ids = ids.toDF("id").select(F.col("id").cast("bigint")).dropna()
    bitmask_agg = alias_columns(bits="bit_or(shiftleft(1L, int(id & 63)))")
    bitmap = broadcast_if_small(
        non_null_ids.groupBy(*alias_columns(word="shiftright(id, 6)")).agg(*bitmask_agg)
    )
    join_key = rows[key_col].cast("bigint")
    is_set = F.getbit(bitmap["bits"], join_key.bitwiseAND(63).cast("int")) == 1
    return rows.join(
        bitmap, (F.shiftright(join_key, 6) == bitmap["word"]) & is_set, how
    )
