"""Tests for passthrough columns and semi/anti joins on ID sets."""

from pyspark.sql import functions as F

from modelyard.llm.rows import PassthroughColumns, semi_join_ids, anti_join_ids
from tests.comparing import assert_same_rows


def test_passthrough_columns_are_restored_regardless_of_name(table):
    df = table("a int, b int, c int, d int", (1, 2, 3, 4)).toDF(
        "work", "Text", "with.dot", "carried_0"
    )
    passthrough = PassthroughColumns(df, "text")
    result_df = passthrough.restore(
        passthrough.rows.withColumn("work", F.col("text") * 5).selectExpr(
            "*", "work as sum"
        ),
        "sum",
    )
    assert result_df.columns == [*df.columns, "sum"] and tuple(result_df.first()) == (
        1,
        2,
        3,
        4,
        10,
    )


def test_joins_distinguish_ids_at_bitmap_word_boundaries(table):
    matched_ids = [-(2**63), -65, -1, 0, 63, 128, 2**63 - 1]
    unmatched_ids = [None, -64, -2, 1, 64, 127, 2**63 - 2]
    df = table(
        "doc_id bigint, word string, bits string",
        *[(key, "w", "b") for key in 2 * matched_ids + unmatched_ids],
    )
    ids_df = table("any bigint", *[[key] for key in (*matched_ids, 0, None)])
    assert_same_rows(
        semi_join_ids(df, ids_df), [(key, "w", "b") for key in 2 * matched_ids]
    )
    assert_same_rows(
        anti_join_ids(df, ids_df), [(key, "w", "b") for key in unmatched_ids]
    )
    assert (
        semi_join_ids(df, ids_df.limit(0)).count() == 0
        and anti_join_ids(df, ids_df.limit(0)).count() == df.count()
    )


def test_ids_above_row_limit_are_broadcast_only_when_dense(spark, tiny_tasks, capsys):
    df = spark.range(200_000).toDF("doc_id")
    for step, is_broadcast in ((2, True), (200, False)):
        matched_df = semi_join_ids(df, spark.range(0, 1_000 * step, step))
        matched_df.explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
        assert_same_rows(matched_df, [[i * step] for i in range(1_000)])
