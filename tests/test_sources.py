"""Tests for file I/O, commit logs and keyed tables."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from modelyard import session
from modelyard.sources import files, formats, lines, synthetic
from modelyard.stores import keyed
from modelyard.stores.journal import CommitLog
from tests.comparing import assert_same_rows

# Synthetic strings that file formats often fail to round-trip.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "\t",
    "#x",
    "null",
    "côte 值",
]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_values_round_trip_in_every_format(spark, table, output, file_format):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    numbers = [0.1 + 0.2, 1e-300, None]
    rows = [
        (text, timestamps[i % 3], numbers[i % 3], text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    original_df = table(
        "first string, at timestamp_ntz, x double, last string",
        *rows,
        *rows[:2],
        [None] * 4,
    )
    formats.write_folder(original_df, output, file_format)
    assert_same_rows(
        formats.read_folder(spark, output, original_df.schema, file_format), original_df
    )
    with pytest.raises(FileExistsError):
        formats.write_folder(original_df, output, file_format)


def test_temporary_files_from_aborted_write_are_not_committed(spark, table, output):
    formats.write_folder(
        table("x int", [1]), f"{output}/_temporary/0/task_202403071200_0001_m_000000"
    )
    formats.write_folder(table("x int", [2]), output)
    assert_same_rows(formats.read_folder(spark, output, "x int"), [[2]])


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b\n1,x\n")
    assert formats.read_csv(spark, str(tmp_path), infer_types=True).dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]


def test_line_order_is_preserved_across_partitions(spark, output):
    src_file_col = F.expr("if(id % 3 = 0, 'a b/c+d%20.txt', 'hot.txt')").alias(
        "src_file"
    )
    df = spark.range(3000).select("id", src_file_col).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines.write_lines(df, F.col("id").cast("string"), output, ["id"])
        actual = (
            lines.read_lines(spark, output).orderBy("src_file", "line_no").collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Path(output, "a b/c+d%20.txt").read_text().split() == [
        str(number) for number in range(0, 3000, 3)
    ]
    assert [(row.src_file, int(row.line)) for row in actual] == sorted(
        (row.src_file, row.id) for row in df.collect()
    )


def test_write_lines_rejects_path_traversal(table, tmp_path, output):
    with pytest.raises(PySparkException, match="inside the folder"):
        lines.write_lines(
            table("src_file string, id int", ("../escaped.txt", 1)),
            F.lit("x"),
            output,
            ["id"],
        )
    assert not (tmp_path / "escaped.txt").exists()


def test_json_documents_are_read_by_key_path_and_never_overwritten(spark, output):
    files.write_report(spark, output, metrics={"rmse": 0.5})
    assert files.read_json(spark, output, "metrics.rmse") == 0.5
    with pytest.raises(FileExistsError):
        files.write_json(spark, output, {})


def test_commit_log_ignores_failed_attempts_and_skips_committed_steps(
    spark, table, output
):
    commit_log = CommitLog(spark, output)

    def make_step(value, fail_after_write=False):
        def run_step(attempt):
            formats.write_folder(table("x int", [value]), attempt.path("rows"))
            if fail_after_write:
                raise InterruptedError
            return {"value": value}

        return run_step

    assert commit_log.read("rows", "x int").isEmpty()
    with pytest.raises(InterruptedError):
        commit_log.run_once("load a/b@c", make_step(1, fail_after_write=True))
    first = commit_log.run_once("load a/b@c", make_step(2))
    rerun = commit_log.run_once("load a/b@c", make_step(3))
    assert first == rerun and commit_log.outputs(rerun) == {"value": 2}
    assert_same_rows(commit_log.read("rows", "x int"), [(2, first.name)])
    assert len(files.list_folder(spark, f"{output}/failed")) == 1


def test_keyed_table_keeps_latest_versions_after_compaction(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr(keyed, "SPARE_FILES", 2)
    schema = "key int, version int, value string"
    keyed_table = keyed.KeyedTable(spark, output, schema, ["key"], ["version"])
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(table(schema, (1, 5, "first"), (2, 1, "old")))
    snapshot_df = keyed_table.read()
    keyed_table.upsert(table(schema, (2, 2, None)))
    keyed_table.upsert(table(schema, (1, 4, "late")))

    assert files.list_folder(spark, f"{output}/generations")
    assert_same_rows(keyed_table.read(), [(1, 5, "first"), (2, 2, None)])
    assert_same_rows(keyed_table.read(table("key int", [2], [3])), [(2, 2, None)])
    assert_same_rows(snapshot_df, [(1, 5, "first"), (2, 1, "old")])


def test_cluster_requires_configured_shared_work_folder():
    def make_cluster_session(conf):
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    configured_session = make_cluster_session(
        {session.CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}
    )
    assert session.resolve_work_folder(configured_session, "job").startswith(
        "hdfs:///scratch/job-"
    )
    assert session.resolve_work_folder(configured_session, "job", "chosen/") == "chosen"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.resolve_work_folder(make_cluster_session({}), "job")


def test_synthetic_table_follows_specified_distributions(spark):
    columns = {
        "gender": synthetic.choice({"Male": 0.5, "Female": 0.5}),
        "churn": synthetic.bernoulli(
            F.when(F.col("gender") == "Male", 0.45).otherwise(0.15)
        ),
        "tenure": synthetic.integers(1, 72),
        "truth": synthetic.evenly_spaced(0, 100, 20_000),
        "guess": synthetic.normal(F.col("truth"), 5),
    }
    pdf = synthetic.generate_table(spark, 20_000, columns).toPandas()
    assert pdf.groupby("gender").churn.mean().to_dict() == pytest.approx(
        {"Male": 0.45, "Female": 0.15}, abs=0.02
    )
    assert (pdf.tenure.min(), pdf.tenure.max(), pdf.truth.min(), pdf.truth.max()) == (
        1,
        71,
        0,
        100,
    )
    assert (pdf.guess - pdf.truth).std() == pytest.approx(5, abs=0.1)
