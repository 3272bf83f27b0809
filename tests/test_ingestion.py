"""Tests for the file-based ingestion and export jobs."""

import json
import re
import time
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from modelyard.datasets.housing import HOUSING_FEATURES
from modelyard.plans.ingestion import sales_etl
from modelyard.plans.ingestion.finetuning import (
    validate_examples,
    finetune_dataset_export,
)
from modelyard.plans.ingestion.landing import (
    housing_ingest_channels,
    raw_file_inventory,
)
from modelyard.sources import files
from modelyard.sources.formats import read_by_multiline_mode, read_csv
from modelyard.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.tables import load_json, read_output_lines, records

SALES_HEADER = (
    "row_id,src_file,block_id,sold_at,"
    "price,bedrooms,bathrooms,sqft_living,sqft_lot,yr_built,yr_renovated,zipcode,garage"
)


def converted(sale: dict) -> tuple | None:
    """Return the expected ETL output row for a sale, or None if it should be dropped."""

    def parse_decimal(name):
        return (
            Decimal(sale[name])
            if re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", sale[name] or "")
            else None
        )

    def parse_int(name):
        return (
            None
            if parse_decimal(name) is None
            or not -(2**31) <= int(parse_decimal(name)) < 2**31
            else int(parse_decimal(name))
        )

    price = parse_decimal("price")
    baths = parse_decimal("bathrooms")
    beds, area, lot, built, renovated = map(
        parse_int, ("bedrooms", "sqft_living", "sqft_lot", "yr_built", "yr_renovated")
    )
    if None in (price, beds, area) or not (price > 0 and 1 <= beds <= 10 and area > 0):
        return None
    typed_fields = (
        float(price),
        beds,
        None if baths is None else float(baths),
        area,
        lot,
        built,
        renovated,
    )
    price_per_sqft = float((price / area).quantize(Decimal("0.01"), ROUND_HALF_UP))
    size = "small" if area < 1500 else "medium" if area < 3000 else "large"
    tier = "budget" if price < 300_000 else "mid_range" if price < 700_000 else "luxury"
    age = None if built is None else 2024 - built
    return (
        sale["row_id"],
        *typed_fields,
        sale["zipcode"] or None,
        price_per_sqft,
        age,
        size,
        tier,
        int((renovated or 0) > 0),
    )


def write_delivery(path: Path, prices: dict[int, str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    sales = [
        f"{row_id},,,,{price},3,2,1200,,1990,0,," for row_id, price in prices.items()
    ]
    path.write_text("\n".join([SALES_HEADER, *sales]))


def test_sales_are_cast_filtered_enriched_and_partitioned(
    spark, rough_dir, output, capsys
):
    start_time = int(time.time())
    sales = records(rough_dir, "home_sales")
    result_df = sales_etl.home_sales_etl(spark, rough_dir, output)
    expected = list(filter(None, map(converted, sales)))

    assert_same_rows(result_df.drop("processed_timestamp"), expected)
    [(processed_at,)] = result_df.select("processed_timestamp").distinct().collect()
    assert start_time <= processed_at <= time.time()
    report = load_json(f"{output}/sales/_report.json")
    assert (report["rows_read"], report["rows_dropped"]) == (
        len(sales),
        len(sales) - len(expected),
    )
    result_df.filter("price_category = 'budget'").explain()
    assert re.search(r"PartitionFilters: \[[^]]*budget", capsys.readouterr().out)


def test_failed_conversion_commits_no_output(spark, tmp_path, output, caplog):
    write_delivery(tmp_path / "raw/good.csv", {1: "100000"})
    (tmp_path / "raw/shuffled.csv").write_text(
        ",".join(reversed(SALES_HEADER.split(","))) + "\n" + "1," * 12
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        sales_etl.convert_sales(spark, "nightly", str(tmp_path / "raw"), output)
    assert set(files.list_folder(spark, output)) <= {"_temporary"}
    assert "nightly failed" in caplog.text


def test_conversion_reports_counts_when_all_rows_are_dropped(spark, tmp_path, output):
    write_delivery(tmp_path / "raw/bad.csv", {1: "n/a", 2: "-1"})
    report = sales_etl.convert_sales(spark, "nightly", str(tmp_path / "raw"), output)
    assert (report["rows_read"], report["rows_dropped"], report["kept_pct"]) == (
        2,
        2,
        0,
    )


def test_incremental_conversion_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, output, monkeypatch
):
    def run():
        return sales_etl.convert_new_sales(spark, str(tmp_path / "raw"), output)

    def simulate_failure(*args, **kwargs):
        raise InterruptedError

    write_delivery(tmp_path / "raw/2023/a b.csv", {1: "100000", 2: "n/a"})
    assert_same_rows(run(), [("2023/a b.csv", 2, 1, 1, 50.0, 100_000.0)])

    write_delivery(tmp_path / "raw/2024/c.csv", {3: "800000", 4: "800000"})
    write_delivery(tmp_path / "raw/d.csv", {5: "0"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_report", simulate_failure)
        run()
    assert sales_etl.committed_sales(spark, output).count() == 1

    expected = [("2023/a b.csv", 1), ("2024/c.csv", 2), ("d.csv", 0)]
    assert_same_rows(run().select("src_file", "rows_kept"), expected)
    output_paths = sorted(Path(output, "sales").rglob("*"))
    assert_same_rows(run().select("src_file", "rows_kept"), expected)
    assert sorted(Path(output, "sales").rglob("*")) == output_paths
    assert_same_rows(
        sales_etl.committed_sales(spark, output).select("row_id"), [[1], [3], [4]]
    )


def test_each_housing_record_is_written_unchanged_to_one_channel(
    spark, rough_dir, output
):
    unique_rows = set(
        map(
            itemgetter("write_id", *HOUSING_FEATURES),
            records(rough_dir, "housing_blocks"),
        )
    )
    result_df = housing_ingest_channels(spark, rough_dir, output)

    assert_same_rows(
        result_df.drop("channel"), [(*row[:-1], row[-1] or None) for row in unique_rows]
    )
    row_counts = Counter(row.channel for row in result_df.select("channel").collect())
    assert load_json(f"{output}/report.json")["rows_per_channel"] == row_counts
    fractions = {
        channel: count / len(unique_rows) for channel, count in row_counts.items()
    }
    assert fractions == pytest.approx(
        {"train": 0.7, "validation": 0.15, "test": 0.15},
        abs=2 / len(unique_rows) ** 0.5,
    )
    assert len(read_output_lines(f"{output}/channels/test")) == row_counts["test"]
    assert all(
        json.loads(line)["size_bytes"] > 0
        for line in read_output_lines(f"{output}/raw_listing")
    )


def test_inventory_counts_records_rather_than_lines(spark, deliver, output):
    sales = [
        {"row_id": 1, "src_file": "a/b/c.csv", "zipcode": "two\nlines"},
        {"row_id": 2, "src_file": "a/b/c.csv"},
    ]
    payloads = [None, "", '"open quote', "broken\r\nline", "1,2,3,4,5"]
    lines = [
        {"line_id": line_id, "src_file": "top.csv", "payload": text}
        for line_id, text in enumerate(payloads)
    ]
    result_df = raw_file_inventory(
        spark, deliver(home_sales=sales, batch_lines=lines), output
    )

    expected = [
        ("home_sales", "a/b/c.csv", "a/b", "c.csv", 2),
        ("batch_lines", "top.csv", "", "top.csv", 5),
    ]
    assert_same_rows(
        result_df,
        [(*row, Path(output, "raw", *row[:2]).stat().st_size) for row in expected],
    )


def test_only_directly_answered_prompts_are_exported(
    spark, deliver, output, tiny_tasks
):
    # The conversations are synthetic.
    turns = [
        (0, "system", "s"),
        (1, "user", 'say "é"\n'),
        (2, "assistant", "é"),
        (3, "user", "lost"),
        (5, "user", "b"),
    ]
    turns += [
        (5, "user", "a"),
        (5, None, "0"),
        (9, "assistant", None),
        (9, "assistant", " c"),
        (None, "user", "x"),
    ]
    turns += [
        (10, "user", ""),
        (11, "assistant", "d"),
        (12, "User", "e"),
        (13, "assistant", "f"),
        (14, "user", "g"),
    ]
    rows = [
        {"conv_id": conv_id, "turn": t, "role": r, "text": text}
        for conv_id in range(40)
        for t, r, text in turns
    ]
    pairs = finetune_dataset_export(
        spark, deliver(conversations=rows), output
    ).collect()

    expected = [
        (conv_id, *pair)
        for conv_id in range(40)
        for pair in [(1, 'say "é"\n', " é"), (5, "a", "  c")]
    ]
    assert_same_rows([pair[:-1] for pair in pairs], expected)
    assert len({(pair.conv_id, pair.split) for pair in pairs}) == 40
    for split in ("training", "validation"):
        examples = [
            {"prompt": pair.prompt, "completion": pair.completion}
            for pair in pairs
            if pair.split == split
        ]
        assert sorted(
            map(json.loads, read_output_lines(f"{output}/{split}")), key=str
        ) == sorted(examples, key=str)
        assert (
            load_json(f"{output}/report.json")[split]["examples"] == len(examples) > 0
        )


def test_rejects_malformed_examples(spark, tmp_path):
    (tmp_path / "examples.jsonl").write_text(
        '{"prompt": "a", "completion": " b"}\n{"prompt": "a"}\n{"pro\n'
    )
    with pytest.raises(ValueError, match="2 lines"):
        validate_examples(spark, str(tmp_path))


def test_price_per_sqft_rounds_half_up(spark, deliver):
    sale = {"row_id": 1, "price": "366155.55", "bedrooms": "2", "sqft_living": "1830"}
    assert (
        sales_etl.home_sales_etl(spark, deliver(home_sales=[sale]))
        .first()
        .price_per_sqft
        == 200.09
    )


def test_only_files_with_multiline_records_are_unsplittable(spark, deliver, output):
    sale = {"price": "5", "bedrooms": "2", "sqft_living": "9"}
    zipcodes = [
        ("plain.csv", "1"),
        ("plain.csv", "2"),
        ("broken.csv", "3\n4"),
        ("broken.csv", "5"),
    ]
    data_dir = deliver(
        home_sales=[
            {"row_id": n, "src_file": f, "zipcode": z, **sale}
            for n, (f, z) in enumerate(zipcodes)
        ]
    )
    file_stats_df = sales_etl.home_sales_etl_incremental(spark, data_dir, output)
    assert_same_rows(
        file_stats_df.select("src_file", "rows_kept"),
        [("plain.csv", 2), ("broken.csv", 2)],
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 16)
    read = partial(
        read_csv, small_partition_session, f"{output}/raw", SCHEMAS["home_sales"], True
    )
    single_line_partitions, multiline_partitions = (
        df.rdd.getNumPartitions()
        for df in read_by_multiline_mode(read, f"{output}/raw", ["broken.csv"])
    )
    assert single_line_partitions > 5 and multiline_partitions == 1
    inventory_df = raw_file_inventory(spark, deliver(batch_lines=[]))
    assert_same_rows(
        inventory_df.select("src_file", "records"),
        [("plain.csv", 2), ("broken.csv", 2)],
    )
