"""Tests for writing, normalising and reading WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

from pyspark.sql import functions as F

from modelyard.llm import warc
from tests.comparing import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: str, block: bytes) -> bytes:
    return b"WARC/1.0\r\nwarc-type: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


def round_trip(pages_df, base_dir: Path, **options):
    spark = pages_df.sparkSession
    seekable_path = str(base_dir / "seek able")
    warc.write_archives(pages_df, str(base_dir / "whole"), **options)
    warc.normalise_archives(spark, str(base_dir / "whole"), seekable_path)
    records_df = warc.read_records(warc.read_index(spark, seekable_path), seekable_path)
    return records_df.withColumns(
        {name: warc.extract_page_id(name) for name in ("record_id", "refers_to")}
    )


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, odd, tmp_path):
    bodies = [*odd, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "a", "a"]
    pages_df = spark.createDataFrame(
        [(n, f"http://x.test/ü {n}\r\n", html) for n, html in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    payloads = [(html or "").encode() for html in bodies]
    expected = []
    for page_id, payload in enumerate(payloads):
        canonical_id = max(
            other_id
            for other_id, other_payload in enumerate(payloads)
            if other_payload == payload
        )
        record_fields = (
            ("response", None, payload, True)
            if canonical_id == page_id
            else ("revisit", canonical_id, None, None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                f"http://x.test/%C3%BC%20{page_id}%0D%0A",
                len(payload),
                digest,
                *record_fields,
            )
        )
    metadata_columns = [
        "record_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_same_rows(
        round_trip(pages_df, tmp_path).select(
            *metadata_columns, "payload", "digest_matches"
        ),
        expected,
    )

    for archive_path in (tmp_path / "whole").iterdir():
        decompressor = zlib.decompressobj(31)
        seekable_path = tmp_path / "seek able" / archive_path.name
        assert decompressor.decompress(archive_path.read_bytes()) == gzip.decompress(
            seekable_path.read_bytes()
        )
        assert decompressor.eof and not decompressor.unused_data


def test_small_payloads_are_not_deduplicated_in_skewed_input(
    table, tmp_path, tiny_tasks
):
    pages_df = table(
        PAGES_SCHEMA,
        *[(page_id, "u", "long" if page_id > 1 else "abc") for page_id in range(90)],
    )
    counts_df = (
        round_trip(pages_df, tmp_path, min_revisit_bytes=4)
        .groupBy("record_type", "refers_to")
        .count()
    )
    assert_same_rows(counts_df, [("response", None, 3), ("revisit", 89, 87)])


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path, output):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 9_000),
        make_warc_record("metadata", b"\r\n"),
    ]
    archives = {
        "deep/whole.warc.gz": gzip.compress(b"".join(records)),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "plain 100%.warc": b"".join(records),
    }
    (tmp_path / "in/deep").mkdir(parents=True)
    for name, content in {**archives, "notes.txt": b"no archive"}.items():
        (tmp_path / "in" / name).write_bytes(content)
    summary = warc.normalise_archives(spark, str(tmp_path / "in"), output).collect()

    assert {(row.src_file, row.records, row.error) for row in summary} == {
        (name, 3, None) for name in archives
    }
    for row in summary:
        content, index = (
            Path(output, row.archive).read_bytes(),
            Path(output, f"{row.archive}.idx").read_text(),
        )
        entries = [json.loads(line) for line in index.splitlines()]
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
    metadata_index_df = warc.read_index(spark, output).filter(
        "record_type = 'metadata'"
    )
    assert_same_rows(
        warc.read_records(metadata_index_df, output).select("payload"), [[b"\r\n"]] * 3
    )


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path, output):
    # Deliberately corrupted files.
    valid = make_warc_record("resource", b"fine")
    corrupt = [
        valid + valid[:-7],
        valid + b"rubbish\r\n",
        valid + b"WARC/1.0\r\nA: b",
        valid + b"WARC/1.0\r\n\r\n",
    ]
    (tmp_path / "in").mkdir()
    for i, content in enumerate(
        [*map(gzip.compress, corrupt), gzip.compress(valid) + gzip.compress(valid)[:14]]
    ):
        (tmp_path / f"in/{i}.warc.gz").write_bytes(content)
    summary_df = warc.normalise_archives(spark, str(tmp_path / "in"), output)
    assert_same_rows(
        summary_df.select("records", F.isnotnull("error")), [(1, True)] * 5
    )


def test_handles_empty_input_duplicates_and_column_collisions(table, tmp_path):
    assert round_trip(table(PAGES_SCHEMA), tmp_path / "empty").count() == 0
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (1, None, "b"),
        (2, None, "a"),
        (None, None, "a"),
    ]
    pages_df = table(PAGES_SCHEMA, *rows).withColumns(
        {"payload": F.lit(0), "original": F.lit(0)}
    )
    result_df = round_trip(pages_df, tmp_path).select("record_id", "refers_to", "url")
    assert_same_rows(
        result_df,
        [
            (*ids, "about:blank")
            for ids in [(1, 2), (1, 2), (1, None), (2, None), (None, None)]
        ],
    )
