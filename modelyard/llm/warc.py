"""Write web archives (WARC, ISO 28500), make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalise_archives`` decompresses each archive once and rewrites every record as a separate gzip member, with a
sidecar offset index. This allows random access, so ``read_records`` can split an archive across any number of tasks.
"""

import base64
import gzip
import hashlib
import io
import json
import math
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.llm.storage import (
    BUFFER_BYTES,
    create_output_folder,
    open_file,
    publishing,
)
from modelyard.llm.texts import arrow_schema, limit_arrow_batch_size, utf8_bytes
from modelyard.operators.joins import broadcast_if_small, lookup_join
from modelyard.session import materialise
from modelyard.sources import files
from modelyard.sources.formats import list_file_sizes, relative_file_path

INDEX_SUFFIX = ".idx"
MAX_HEADER_BYTES = 2**24
READ_BYTES_PER_TASK = 2**25

_PAGE_URN = "urn:modelyard:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_BATCH_BYTES = 2**22
_WRITE_MANIFEST_SCHEMA = "src_file string, records bigint, size_bytes bigint"
_NORMALISE_MANIFEST_SCHEMA = (
    "src_file string, archive string, records bigint, size_bytes bigint, error string"
)
_RECORD_SCHEMA = """
    archive string, offset bigint, record_id string, record_type string, url string, refers_to string,
    payload binary, payload_bytes bigint, payload_digest string, digest_matches boolean"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and return a manifest of the files.

    Each task writes one gzip stream. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id becomes the response record, and the others become revisit records that refer to it.

    Null HTML is written as an empty payload, a null URL becomes ``about:blank``, and characters that are invalid in a
    header are percent-encoded. A page with a null id is always a response, and duplicate rows produce identical
    records. Empty input writes no files. Other columns are ignored.
    """
    payloads = pages.select(
        *alias_columns(
            page_id="cast(page_id as bigint)",
            url="cast(url as string)",
            payload=utf8_bytes("html"),
        )
    )
    candidates = payloads.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialise(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("content"))
    )
    originals = digests.groupBy("content").agg(
        *alias_columns(original=F.max("page_id"), first=F.min("page_id"))
    )
    duplicates = lookup_join(
        digests, originals.filter("first < original"), ["content"], "inner"
    )
    revisits = duplicates.filter("page_id < original").select(
        F.col("page_id").alias("copy"), "content", "original"
    )
    # Only ids and digests have been shuffled so far. Join on the digest too, because page_id may not be unique.
    is_duplicate = (F.col("page_id") == F.col("copy")) & F.contains(
        "content", F.unhex(F.sha2("payload", 256))
    )
    joined = limit_arrow_batch_size(payloads).join(
        broadcast_if_small(revisits.distinct()), is_duplicate, "left"
    )

    date = f"{(fetched_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_archive,
        create_output_folder(pages.sparkSession, folder),
        date,
        level,
        arrow_schema(_WRITE_MANIFEST_SCHEMA),
    )
    return materialise(
        joined.select(*payloads.columns, "original").mapInArrow(
            write, _WRITE_MANIFEST_SCHEMA
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite every ``.warc`` and ``.warc.gz`` file under ``source`` with one gzip member per record.

    Each file keeps its relative path and gets a sidecar ``<archive>.idx``: one JSON line per record with its
    ``offset``, ``length``, id, type and URL. Record bytes are preserved. Each file is streamed by one task, which
    buffers one compressed record at a time. For a corrupt file, the records before the corruption are kept and the
    ``error`` is reported. Returns a manifest with one row per file.
    """
    source_files = materialise(
        list_file_sizes(spark, source).filter(
            F.col("src_file").rlike(r"\.warc(\.gz)?\z")
        )
    )
    uris = files.to_arrow_uri(spark, source), create_output_folder(spark, target)
    normalise = partial(
        _normalise_files, *uris, level, arrow_schema(_NORMALISE_MANIFEST_SCHEMA)
    )
    return materialise(
        source_files.repartitionByRange(
            max(source_files.count(), 1), "src_file"
        ).mapInArrow(normalise, _NORMALISE_MANIFEST_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all normalised archives under ``folder``, adding each entry's ``archive`` path."""
    schema = (
        "offset bigint, length bigint, record_id string, record_type string, url string"
    )
    entries = spark.read.json(
        folder, schema, recursiveFileLookup=True, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive = F.regexp_replace(
        relative_file_path(spark, folder), rf"\{INDEX_SUFFIX}\z", ""
    )
    return entries.select(archive.alias("archive"), "*")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by ``entries`` from ``read_index``. Filter the entries first to reduce I/O.

    ``payload`` is the body after the HTTP headers. ``payload_digest`` is its Base32-encoded SHA-1, and
    ``digest_matches`` checks that against the digest declared in the record header. A revisit record has no payload,
    and reports the size and digest it declares for the record it ``refers_to``.
    """
    spark = entries.sparkSession
    byte_ranges = entries.select("archive", "offset", "length")
    total_bytes = byte_ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / READ_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    sorted_ranges = byte_ranges.repartitionByRange(
        num_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(
        partial(
            _fetch_records,
            files.to_arrow_uri(spark, folder),
            arrow_schema(_RECORD_SCHEMA),
        ),
        _RECORD_SCHEMA,
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``, or null if it contains none."""
    return F.regexp_extract(record_id_col, rf"\A<{_PAGE_URN}(-?[0-9]+)>\z", 1).try_cast(
        "bigint"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = _digest(payload)
    target_uri = quote(url or "about:blank", safe=string.punctuation)
    record_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, target_uri + digest).urn
        if page_id is None
        else f"{_PAGE_URN}{page_id}"
    )
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header + payload if original_id is None else http_header
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{original_id}>",
    }
    fields = {
        **({"WARC-Type": "response"} if original_id is None else revisit_fields),
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _write_archive(
    folder: str,
    date: str,
    level: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with publishing(f"{folder}/{name}") as stream:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for page in zip(*batch.columns):
                stream.write(
                    compressor.compress(
                        _record(date, *[value.as_py() for value in page])
                    )
                )
        stream.write(compressor.flush())
        size = stream.tell()
    yield pa.record_batch([[name], [record_count], [size]], schema=schema)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lower-case name."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {line[:20]!r}")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
            raise ValueError("a record's header does not end")
        header += line
    return bytes(header)


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Records are delimited by Content-Length, not by content."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, BUFFER_BYTES))):
                raise ValueError("the last record is cut short")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _normalise_files(
    source: str,
    target: str,
    level: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["src_file"].to_pylist()):
        # Append the full suffix so that a.warc does not collide with an a.warc.gz in the same folder.
        archive = name if name.endswith(".gz") else f"{name}.warc.gz"
        uri = f"{target}/{quote(archive)}"
        record_count = 0
        error = None
        # The index is published after its archive, so an entry never points to a missing file.
        with (
            io.BufferedReader(
                open_file(f"{source}/{quote(name)}"), BUFFER_BYTES
            ) as raw,
            publishing(uri + INDEX_SUFFIX) as index,
            publishing(uri) as output,
        ):
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek(2)[:2] == b"\x1f\x8b"
                else raw
            )
            try:
                for fields, member in _iter_gzip_members(stream, level):
                    entry = {
                        "offset": output.tell(),
                        "length": len(member),
                        **_record_metadata(fields),
                    }
                    index.write(f"{json.dumps(entry)}\n".encode())
                    output.write(member)
                    record_count += 1
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
                error = str(exc)
            size = output.tell()
        yield pa.record_batch(
            [[name], [archive], [record_count], [size], [error]], schema=schema
        )


def _record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _parse_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    fields = _parse_header_fields(_read_header(stream))
    http_header = b""
    payload = stream.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload, *_ = *re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b""
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = declared_digest if algorithm == "SHA1" else None
    record = {**_record_metadata(fields), "refers_to": fields.get("warc-refers-to")}
    if record["record_type"] == "revisit":
        size = _parse_header_fields(http_header).get("content-length", "")
        return {
            **record,
            "payload_bytes": int(size) if size.isdecimal() else None,
            "payload_digest": declared_digest,
        }
    digest = _digest(payload)
    payload_fields = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
    return {
        **record,
        **payload_fields,
        "digest_matches": digest == declared_digest if declared_digest else None,
    }


def _fetch_records(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, group in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(
            open_file(f"{folder}/{quote(archive)}"), BUFFER_BYTES
        ) as file:
            for entry in group:
                file.seek(entry["offset"])
                records.append({**entry, **_parse_record(file.read(entry["length"]))})
                buffered_bytes += entry["length"] + len(records[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
