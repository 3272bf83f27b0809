"""Helpers for small JSON documents and folder listings on any Hadoop-compatible file system."""

import json
import logging
import uuid
from datetime import UTC, datetime
from functools import reduce
from operator import getitem
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a possibly relative path to its scheme, authority and absolute path."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow file systems accept."""
    scheme, authority, absolute_path = qualify_path(spark, path)
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(absolute_path)}"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, excluding those that start with a dot."""
    fs, hadoop_path = _locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(".")
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Return the number of files and subfolders directly in a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return len(fs.listStatus(hadoop_path))


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, target_path = _locate(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _locate(
        spark, f"{target_path.getParent().toString() or '.'}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(
            json.dumps(document, indent=2, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str, field: str | None = None) -> Any:
    """Read a JSON document, or the one ``field`` of it at a dotted path such as ``metrics.rmse``."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        document = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return reduce(getitem, field.split("."), document) if field else document


def write_report(spark: SparkSession, path: str, **findings: Any) -> None:
    """Log a job's findings and write them to a timestamped JSON report."""
    log.info("%s: %s", path, findings)
    write_json(spark, path, {"created_at": datetime.now(UTC).isoformat(), **findings})


def generate_unique_name() -> str:
    """Generate a unique, time-sortable name for a run or attempt."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
