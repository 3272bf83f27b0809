"""File I/O for binary formats that have no Spark writer: task-written archives and shards, and trained models."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyarrow import fs
from pyspark.sql import SparkSession

from modelyard.sources import files

BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI for use in tasks. Raise ``FileExistsError`` if it is not empty."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} already holds output")
    files.make_folder(spark, folder)
    return files.to_arrow_uri(spark, folder)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes partial output."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named arrays to a compressed NumPy archive. Raise ``FileExistsError`` if the file already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    with publishing(files.to_arrow_uri(spark, path)) as stream:
        stream.write(archive.getbuffer())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``write_arrays``. Unpickling is disabled, so an untrusted file cannot execute code."""
    with open_file(files.to_arrow_uri(spark, path)) as file:
        return dict(np.load(io.BytesIO(file.read()), allow_pickle=False))
