"""Read and write text files, preserving file names and line order without sorting a whole file in one task."""

import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.temporal import MICROSECOND_FORMAT_OPTIONS
from modelyard.functions.text import HIDDEN_PATH_PATTERN, escape_path
from modelyard.operators.ordering import row_number, with_window_measures
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import CSV_DIALECT, relative_file_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into ``src_file``, 1-based ``line_no`` and ``line``, including empty lines."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    positioned_df = materialise(
        lines_df.select(
            *alias_columns(src_file=relative_file_path(spark, folder), line="value"),
            *_file_position_columns(),
        )
    )
    numbered_df = with_window_measures(
        positioned_df, ["src_file"], ["split_start", "position"], line_no=row_number()
    )
    return numbered_df.select("src_file", "line_no", "line")


def with_file_row_number(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no``, ordered by file path and line, to a DataFrame read directly from text files."""
    positioned_df = materialise(
        df.select(
            "*",
            *alias_columns(file_path="_metadata.file_path"),
            *_file_position_columns(),
        )
    )
    numbered_df = with_window_measures(
        positioned_df, [], ["file_path", "split_start", "position"], row_no=row_number()
    )
    return numbered_df.select(*df.columns, "row_no")


def _file_position_columns() -> list[Column]:
    """Return two sort columns that restore a file's line order regardless of its input splits."""
    return alias_columns(
        split_start="_metadata.file_block_start",
        position=F.monotonically_increasing_id(),
    )


def write_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    order_by: Sequence[str],
    header: str | None = None,
) -> None:
    """Write each row's ``line`` to ``<folder>/<src_file>``, sorted by ``order_by``. Existing files are skipped.

    Spark sorts and writes range partitions in parallel. Executors then concatenate the part files of each
    output file, which is the only sequential step and uses constant memory.
    """
    spark = df.sparkSession
    files.make_folder(spark, folder)
    staging_folder = resolve_work_folder(spark, "line-pieces")
    file_key = F.md5("src_file").alias("file_key")
    partitioned_df = df.repartitionByRange("src_file", *order_by).select(
        file_key, *order_by, line.alias("line")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_key", *order_by)
    sorted_df.select("file_key", "line").write.partitionBy("file_key").text(
        staging_folder, compression="none"
    )

    src_file = F.col("src_file")
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not a visible path inside the folder: "), src_file)
    )
    validated_path = (
        F.when(src_file.rlike(HIDDEN_PATH_PATTERN), invalid_path_error)
        .otherwise(src_file)
        .alias("src_file")
    )
    concatenate_parts = partial(
        _concatenate_part_files,
        files.to_arrow_uri(spark, staging_folder),
        files.to_arrow_uri(spark, folder),
        header,
    )
    output_files_df = (
        df.select(src_file)
        .distinct()
        .select(validated_path, file_key)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    output_files_df.mapInArrow(concatenate_parts, output_files_df.schema).write.format(
        "noop"
    ).mode("append").save()


def write_csv_files(df: DataFrame, folder: str, order_by: Sequence[str]) -> list[str]:
    """Write one CSV file with a header per ``src_file``, escaping its path with ``escape_path``.

    Returns the paths of files that contain multiline values. These are safe to collect because they are a subset
    of the file listing that any reader already holds in memory.
    """
    line = F.to_csv(
        F.struct(*df.columns), {**CSV_DIALECT, **MICROSECOND_FORMAT_OPTIONS}
    )
    escaped_df = df.withColumn("src_file", escape_path("src_file"))
    write_lines(escaped_df, line, folder, order_by, header=",".join(df.columns))
    return [
        path
        for (path,) in escaped_df.filter(has_multiline_value(escaped_df))
        .select("src_file")
        .distinct()
        .collect()
    ]


def has_multiline_value(df: DataFrame) -> Column:
    """Return a predicate for rows with a line break in a string column, whose CSV must be read as ``multiline``."""
    return F.concat_ws(
        "", *[name for name, dtype in df.dtypes if dtype == "string"]
    ).rlike(r"[\r\n]")


def _concatenate_part_files(
    pieces_uri: str,
    folder_uri: str,
    header: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's parts into a hidden temp file and rename it, so a failed task leaves no partial output."""
    source_fs, staging_folder = fs.FileSystem.from_uri(pieces_uri)
    target_fs, target_folder = fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        for row in batch.to_pylist():
            target_path = f"{target_folder}/{row['src_file']}"
            if target_fs.get_file_info(target_path).is_file:
                continue
            target_fs.create_dir(posixpath.dirname(target_path))
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
            staged_files = source_fs.get_file_info(
                fs.FileSelector(f"{staging_folder}/file_key={row['file_key']}")
            )
            parts = [
                part for part in staged_files if part.base_name.startswith("part-")
            ]
            with target_fs.open_output_stream(temp_path) as output_stream:
                if header is not None:
                    output_stream.write(f"{header}\n".encode())
                for part in sorted(
                    parts,
                    key=lambda part: (
                        int(part.base_name.split("-")[1]),
                        part.base_name,
                    ),
                ):
                    with source_fs.open_input_stream(part.path) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream)
            target_fs.move(temp_path, target_path)
        yield batch
