"""Read and write CSV, JSON Lines, ORC and Parquet folders, with options for lossless round trips."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.temporal import MICROSECOND_FORMAT_OPTIONS
from modelyard.sources import files

FORMATS = ("csv", "parquet", "json", "orc")

# RFC 4180: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field is always null. A null marker that appears in no file keeps "" as an empty string.
_UNUSED_MARKER = secrets.token_hex()


def to_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def csv_read_options(header: bool = True, multiline: bool = False) -> dict:
    """Return options that read CSV files recursively and reject headers that do not match the schema.

    ``multiline`` allows line breaks inside quoted fields. It makes files non-splittable, so leave it off
    for large inputs that do not need it.
    """
    return {
        **CSV_DIALECT,
        "header": header,
        "multiLine": multiline,
        "nullValue": _UNUSED_MARKER,
        "enforceSchema": not header,
        "recursiveFileLookup": True,
    }


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    header: bool = True,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read every CSV file under a folder. Without a schema, all columns are strings unless ``infer_types`` is set."""
    return spark.read.options(**csv_read_options(header, multiline)).csv(
        folder, schema, inferSchema=infer_types
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder written by ``write_folder``, with the columns in schema order."""
    schema = to_schema(schema)
    if file_format == "csv":
        return read_csv(spark, folder, schema, multiline=True)
    return (
        spark.read.schema(schema).format(file_format).load(folder).select(*schema.names)
    )


def append_folder(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Append rows to a folder. Partitions are rebalanced first: small ones get one file, skewed ones multiple tasks."""
    options = {
        "csv": {**CSV_DIALECT, **MICROSECOND_FORMAT_OPTIONS, "header": header},
        "json": MICROSECOND_FORMAT_OPTIONS,
    }.get(file_format, {})
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    # Use a random attempt ID: reusing a killed write's ID would make Hadoop commit its completed tasks along with ours.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
    writer.options(**options).format(file_format).mode("append").save(folder)


def write_folder(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    header: bool = True,
) -> None:
    """Write to a folder, raising if it already contains output. A folder left empty by a failed run is reused."""
    if set(files.list_folder(df.sparkSession, folder)) - {"_temporary"}:
        raise FileExistsError(f"{folder} already holds output")
    append_folder(df, folder, file_format, partition_by, header)


def round_trip_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    write_folder(df, folder)
    return read_folder(df.sparkSession, folder, df.schema)


def round_trip_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as CSV with a header and read it back with the same schema."""
    write_folder(df, folder, "csv")
    return read_folder(df.sparkSession, folder, df.schema, "csv")


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to ``folder``. The rows must be read from files under that folder."""
    _, _, root = files.qualify_path(spark, folder)
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(?://[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def read_by_multiline_mode(
    read_fn: Callable[[bool], DataFrame], folder: str, multiline_files: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame for the splittable files and one for the non-splittable ``multiline_files``.

    ``read_fn`` reads the whole folder with or without ``multiline``. The filters prune files so none is opened twice.
    """
    single_line_df = read_fn(False)
    multiline_df = read_fn(True)
    is_multiline_file = relative_file_path(single_line_df.sparkSession, folder).isin(
        list(multiline_files)
    )
    return [
        single_line_df.filter(~is_multiline_file),
        multiline_df.filter(is_multiline_file),
    ]


def build_file_inventory(df: DataFrame, folder: str) -> DataFrame:
    """Return ``src_file``, ``size_bytes`` and the row count (``records``) for each source file of ``df``."""
    file_columns = [
        relative_file_path(df.sparkSession, folder).alias("src_file"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]
    counts_by_file = df.groupBy(
        F.struct("_metadata.file_path", "_metadata.file_size").alias("_metadata")
    ).count()
    return counts_by_file.select(*file_columns, F.col("count").alias("records"))


def list_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``src_file`` and ``size_bytes`` for the data files under a folder, without opening them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return listing.select(
        relative_file_path(spark, folder).alias("src_file"),
        F.col("length").alias("size_bytes"),
    )
