"""Land tables as raw files, inventory the files, and convert between formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSING_FEATURES
from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED
from modelyard.functions.text import (
    base_name,
    empty_as_null,
    escape_path,
    parent_folder,
    unescape_path,
)
from modelyard.operators.cleaning import once_each
from modelyard.operators.reshape import union_all, union_labelled
from modelyard.operators.splitting import SPLIT_SHARES, random_split
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.channels import read_channels, write_channels
from modelyard.sources.formats import (
    FORMATS,
    read_by_multiline_mode,
    build_file_inventory,
    list_file_sizes,
    read_csv,
    read_folder,
    round_trip_csv,
    write_folder,
)
from modelyard.sources.lines import write_csv_files, write_lines
from modelyard.sources.tables import read_table

__all__ = ["housing_ingest_channels", "raw_file_inventory", "format_conversion"]


def land_batch_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``batch_lines`` table as one headerless file per ``src_file``, with exactly one line per row."""
    # Readers strip a byte-order mark only from a file's first line, so a line's validity would depend on its position.
    line = F.translate(
        F.coalesce("payload", F.lit("")),
        "\r\n\N{BYTE ORDER MARK}",
        "\N{REPLACEMENT CHARACTER}" * 3,
    )
    write_lines(
        lines.withColumn("src_file", escape_path("src_file")), line, folder, ["line_id"]
    )


def housing_ingest_channels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Land the housing data as CSV, split it 70/15/15 into channels, and return the rows of the channel files.

    Training jobs expect one folder of headerless files per channel. Records are deduplicated by ``write_id`` so
    that duplicates do not get extra weight in training.
    """
    folder = resolve_work_folder(spark, "housing-channels", output)
    raw_df = round_trip_csv(
        read_table(spark, data_dir, "housing_blocks"), f"{folder}/raw"
    )
    write_folder(
        list_file_sizes(spark, f"{folder}/raw"), f"{folder}/raw_listing", "json"
    )

    records = raw_df.withColumn("ocean_proximity", empty_as_null("ocean_proximity"))
    deduped = once_each(records, ["write_id"], *HOUSING_FEATURES)
    split_df = materialise(random_split(deduped, "write_id", seed=seed))
    write_channels(split_df, f"{folder}/channels", SPLIT_SHARES, deduped.columns)
    row_counts = dict.fromkeys(SPLIT_SHARES, 0) | dict(
        split_df.groupBy("split").count().collect()
    )
    files.write_report(spark, f"{folder}/report.json", rows_per_channel=row_counts)

    channels = read_channels(spark, f"{folder}/channels", SPLIT_SHARES, deduped.schema)
    return channels.select(
        "write_id", F.col("split").alias("channel"), *HOUSING_FEATURES
    )


def raw_file_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the sales and scoring lines under their source file names, and list each file's size and record count.

    The inventory shows whether a delivery is complete before conversion starts. Duplicate and empty lines count
    as records; headers, marker files and checksum files do not.
    """
    raw_folder = f"{resolve_work_folder(spark, 'raw-data', output)}/raw"

    def land_and_list_sales() -> DataFrame:
        sales = read_table(spark, data_dir, "home_sales")
        folder = f"{raw_folder}/home_sales"
        multiline_files = write_csv_files(sales, folder, ["row_id"])
        source_dfs = read_by_multiline_mode(
            partial(read_csv, spark, folder, sales.schema, True),
            folder,
            multiline_files,
        )
        return union_all(*[build_file_inventory(df, folder) for df in source_dfs])

    def land_and_list_lines() -> DataFrame:
        folder = f"{raw_folder}/batch_lines"
        land_batch_lines(read_table(spark, data_dir, "batch_lines"), folder)
        return build_file_inventory(
            spark.read.text(folder, recursiveFileLookup=True), folder
        )

    listings = dict(
        zip(
            ("home_sales", "batch_lines"),
            run_concurrently(spark, [land_and_list_sales, land_and_list_lines]),
        )
    )
    path_parts = alias_columns(
        folder=parent_folder("src_file"), file_name=base_name("src_file")
    )
    inventory = union_labelled(listings, "dataset").withColumn(
        "src_file", unescape_path("src_file")
    )
    return inventory.select("dataset", "src_file", *path_parts, "records", "size_bytes")


def format_conversion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "housing_blocks",
) -> DataFrame:
    """Write a table as CSV, Parquet, JSON Lines and ORC, and return the rows read back from each.

    Each row is returned once per ``file_format``. The round trip preserves types, values and the distinction between
    nulls and empty strings. ``report.json`` lists each format's row count and size in bytes for comparison.
    """
    folder = resolve_work_folder(spark, "formats", output)
    source_df = read_table(spark, data_dir, table)

    def convert(file_format: str) -> tuple[DataFrame, dict]:
        target_folder = f"{folder}/{file_format}"
        write_folder(source_df, target_folder, file_format)
        converted_df = read_folder(spark, target_folder, source_df.schema, file_format)
        return converted_df, {
            "rows": converted_df.count(),
            "bytes": files.get_folder_size_bytes(spark, target_folder),
        }

    tables, sizes = zip(
        *run_concurrently(
            spark, [partial(convert, file_format) for file_format in FORMATS]
        )
    )
    files.write_report(
        spark, f"{folder}/report.json", formats=dict(zip(FORMATS, sizes))
    )
    return union_labelled(dict(zip(FORMATS, tables)), "file_format")
