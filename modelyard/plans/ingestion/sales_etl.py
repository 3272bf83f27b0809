"""Convert raw home sales CSV files to typed, filtered, enriched and partitioned Parquet."""

import logging
import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import flag, label_by_threshold
from modelyard.functions.parsing import parse_decimal, parse_integer_part
from modelyard.functions.temporal import month_label
from modelyard.functions.text import empty_as_null, unescape_path
from modelyard.operators.reshape import union_all
from modelyard.session import run_concurrently, materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import (
    read_by_multiline_mode,
    csv_read_options,
    read_csv,
    read_folder,
    relative_file_path,
    write_folder,
)
from modelyard.sources.lines import has_multiline_value, write_csv_files
from modelyard.sources.tables import SCHEMAS, read_table
from modelyard.stores.journal import StepAttempt, CommitLog

__all__ = [
    "convert_sales",
    "convert_new_sales",
    "committed_sales",
    "home_sales_etl",
    "home_sales_etl_incremental",
]

log = logging.getLogger(__name__)

# Reference year for property age, and the upper bounds of the size and price categories.
AGE_REFERENCE_YEAR = 2024
SIZE_LIMITS = {"small": 1500, "medium": 3000}
PRICE_LIMITS = {"budget": 300_000, "mid_range": 700_000}

PARTITION_COLUMNS = ("price_category", "size_category")
FILES_PER_COMMIT = 10_000
MAX_FILE_AGE = timedelta(days=730)

SALES_SCHEMA = """
    row_id bigint, sale_price double, num_bedrooms int, num_bathrooms double, sq_ft_living int, sq_ft_lot int,
    year_built int, year_renovated int, zip_code string, price_per_sqft double, property_age int,
    size_category string, price_category string, was_renovated int, processed_timestamp bigint"""
_AUDIT_SCHEMA = (
    "src_file string, rows_read bigint, rows_kept bigint, price_total double"
)


def parse_sales(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rename the raw columns and parse the numeric ones; values that are not plain decimals become null."""
    columns = alias_columns(
        sale_price=parse_decimal("price"),
        num_bedrooms=parse_integer_part("bedrooms"),
        num_bathrooms=parse_decimal("bathrooms"),
        sq_ft_living=parse_integer_part("sqft_living"),
        sq_ft_lot=parse_integer_part("sqft_lot"),
        year_built=parse_integer_part("yr_built"),
        year_renovated=parse_integer_part("yr_renovated"),
        zip_code=empty_as_null("zipcode"),
    )
    return raw_df.select("row_id", *passthrough_columns, *columns)


def is_valid_sale() -> Column:
    """Return whether a parsed sale has 1 to 10 bedrooms and a positive price and living area."""
    return F.expr(
        "num_bedrooms between 1 and 10 and sale_price > 0 and sq_ft_living > 0"
    )


def enrich_sales(
    parsed_df: DataFrame, processed_at: int, reference_year: int = AGE_REFERENCE_YEAR
) -> DataFrame:
    """Filter to valid sales and add the derived columns and the processing timestamp in epoch seconds."""
    derived_columns = alias_columns(
        # The inner round removes floating-point error from the division, so that exactly half a cent rounds up.
        price_per_sqft="round(round(sale_price / sq_ft_living, 9), 2)",
        property_age=F.try_subtract(F.lit(reference_year), "year_built"),
        size_category=label_by_threshold("sq_ft_living", SIZE_LIMITS, "large"),
        price_category=label_by_threshold("sale_price", PRICE_LIMITS, "luxury"),
        was_renovated=flag(F.col("year_renovated") > 0),
        processed_timestamp=F.lit(processed_at).cast("bigint"),
    )
    return parsed_df.filter(is_valid_sale()).select("*", *derived_columns)


def convert_sales(
    spark: SparkSession,
    job_name: str,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
) -> dict:
    """Convert every CSV file under a folder in one pass, and report the rows read, kept and dropped.

    Set ``multiline`` if values contain line breaks. On failure, the error is logged and re-raised and no files are
    committed.
    """
    observation = Observation()
    counts = alias_columns(rows_read="count(*)", rows_kept=F.count_if(is_valid_sale()))
    try:
        parsed_df = parse_sales(
            read_csv(spark, input_folder, SCHEMAS["home_sales"], multiline=multiline)
        )
        sales = enrich_sales(parsed_df.observe(observation, *counts), int(time.time()))
        write_folder(sales, output_folder, partition_by=PARTITION_COLUMNS)
    except Exception:
        log.exception("%s failed and committed nothing", job_name)
        raise
    # If every row is filtered out, adaptive query execution prunes the observed part of the plan and its metrics.
    has_rows = any(
        name.startswith(PARTITION_COLUMNS[0])
        for name in files.list_folder(spark, output_folder)
    )
    rows_read, rows_kept = (
        observation.get.values() if has_rows else (parsed_df.count(), 0)
    )
    report = {
        "job_name": job_name,
        "rows_read": rows_read,
        "rows_kept": rows_kept,
        "rows_dropped": rows_read - rows_kept,
    }
    report["kept_pct"] = 100 * rows_kept / rows_read if rows_read else None
    files.write_report(spark, f"{output_folder}/_report.json", **report)
    return report


def convert_new_sales(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
    multiline_files: Sequence[str] = (),
    max_file_age: timedelta = MAX_FILE_AGE,
) -> DataFrame:
    """Incrementally convert uncommitted CSV files, and return audit metrics for every file committed so far.

    The streaming checkpoint tracks which files belong to each micro-batch. An interrupted batch is replayed with
    the same files and committed exactly once. Files more than ``max_file_age`` older than the newest file are no
    longer tracked, and are ignored after the first run.

    ``multiline`` makes every file non-splittable. If only some files have values with line breaks, list those in
    ``multiline_files`` instead.
    """
    commit_log = CommitLog(spark, output_folder)
    processed_at = int(time.time())

    def write_batch(batch_df: DataFrame, attempt: StepAttempt) -> None:
        parsed_df = materialise(parse_sales(batch_df, "src_file"))
        sales = enrich_sales(parsed_df.drop("src_file"), processed_at)
        valid_price = F.when(is_valid_sale(), F.col("sale_price")).otherwise(0)
        totals = alias_columns(
            rows_read="count(*)",
            rows_kept=F.count_if(is_valid_sale()),
            price_total=F.sum(valid_price),
        )
        write_tasks = [
            lambda: write_folder(
                sales, attempt.path("sales"), partition_by=PARTITION_COLUMNS
            ),
            lambda: write_folder(
                parsed_df.groupBy("src_file").agg(*totals), attempt.path("files")
            ),
        ]
        run_concurrently(spark, write_tasks)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log.run_once(
            f"batch-{batch_id}", lambda attempt: write_batch(batch_df, attempt)
        )

    def read_csv_stream(force_multiline: bool) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": files_per_commit,
            "maxFileAge": f"{int(max_file_age.total_seconds())}s",
        }
        reader = spark.readStream.options(
            **csv_read_options(multiline=multiline or force_multiline), **limits
        )
        return reader.csv(input_folder, SCHEMAS["home_sales"])

    source_dfs = read_by_multiline_mode(read_csv_stream, input_folder, multiline_files)
    stream_df = union_all(
        *[
            df.withColumn("src_file", relative_file_path(spark, input_folder))
            for df in source_dfs
        ]
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_folder}/progress"
    ).awaitTermination()

    return commit_log.read("files", _AUDIT_SCHEMA).selectExpr(
        "src_file",
        "rows_read",
        "rows_kept",
        "rows_read - rows_kept as rows_dropped",
        "100 * rows_kept / rows_read as kept_pct",
        "price_total",
    )


def committed_sales(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the sales committed by ``convert_new_sales``."""
    return CommitLog(spark, output_folder).read("sales", SALES_SCHEMA).drop("attempt")


def home_sales_etl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the sales table as CSV partitioned by month, convert it, and return the Parquet rows.

    A sale is kept if it has 1 to 10 bedrooms and a positive price and living area. The output is partitioned by
    price and size category, so queries on one market segment benefit from partition pruning.
    """
    folder = resolve_work_folder(spark, "sales-etl", output)
    sales = read_table(spark, data_dir, "home_sales")
    write_folder(
        sales.withColumn("month", month_label("sold_at")),
        f"{folder}/raw",
        "csv",
        partition_by=["month"],
    )
    multiline = not sales.filter(has_multiline_value(sales)).isEmpty()
    convert_sales(
        spark, "home_sales_etl", f"{folder}/raw", f"{folder}/sales", multiline
    )
    return read_folder(spark, f"{folder}/sales", SALES_SCHEMA)


def home_sales_etl_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land and convert only the new sales files, and return audit metrics for every file.

    Rerunning with the same ``output`` converts only the files added since the last run. A low ``kept_pct``
    identifies a file with bad data.
    """
    folder = resolve_work_folder(spark, "sales-etl", output)
    sales = read_table(spark, data_dir, "home_sales")
    multiline_files = write_csv_files(sales, f"{folder}/raw", ["row_id"])
    audit_df = convert_new_sales(
        spark, f"{folder}/raw", f"{folder}/converted", multiline_files=multiline_files
    )
    return audit_df.withColumn("src_file", unescape_path("src_file"))
