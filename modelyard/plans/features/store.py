"""Ingestion and query jobs for the housing feature store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.housing import HOUSING_FEATURES, HOUSING_KEYS
from modelyard.functions.columns import alias_columns
from modelyard.functions.parsing import parse_decimal
from modelyard.functions.temporal import format_iso_seconds
from modelyard.operators.joins import as_of_join
from modelyard.operators.splitting import random_split
from modelyard.session import resolve_work_folder
from modelyard.sources import files
from modelyard.sources.tables import read_table
from modelyard.stores.feature_group import FeatureGroup

__all__ = [
    "feature_store_ingest",
    "feature_lookup",
    "point_in_time_training_set",
    "feature_history_sql",
]

log = logging.getLogger(__name__)

HISTORY_TABLE = "housing_history"
SERVED_COLUMNS = (
    "write_id",
    "event_time",
    "median_income",
    "households",
    "ocean_proximity",
)

# A block's last record in a month is valid until its next one. These validity intervals are aggregated before being
# exploded into the months they cover, so the history is scanned once rather than once per month.
MONTH_END_SNAPSHOT_SQL = f"""
with month_ends as (
    select block_id, trunc(date(event_time), 'month') as valid_from,
           max_by(struct(ocean_proximity, median_income, median_house_value), struct(event_time, write_id)) as record
    from {HISTORY_TABLE}
    group by all
), spans as (
    select valid_from, lead(valid_from) over (partition by block_id order by valid_from) as replaced_in, record.*
    from month_ends
), sums as (
    select valid_from, replaced_in, coalesce(ocean_proximity, '(none)') as ocean_proximity, count(*) as blocks,
           sum(median_income) as income, count(median_income) as incomes,
           sum(median_house_value) as house_value, count(median_house_value) as house_values
    from spans
    group by all
), months as (
    select *, (select collect_set(valid_from) from sums) as all_months from sums
)
select month_start, ocean_proximity, sum(blocks) as blocks,
       sum(if(valid_from = month_start, blocks, 0)) as updated_blocks,
       try_divide(sum(income), sum(incomes)) as avg_income,
       try_divide(sum(house_value), sum(house_values)) as avg_house_value
from months lateral view explode(all_months) as month_start
where month_start >= valid_from and (replaced_in is null or month_start < replaced_in)
group by all
"""


def feature_store_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Ingest the housing records into a feature group and return its online store with each block's version count.

    Records are split into ``deliveries`` separately committed batches, so an interruption loses at most one batch.
    """
    records = read_table(spark, data_dir, "housing_blocks")
    run_id = files.generate_unique_name()
    feature_group = FeatureGroup.create(
        resolve_work_folder(spark, "housing-features", output), records, HOUSING_KEYS
    )
    batch_ids = [f"{run_id}-part-{index}" for index in range(deliveries)]
    split_df = random_split(records, "write_id", dict.fromkeys(batch_ids, 1))
    for batch_id in batch_ids:
        log.info(
            "delivery %s: %s",
            batch_id,
            feature_group.ingest(
                split_df.filter(F.col("split") == batch_id).drop("split"), batch_id
            ),
        )

    version_counts = (
        feature_group.history()
        .groupBy("block_id")
        .agg(*alias_columns(versions="count(*)"))
    )
    id_cols = alias_columns(
        record_id="string(block_id)", event_time=format_iso_seconds("event_time")
    )
    return (
        feature_group.online()
        .join(version_counts, "block_id")
        .select(*id_cols, "write_id", "versions", *HOUSING_FEATURES)
    )


def feature_lookup(
    spark: SparkSession, data_dir: str, feature_group: str | None = None
) -> DataFrame:
    """Look up the latest features for every block with a sale, flagging blocks missing from the store.

    This is the batch equivalent of a single-key serving lookup. The latest record is returned as is, including
    nulls; ``found`` is false for blocks with no record. Reads from the online table at the ``feature_group`` path
    if given, otherwise from the housing table.
    """
    keys = (
        read_table(spark, data_dir, "home_sales").select("block_id").dropna().distinct()
    )
    if feature_group:
        latest_df = FeatureGroup(spark, feature_group).online(keys)
    else:
        latest_df = HOUSING_KEYS.newest(
            read_table(spark, data_dir, "housing_blocks").select(
                "block_id", *SERVED_COLUMNS
            )
        )
    is_found = F.isnotnull("event_time").alias("found")
    return keys.join(latest_df, "block_id", "left").select(
        "block_id", is_found, *SERVED_COLUMNS
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its block's features as of the sale time to prevent data leakage.

    Training on current features for historical sales would overstate production performance. Returns one row per
    sale; sales that predate their block's first record have null features.
    """
    price = parse_decimal("price").alias("sale_price")
    sales = read_table(spark, data_dir, "home_sales").select(
        "row_id", "block_id", "sold_at", price
    )
    history = read_table(spark, data_dir, "housing_blocks").select(
        "block_id", *SERVED_COLUMNS
    )
    return as_of_join(
        sales,
        history,
        "block_id",
        at="sold_at",
        valid_from="event_time",
        tie_break="write_id",
    )


def feature_history_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = MONTH_END_SNAPSHOT_SQL,
    feature_group: str | None = None,
) -> DataFrame:
    """Run a SQL query against the ``housing_history`` view. The default query builds month-end housing snapshots.

    The view reads the history at the ``feature_group`` path if given, otherwise the housing table's accepted writes.
    """
    if feature_group:
        history = FeatureGroup(spark, feature_group).history()
    else:
        history = HOUSING_KEYS.accepted(
            read_table(spark, data_dir, "housing_blocks")
        ).dropDuplicates(["write_id"])
    history.createOrReplaceTempView(HISTORY_TABLE)
    return spark.sql(sql)
