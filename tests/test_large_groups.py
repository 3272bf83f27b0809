"""Check that the skew-aware operators match standard windows, joins and sorts."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelyard.operators import ordering
from modelyard.operators.joins import as_of_join, lookup_join
from modelyard.operators.quantiles import (
    find_quantile_cutoff,
    aggregate_with_percentiles,
)
from modelyard.operators.resampling import repeat_rows
from modelyard.session import ROWS_PER_TASK_KEY
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def lopsided(table):
    """Return a skewed DataFrame with one hot key, a null key, many rare keys and long runs of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 60 + [f"rare {i % 70}" for i in range(140)]
    rows = [
        (key, position, rng.randrange(-9, 9) if rng.random() < 0.1 else None)
        for position, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return table("key string, place int, value int", *rows).repartition(3)


def test_window_measures_match_builtin_window_functions(lopsided):
    result_df = ordering.with_window_measures(
        lopsided,
        ["key"],
        ["place"],
        number=ordering.row_number(),
        size=ordering.group_size(),
        running=ordering.running_sum("value"),
        lowest=ordering.group_min("value"),
        earlier=ordering.forward_fill("value"),
        later=ordering.backward_fill("value"),
        previous=ordering.previous_row("value"),
    )
    key_window = Window.partitionBy("key")
    asc_window = key_window.orderBy("place")
    desc_window = key_window.orderBy(F.desc("place"))
    expected_df = lopsided.select(
        "*",
        F.row_number().over(asc_window),
        F.count("*").over(key_window),
        F.sum("value").over(asc_window),
        F.min("value").over(key_window),
        F.last("value", ignorenulls=True).over(asc_window),
        F.last("value", ignorenulls=True).over(desc_window),
        F.lag(F.struct("value")).over(asc_window),
    )
    assert_same_rows(result_df, expected_df)


def test_window_measures_distribute_hot_key_across_partitions(spark):
    spark.conf.set(ROWS_PER_TASK_KEY, "1000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ordering.with_window_measures(
            spark.range(20_000), [], ["id"], number=ordering.row_number()
        )
        stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(F.expr("number != id + 1"))
        )
        _, partition_sizes, mismatch_counts = zip(*stats_df.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(mismatch_counts) == 0
    assert max(partition_sizes) < 20_000 / 3


def test_rank_based_percentiles_match_builtin_percentile(lopsided):
    quantiles = {"lowest": 0.0, "third": 1 / 3, "p99": 0.99, "highest": 1.0}
    result_df = aggregate_with_percentiles(
        lopsided.union(lopsided),
        ["key"],
        {"value": quantiles},
        F.count("*"),
        distinct=True,
    )
    expected_df = lopsided.groupBy("key").agg(
        F.count("*"), *[F.percentile("value", q) for q in quantiles.values()]
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize(
    ("share", "rank"), [(0.003, 0), (0.004, 1), (0.57, 171), (1, 300)]
)
def test_quantile_cutoff_is_exact_for_large_and_duplicate_values(table, share, rank):
    values = [
        -(2**63),
        *[
            2**62 + int(offset)
            for offset in np.random.default_rng(rank).integers(0, 40, 299)
        ],
    ]
    df = table("x bigint", *[[value] for value in values]).repartition(3)
    assert find_quantile_cutoff(df, "x", share) == [None, *sorted(values)][rank]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_standard_join(lopsided, table, how):
    lookup_df = table(
        "key string, extra int",
        ("hot", -1),
        (None, -2),
        *[(f"rare {n}", n) for n in range(60)],
    )
    assert_same_rows(
        lookup_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_as_of_join_selects_latest_record_at_or_before_event_time(table):
    def ts(hour, minute=0):
        return datetime(2024, 1, 1, hour, minute)

    history_df = table(
        "k int, since timestamp_ntz, write int, v int",
        *[
            (1, ts(10), 1, 10),
            (1, ts(11), 3, None),
            (1, ts(11), 2, 20),
            (None, ts(0), 4, 40),
            (1, None, 5, 50),
        ],
    )
    times = [ts(9, 59), ts(10), ts(10, 59), ts(11, 30), None]
    events_df = table(
        "id int, k int, t timestamp_ntz",
        *[(i, 1, t) for i, t in enumerate(times)],
        (5, None, ts(12)),
    )
    joined_df = as_of_join(events_df, history_df, "k", "t", "since", "write").select(
        "id", "write", "v"
    )
    assert_same_rows(
        joined_df,
        [
            (0, None, None),
            (1, 1, 10),
            (2, 1, 10),
            (3, 3, None),
            (4, None, None),
            (5, None, None),
        ],
    )


def test_as_of_join_by_event_id_preserves_null_and_duplicate_ids(table):
    history_df = table(
        "k int, since int, write int", (1, 0, 900), (1, 5, 901), (1, 6, 902)
    )
    events_df = table(
        "id bigint, k int, t int",
        *[(n, 1, 5) for n in [*range(200), 7, None, None]],
        (7, 1, 4),
        (8, 2, 5),
    )
    join_args = events_df, history_df, "k", "t", "since", "write"
    assert_same_rows(as_of_join(*join_args, event_id="id"), as_of_join(*join_args))


def test_repeat_rows_is_exact_for_large_repeat_counts(table):
    repeated_df = repeat_rows(
        table("copies bigint", [0], [1], [4], [5], [23]), "copies"
    )
    assert_same_rows(
        repeated_df.groupBy("copies").count(), [(1, 1), (4, 4), (5, 5), (23, 23)]
    )
