"""Tests for the scans and shuffles in the jobs' physical plans."""

import re
import threading
from datetime import datetime

import pytest

from modelyard.plans.monitoring.drift import feature_mean_shift
from modelyard.plans.monitoring.hourly import hourly_drift_monitor
from modelyard.plans.operations.dashboards import cold_start_latency, latency_trend
from modelyard.plans.registry.serving import model_cards
from modelyard.sources.tables import read_table
from modelyard.stores.hourly import filter_to_hour


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles(spark, plan, monkeypatch):
    """Record the input columns of each shuffle in the plans of a job's checkpointed DataFrames."""
    dataframe_cls = type(spark.range(0))
    shuffle_columns = []
    stdout_lock = threading.Lock()
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        with stdout_lock:
            inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan(df))
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in inputs
        )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return shuffle_columns


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan):
    physical_plan = plan(cold_start_latency(spark, small_dir))
    assert (
        "EqualTo(variant_name,serverless)" in physical_plan
        and "request_body" not in physical_plan
    )


def test_hour_filter_is_pushed_down(spark, small_dir, plan):
    hour_df = filter_to_hour(
        read_table(spark, small_dir, "endpoint_requests"),
        "ts",
        datetime(2024, 3, 7, 10, 30),
    )
    assert (
        "GreaterThanOrEqual(ts,2024-03-07T10:00), LessThan(ts,2024-03-07T11:00)"
        in plan(hour_df)
    )


def test_request_body_is_parsed_once(spark, small_dir, plan):
    assert plan(feature_mean_shift(spark, small_dir)).count("from_json(") == 1


def test_deduplication_and_percentiles_share_one_shuffle(spark, small_dir, plan):
    keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+", "", plan(latency_trend(spark, small_dir))),
    )
    assert keys == ["endpoint_name, period_start", "endpoint_name"]


def test_hourly_values_are_counted_and_ranked_in_one_shuffle(
    spark, small_dir, shuffles
):
    hourly_drift_monitor(spark, small_dir)
    value_shuffles = [
        columns for columns in shuffles if {"hour_start", "value"} <= columns
    ]
    assert value_shuffles == [{"endpoint_name", "hour_start", "feature", "value"}]


def test_model_cards_shuffle_latencies_only_for_deduplication_and_version_lookup(
    spark, small_dir, shuffles
):
    model_cards(spark, small_dir)
    _, timeline_columns = [columns for columns in shuffles if "latency_ms" in columns]
    assert not {"request_id", "_tie"} <= timeline_columns
    assert {"model_group", "model_version", "request_id", "predicted"} in shuffles
