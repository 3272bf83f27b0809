"""Tests for the boosted tree jobs. Most train fewer trees than production, since each tree triggers Spark jobs."""

from dataclasses import replace
from datetime import datetime
from threading import Lock

import pytest
from pyspark.sql import functions as F
from modelyard.operators.ordering import (
    repartition_deterministically,
    get_training_task_count,
)
from modelyard.plans.training import release
from modelyard.plans.training.scoring import house_price_batch_scoring
from modelyard.plans.training.store_scoring import feature_store_scoring
from modelyard.sources.tables import read_table
from modelyard.stores.registry import ModelRegistry
from tests.comparing import assert_same_rows
from tests.measures import rmse
from tests.tables import frame


def test_release_resumes_at_failed_step_and_registers_once(
    spark, medium_dir, output, monkeypatch
):
    settings = release.ReleaseSettings(num_round=5, max_rmse=2.0)
    original_register = release.register

    def register_then_fail(*args):
        original_register(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "register", register_then_fail)
        release.train_gate_register(spark, medium_dir, output, settings=settings)
    for completed_step in ("preprocess", "train", "evaluate"):
        monkeypatch.delattr(release, completed_step)
    blocks_pdf = release.train_gate_register(
        spark, medium_dir, output, settings=settings
    ).toPandas()

    test_pdf = blocks_pdf[blocks_pdf.split == "test"]
    assert blocks_pdf.registered.all() and blocks_pdf.test_rmse[0] == pytest.approx(
        rmse(test_pdf.actual, test_pdf.predicted)
    )
    assert blocks_pdf.test_rmse[0] < 0.7 * rmse(
        test_pdf.actual, blocks_pdf[blocks_pdf.split == "train"].actual.mean()
    )
    versions_df = (
        ModelRegistry(spark, f"{output}/registry")
        .current()
        .select("model_version", "approval_status")
    )
    assert_same_rows(versions_df, [(1, "Approved")])

    history_pdf = frame(medium_dir, "housing_blocks").dropna(
        subset=["block_id", "event_time"]
    )
    latest_pdf = history_pdf.sort_values(["event_time", "write_id"]).drop_duplicates(
        "block_id", keep="last"
    )
    merged_pdf = latest_pdf.dropna(subset="median_house_value").merge(
        blocks_pdf, "outer", "block_id"
    )
    assert (merged_pdf.actual == merged_pdf.median_house_value / 100_000).all()
    for _, stratum_pdf in merged_pdf.groupby("ocean_proximity", dropna=False):
        assert (stratum_pdf.split == "train").sum() == pytest.approx(
            0.7 * len(stratum_pdf), abs=1
        )
    with pytest.raises(ValueError, match="other settings"):
        release.train_gate_register(spark, medium_dir, output)


def test_model_above_max_rmse_is_not_registered(spark, small_dir, output):
    strict_settings = release.ReleaseSettings(num_round=1, max_rmse=0.01)
    assert (
        not release.train_gate_register(
            spark, small_dir, output, settings=strict_settings
        )
        .first()
        .registered
    )
    assert ModelRegistry(spark, f"{output}/registry").versions().isEmpty()


def make_nonlinear_dataset(spark, count):
    """Build high-cardinality, low-cardinality, sparse and constant features, and a label no single feature explains."""
    feature_exprs = [
        "double(id) as many",
        "double(id % 7) as few",
        "double(id % 200 = 7) as rare",
        "1D as one",
    ]
    label_expr = f"100 * sin(6 * many / {count}) * few + 1000 * rare + pmod(hash(id), 10007) / 100 as y"
    return spark.range(count).selectExpr(*feature_exprs, label_expr), [
        "many",
        "few",
        "rare",
        "one",
    ]


def test_task_count_scales_with_rows_and_duplicates_do_not_skew_partitions(spark):
    assert get_training_task_count(10**10) == 1_000 * get_training_task_count(10**7)
    repartitioned_df = repartition_deterministically(
        spark.range(90_001).selectExpr("if(id % 3 = 0, id, -1) as x"), 4
    )
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 90_001 and max(partition_sizes) < 35_000


def test_training_uses_all_locations_and_ignores_validation_labels(
    spark, deliver, tmp_path
):
    locations = [location for location in range(7) for _ in range(40 - 4 * location)]
    block_defaults = {"event_time": datetime(2023, 5, 1), "households": 1}
    blocks = [
        {
            "write_id": n,
            "block_id": n,
            "ocean_proximity": f"p{location}",
            "median_house_value": 1e5 * location,
            **block_defaults,
        }
        for n, location in enumerate(locations)
    ]
    blocks_df = read_table(spark, deliver(housing_blocks=blocks), "housing_blocks")
    settings = release.ReleaseSettings(3)

    def train_and_predict(df, run_name):
        df.write.parquet(str(tmp_path / run_name / "housing_blocks.parquet"))
        return release.train_gate_register(
            spark, str(tmp_path / run_name), settings=settings
        )

    baseline_df = train_and_predict(blocks_df, "first")
    assert baseline_df.where("abs(predicted - actual) > 0.01").isEmpty()
    is_validation = F.col("block_id").isin(
        [row.block_id for row in baseline_df.where("split = 'validation'").collect()]
    )
    perturbed_df = blocks_df.withColumn(
        "median_house_value",
        F.when(is_validation, 9e9).otherwise(F.col("median_house_value")),
    )
    assert_same_rows(
        *[
            df.select("block_id", "predicted")
            for df in (baseline_df, train_and_predict(perturbed_df, "second"))
        ]
    )
