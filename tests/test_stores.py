"""Tests for the state that jobs persist between runs."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from modelyard.plans.features.store import feature_history_sql
from modelyard.plans.monitoring import hourly
from modelyard.plans.monitoring.baselines import monitoring_baseline
from modelyard.plans.quality.validation import churn_quality_report
from modelyard.sources import files
from modelyard.stores.baseline import Baseline
from modelyard.stores.feature_group import FeatureGroup, RecordKeys
from tests.comparing import assert_same_rows
from tests.tables import load_json, read_output_lines


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 3, 7, hour, minute)


def test_feature_group_ingestion_is_idempotent_across_failures_and_retries(
    spark, table, output, monkeypatch
):
    def make_batch(*rows):
        return table(
            "`Write ID` int, `Block.ID` int, At timestamp_ntz, Income double", *rows
        )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    keys = RecordKeys("block_id", "at", "write_id")
    first_batch = make_batch(
        (2, 1, at(5), None),
        (2, 1, at(5), None),
        (3, None, at(5), 1.0),
        (4, 2, None, 1.0),
    )
    second_batch = make_batch(
        (1, 1, at(5), 7.0), (9, 1, at(1), 8.0), (2, 1, at(5), None)
    )
    group = FeatureGroup.create(output, first_batch, keys)
    assert group.ingest(first_batch, "first") == {
        "received": 3,
        "rejected": 2,
        "added": 1,
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_report", raise_interrupted)
        group.ingest(second_batch, "second")

    group = FeatureGroup.create(output, second_batch, keys)
    assert group.ingest(second_batch, "second")["added"] == 2
    assert group.ingest(second_batch, "second, sent again")["added"] == 0
    assert_same_rows(group.online(), [(2, 1, at(5), None)])
    assert_same_rows(group.rejected().select("write_id"), [[3], [4]])
    history_df = feature_history_sql(
        spark, "unused", "select write_id from housing_history", feature_group=output
    )
    assert_same_rows(history_df, [[1], [2], [9]])
    feature_types = {
        "write_id": "integral",
        "block_id": "integral",
        "at": "string",
        "income": "fractional",
    }
    assert load_json(f"{output}/definition.json")["features"] == feature_types
    with pytest.raises(ValueError, match="another definition"):
        FeatureGroup.create(output, first_batch.drop("Income"), keys)


def test_rerunning_an_hour_overwrites_its_results(spark, deliver, tmp_path, output):
    def make_request(request_id, ts, age):
        body = json.dumps({"features": [age, 1, 1, 1, 1]})
        metadata = {"request_id": request_id, "ts": ts, "endpoint_name": "a"}
        return {**metadata, "content_type": "application/json", "request_body": body}

    def read_violations():
        return hourly.stored_violations(spark, output).select("hour_start", "violation")

    training = [
        {"row_id": age, "age": age, "gender": gender}
        for age, gender in [(20, "b"), (60, "")]
    ]
    data_dir = deliver(
        subscribers=training,
        endpoint_requests=[make_request(0, at(1), None), make_request(1, at(2), 61)],
    )
    baseline_dir = str(tmp_path / "baseline")
    domains = dict(
        monitoring_baseline(spark, data_dir, baseline_dir)
        .select("feature", "domain")
        .collect()
    )
    assert (domains["gender"], domains["contract"], domains["age"]) == (
        ["", "b"],
        [],
        None,
    )
    histogram = (
        Baseline(spark, baseline_dir)
        .statistics()
        .filter("feature = 'age'")
        .first()
        .histogram
    )
    assert [bucket.n for bucket in histogram] == [1, *[0] * 8, 1]

    deliver(subscribers=[{"row_id": 0, "age": 99}])
    hourly.hourly_constraint_monitor(spark, data_dir, output, baseline_dir)
    assert_same_rows(read_violations(), [(at(1), "missing"), (at(2), "out_of_range")])

    deliver(
        endpoint_requests=[
            make_request(10 + minute, at(1, minute), 30) for minute in range(19)
        ]
    )
    assert hourly.hourly_constraint_monitor(
        spark, data_dir, output, baseline_dir, at(1, 30)
    ).isEmpty()
    assert_same_rows(read_violations(), [(at(2), "out_of_range")])
    runs_df = hourly.newest_monitor_runs(spark, output).select(
        "recency", "requests", "status"
    )
    assert_same_rows(runs_df, [(1, 1, "CompletedWithViolations"), (2, 20, "Completed")])

    def drop_age_violations(violations_df):
        return violations_df.filter("feature != 'age'")

    hourly.hourly_constraint_monitor(
        spark, data_dir, output, baseline_dir, post_process=drop_age_violations
    )
    assert read_violations().isEmpty()


def test_quality_report_lists_issues_per_extract(spark, deliver, output):
    valid_fields = {
        "gender": "Male",
        "churn": "No",
        "tenure": 1,
        "monthly_charges": 1.0,
        "total_charges": "1",
    }
    rows = [
        {"row_id": age, "customer_id": str(age), "age": age, **valid_fields}
        for age in (30, 31, 32, 33, 150)
    ]
    data_dir = deliver(
        subscribers=[{**row, "extract_date": date(2024, 1, 1)} for row in rows]
    )
    churn_quality_report(spark, data_dir, output)

    [report] = map(
        json.loads, read_output_lines(Path(output, "extracts/extract_date=2024-01-01"))
    )
    assert (report["score"], report["tier"], report["shape"]) == (
        80,
        "acceptable",
        {"rows": 5, "columns": 21},
    )
    assert report["to_fix"] == ["outlier: age", "range: age"]
    [finding] = [
        entry
        for entry in report["findings"]
        if (entry["rule"], entry["column_name"]) == ("outlier", "age")
    ]
    assert (
        finding["q1"],
        finding["q3"],
        finding["upper_bound"],
        finding["outlier_pct"],
    ) == (31, 33, 36, 20)


def test_ingestion_prunes_history_partitions_to_batch_months(
    table, output, capsys, monkeypatch
):
    def make_batch(*months):
        return table(
            "write int, id int, at timestamp_ntz",
            *[(month, 1, datetime(2024, month, 1)) for month in months],
        )

    def history_spy(self, months):
        original_history(self, months).explain()
        return original_history(self, months)

    group = FeatureGroup.create(output, make_batch(), RecordKeys("id", "at", "write"))
    original_history = FeatureGroup.history
    group.ingest(make_batch(1, 2, 3), "first")
    monkeypatch.setattr(FeatureGroup, "history", history_spy)
    assert group.ingest(make_batch(1, 4), "second")["added"] == 1
    assert re.search(
        r"PartitionFilters: \[event_month#\d+ IN \(2024-0[14],2024-0[14]\)",
        capsys.readouterr().out,
    )


def test_failed_monitor_run_is_listed_until_its_hour_succeeds(spark, deliver, output):
    def raise_interrupted(violations_df):
        raise InterruptedError

    data_dir = deliver(subscribers=[{"row_id": 1, "age": 30}], endpoint_requests=[])
    with pytest.raises(InterruptedError):
        hourly.hourly_constraint_monitor(
            spark, data_dir, output, hour=at(3, 30), post_process=raise_interrupted
        )
    assert_same_rows(
        hourly.newest_monitor_runs(spark, output).select("hour_start", "status"),
        [(at(3), "Failed")],
    )
    assert hourly.monitor_run_history(spark, data_dir, output).isEmpty()
