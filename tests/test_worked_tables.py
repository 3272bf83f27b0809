"""Tests for profiling, repair, feature, fairness, log and drift jobs using small synthetic inputs and hand-computed results."""

import json
from datetime import date, datetime, timedelta

from modelyard.plans.evaluation import fairness, metrics
from modelyard.plans.features import engineering, store
from modelyard.plans.monitoring import drift
from modelyard.plans.quality import profiles, repairs, validation
from modelyard.plans.registry import logs
from modelyard.streaming import metrics as live
from tests.comparing import assert_same_rows

MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
DECEMBER = date(2023, 12, 1)
NOON = datetime(2024, 3, 7, 12)


def rows(key: str, column_names: str, *values: tuple, **defaults) -> list[dict]:
    """Build records from space-separated column names and value tuples, numbering the ``key`` column from 1."""
    return [
        {key: row_number, **defaults, **dict(zip(column_names.split(), row))}
        for row_number, row in enumerate(values, 1)
    ]


def test_column_profile_reports_summary_statistics(spark, deliver):
    subscribers = rows(
        "row_id", "age gender", (20, "x"), (30, "X"), (40, ""), (None, None)
    )
    profile_df = profiles.churn_column_profile(spark, deliver(subscribers=subscribers))
    expected = [("age", 4, 1, 3, 25.0, 3, 30.0, 10.0, 20.0, 25.0, 30.0, 35.0, 40.0)]
    expected += [
        ("gender", 4, 1, 3, 25.0, 3, *[None] * 7),
        ("tenure", 4, 4, 0, 100.0, 0, *[None] * 7),
    ]
    assert_same_rows(
        profile_df.filter("column_name in ('age', 'gender', 'tenure')"), expected
    )


def test_tied_classes_are_ranked_lexicographically(spark, deliver):
    subscribers = rows(
        "row_id", "gender churn", ("f", "Yes"), ("f", "No"), (None, "Yes"), ("m", None)
    )
    expected = [
        ("all", "*", "Yes", 2, 2 / 3, 1, 0.5),
        ("all", "*", "No", 1, 1 / 3, 2, 0.5),
    ]
    expected += [
        ("gender", "f", "No", 1, 0.5, 1, 1.0),
        ("gender", "f", "Yes", 1, 0.5, 2, 1.0),
    ]
    assert_same_rows(
        profiles.label_distribution(spark, deliver(subscribers=subscribers)), expected
    )


def test_deduplication_keeps_latest_customer_record_intact(spark, deliver):
    values = [
        ("c", JUNE, None),
        ("c", JUNE, None),
        ("c", MAY, 3),
        ("C", MAY, 4),
        (None, MAY, 5),
    ]
    subscribers = rows("row_id", "customer_id extract_date tenure", *values)
    deduplicated_df = repairs.customer_deduplication(
        spark, deliver(subscribers=subscribers)
    ).drop("monthly_charges", "churn")
    assert_same_rows(
        deduplicated_df, [("c", 2, JUNE, None, 3, 2, 1), ("C", 4, MAY, 4, 1, 1, 0)]
    )


def test_column_with_exactly_twenty_percent_nulls_is_retained(spark, deliver):
    subscribers = rows(
        "row_id",
        "age tenure",
        (None, 1),
        (1, None),
        (1, None),
        (1, 1),
        (1, 1),
        extract_date=MAY,
    )
    cleaned_df = repairs.drop_sparse_data(spark, deliver(subscribers=subscribers))
    assert_same_rows(
        cleaned_df.select("row_id", "kept_columns"),
        [(row_id, 3) for row_id in (2, 3, 4, 5)],
    )


def test_extract_with_one_issue_is_still_rated_excellent(spark, deliver):
    valid_fields = {
        "gender": "Other",
        "churn": "No",
        "age": 18,
        "tenure": 120,
        "monthly_charges": 0.0,
        "total_charges": " 1 ",
    }
    values = [("a", MAY, "No"), ("a", MAY, "No"), ("a", MAY, "Yes"), ("b", JUNE, "no")]
    subscribers = rows(
        "row_id", "customer_id extract_date churn", *values, **valid_fields
    )
    report_df = validation.churn_quality_report(spark, deliver(subscribers=subscribers))
    expected = [
        ("duplicate", "*", 1.0, 100),
        ("duplicate", "customer_id", 2.0, 100),
        ("category", "churn", 1.0, 90),
    ]
    issues_df = report_df.filter("measure > 0 and tier = 'excellent'")
    assert_same_rows(
        issues_df.select("rule", "column_name", "measure", "score"), expected
    )


def test_violations_are_listed_with_counts(spark, deliver):
    values = [(17, "male", "-1"), (17, None, "n/a"), (100, "Male", "100000")]
    subscribers = rows("row_id", "age gender total_charges", *values)
    violations_df = validation.offending_values(
        spark, deliver(subscribers=subscribers)
    ).drop("customer_id", "rule")
    expected = [
        (1, "age", 17.0, None, 2),
        (2, "age", 17.0, None, 2),
        (1, "gender", None, "male", 1),
    ]
    assert_same_rows(violations_df, [*expected, (1, "total_charges", -1.0, None, 1)])


def test_schema_conformance(spark, deliver):
    sales = rows(
        "row_id", "bedrooms", (" 3",), ("3.0",), ("2147483648",), ("",), (None,)
    )
    conformance_df = validation.raw_schema_conformance(spark, deliver(home_sales=sales))
    expected = [
        ("bedrooms", "present", "integer", 4, 1, 0.25, 0, 10),
        ("floors", "missing", "integer", *[None] * 5),
    ]
    expected += [
        ("garage", "extra", *[None] * 6),
        ("price", "present", "decimal", 0, 0, None, None, None),
    ]
    assert_same_rows(
        conformance_df.filter(
            "column_name in ('bedrooms', 'floors', 'garage', 'price')"
        ),
        expected,
    )


def test_undefined_ratios_are_zero(spark, deliver):
    columns = "total_rooms total_bedrooms households population median_income housing_median_age"
    blocks = rows(
        "write_id", columns, (8, 2, 4, -4, 1.5, 10), (0, 3, 0, None, None, 10)
    )
    features_df = engineering.interaction_features(
        spark, deliver(housing_blocks=blocks * 2)
    )
    assert_same_rows(
        features_df, [(1, 2.0, 0.25, -1.0, 15.0, 0.0), (2, 0.0, 0.0, 0.0, None, 0.0)]
    )


def test_zip_codes_are_label_encoded_in_lexicographic_order(spark, deliver):
    sales = rows("row_id", "zipcode", ("9",), ("10",), ("",), ("9",), (None,))
    encoded_df = engineering.zip_label_encoding(spark, deliver(home_sales=sales)).drop(
        "zipcode"
    )
    assert_same_rows(
        encoded_df, [(1, 2, 3), (2, 1, 3), (3, 0, 3), (4, 2, 3), (5, None, 3)]
    )


def test_lookup_returns_same_rows_from_source_table_and_feature_store(
    spark, deliver, output
):
    records = [
        (7, NOON, 1),
        (7, NOON, None),
        (7, NOON - timedelta(1), 3),
        (8, None, 4),
        (9, NOON, 5),
    ]
    blocks = rows("write_id", "block_id event_time households", *records)
    data_dir = deliver(
        housing_blocks=blocks,
        home_sales=rows("row_id", "block_id", (7,), (7,), (8,), (None,)),
    )
    store.feature_store_ingest(spark, data_dir, output, deliveries=1)
    for feature_group_dir in (None, output):
        expected = [(7, True, 2, NOON, None, None, None), (8, False, *[None] * 5)]
        assert_same_rows(
            store.feature_lookup(spark, data_dir, feature_group_dir), expected
        )


def test_bias_gap_exactly_at_threshold_is_not_flagged(spark, deliver):
    values = [
        (MAY, "Male", "No"),
        (JUNE, "Male", "No"),
        (JUNE, "Female", "Yes"),
        *[(JUNE, "Female", "No")] * 9,
    ]
    values += [(DECEMBER, "Female", "No"), (DECEMBER, "Other", "Yes")]
    gaps_df = fairness.bias_drift(
        spark, deliver(subscribers=rows("row_id", "extract_date gender churn", *values))
    )
    expected = [(MAY, 0, 1, None, 0.1, None, None), (JUNE, 10, 1, 0.1, 0.1, 0.0, False)]
    assert_same_rows(gaps_df, [*expected, (DECEMBER, 1, 1, -1.0, 0.1, -1.1, True)])


def test_disparate_impact_and_threshold_sweep(spark, deliver):
    customers = [("a", JUNE, "Female"), ("a", MAY, "Male"), ("b", MAY, "Male")]
    values = [
        ("a", 1.0, 0.5),
        ("a", 0.0, 0.3),
        ("b", 1.0, 0.6),
        ("unknown", 1.0, 0.1),
        ("b", 0.0, 1.5),
    ]
    scores = rows(
        "row_id",
        "customer_id y_true y_pred",
        *values,
        model_name="m",
        task="classification"
    )
    data_dir = deliver(
        subscribers=rows("row_id", "customer_id extract_date gender", *customers),
        holdout_scores=scores,
    )
    assert_same_rows(
        fairness.disparate_impact(spark, data_dir), [("m", 2, 1, 0.5, 1.0, 2.0)]
    )
    expected = [
        (30, 2, 1, 1, 0, 2 / 3, 2 / 3, 2 / 3),
        (50, 2, 0, 1, 1, 1.0, 2 / 3, 0.8),
    ]
    expected += [(70, 0, 0, 3, 1, 0.0, 0.0, 0.0)]
    assert_same_rows(
        metrics.threshold_sweep(spark, data_dir).drop("model_name"), expected
    )


def test_final_error_is_last_logged_value_not_minimum(spark, deliver):
    log_lines = [
        (1, "[1] validation-rmse: 2"),
        (1, "[2] validation-rmse: 9"),
        (2, "validation-rmse: 5"),
    ]
    log_lines += [
        (2, "validation-rmse: 1.2.3"),
        (3, "Epoch  4/9 | Train Loss: 0.5 | Val Acc: nan"),
        (3, None),
    ]
    statuses = [("Completed",), ("Completed",), ("Failed",)]
    data_dir = deliver(
        training_logs=rows("log_id", "job_id message", *log_lines, ts=NOON) * 2,
        training_jobs=rows("job_id", "job_status", *statuses, tuning_id=6),
    )
    metrics_df = logs.training_log_metrics(spark, data_dir).select(
        "log_id", "step_no", "metric_value"
    )
    assert_same_rows(
        metrics_df, [(1, 1, 2.0), (2, 2, 9.0), (3, None, 5.0), (5, 4, 0.5)]
    )
    assert_same_rows(
        logs.best_tuning_trial(spark, data_dir), [(6, 3, 2, 2, 5.0, *[None] * 4)]
    )
    runs_df = logs.training_run_summary(spark, data_dir).select(
        "job_id", "final_error", "best_step", "overfitted"
    )
    assert_same_rows(
        runs_df, [(1, 9.0, 1, True), (2, 5.0, None, False), (3, None, None, None)]
    )


def test_detects_category_drift_and_constraint_violations(spark, deliver):
    values = [
        (MAY, "old", 20),
        (MAY, "", 30),
        (DECEMBER, "", 31),
        (DECEMBER, "new", 30),
        (DECEMBER, None, 20),
    ]
    data_dir = deliver(subscribers=rows("row_id", "extract_date contract age", *values))
    expected = [("old", 1, 0, "baseline_only", 0.5, 0.0), ("", 1, 1, "both", 0.5, 0.5)]
    expected += [("new", 0, 1, "current_only", 0.0, 0.5)]
    assert_same_rows(drift.category_diff(spark, data_dir).drop("feature"), expected)
    violations = [
        ("age", "out_of_range"),
        ("contract", "unseen_category"),
        ("contract", "missing"),
    ]
    assert_same_rows(
        drift.extract_constraint_violations(spark, data_dir),
        [(DECEMBER, *violation, 1, 3) for violation in violations],
    )


def test_detects_shifts_in_features_predictions_and_error_rates(spark, deliver):
    requests = [
        (NOON, 40, 0.2, 200),
        (NOON, 80, 0.6, 200),
        (NOON + timedelta(1), None, 0.5, 200),
        (NOON, "x", 1, 500),
    ]
    values = [
        (
            ts,
            json.dumps({"features": [age, 1, 1, 1, 1]}),
            json.dumps({"churn_probability": probability}),
            status,
        )
        for ts, age, probability, status in requests
    ]
    defaults = {"endpoint_name": "a", "content_type": "application/json"}
    data_dir = deliver(
        endpoint_requests=rows(
            "request_id",
            "ts request_body response_body status_code",
            *values,
            **defaults
        )
        * 2,
        request_outcomes=rows(
            "request_id", "churned", (1,), (-1,), (0,), reported_at=NOON
        ),
        subscribers=rows("row_id", "age", (20,), (40,)),
    )
    shifts_df = drift.feature_mean_shift(spark, data_dir).drop(
        "endpoint_name", "request_date"
    )
    assert_same_rows(
        shifts_df, [("age", 2, 60.0, 30.0, 30 / 500**0.5, 2.0, False, True)]
    )
    daily_drift_df = drift.prediction_drift(spark, data_dir).drop(
        "endpoint_name", "request_date"
    )
    assert_same_rows(
        daily_drift_df,
        [(2, 0.4, 0.7, 1, 1.0, 0.4, 0.7, 1.0), (1, 0.5, 0.5, 1, 0.0, 0.4, 0.7, 1.0)],
    )
    hourly_drift_df = (
        live.stream_drift_monitor(spark, data_dir)
        .filter("feature = 'age'")
        .select("n", "missing", "z", "drifted")
    )
    assert_same_rows(hourly_drift_df, [(2, 0, 3 * 2**0.5, True), (0, 1, None, True)])
    breaches_df = (
        live.stream_sliding_error_rate(spark, data_dir)
        .filter("breaching")
        .select("window_start", "error_rate")
    )
    assert_same_rows(breaches_df, [(NOON - timedelta(minutes=5), 1 / 3), (NOON, 1 / 3)])
