"""Tests for preprocessing, splitting and sampling. Randomised outputs are checked against their expected properties."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from modelyard.operators.encoding import FEATURE_ORDER
from modelyard.plans.features.preparation import (
    churn_preparation,
    churn_preparation_apply,
    prepare_new_churn_files,
)
from modelyard.plans.features.sampling import (
    class_rebalancing,
    class_weights,
    stratified_kfold,
)
from modelyard.plans.monitoring.baselines import capture_sampling
from modelyard.plans.operations.dashboards import approx_latency_profile
from modelyard.plans.operations.rollout import variant_assignment
from modelyard.plans.quality.repairs import missing_value_injection
from modelyard.session import ROWS_PER_TASK_KEY
from tests.comparing import assert_same_rows
from tests.tables import (
    load_json,
    frame,
    read_output_lines,
    parse_plain_decimals,
    records,
)


def prepare_with_pandas(subscribers: pd.DataFrame) -> pd.DataFrame:
    pdf = (
        subscribers[subscribers.churn.isin(["Yes", "No"])]
        .drop(columns="extract_date")
        .set_index("row_id")
    )
    pdf["total_charges"] = parse_plain_decimals(pdf.total_charges)
    for name in pdf.columns.drop("customer_id"):
        pdf[name] = pdf[name].fillna(
            pdf[name].mode()[0] if pdf[name].dtype == object else pdf[name].mean()
        )
    pdf = pdf.sort_index().drop_duplicates().drop(columns=["customer_id", "churn"])
    groups = ["0-12m", "13-24m", "25-48m", "49-72m", "72m+"]
    pdf["tenure_group"] = pd.cut(
        pdf.tenure, [0, 12, 24, 48, 72, np.inf], labels=groups
    ).astype(object)
    pdf["charges_ratio"] = (pdf.monthly_charges / pdf.total_charges).where(
        pdf.total_charges != 0, 0
    )
    pdf["log_total_charges"] = np.log1p(pdf.total_charges.clip(lower=0))
    pdf["is_new_customer"] = pdf.tenure <= 6
    for name in pdf.select_dtypes(object):
        if pdf[name].isin(["Yes", "No"]).all():
            pdf[name] = pdf[name] == "Yes"
    encoded = pd.get_dummies(pdf, drop_first=True).astype(float)
    return (encoded - encoded.mean()) / encoded.std(ddof=0).replace(0, 1)


def test_preparation_matches_pandas_and_stratifies_splits_by_label(
    spark, medium_dir, output
):
    result = churn_preparation(spark, medium_dir, output).toPandas()
    expected = prepare_with_pandas(frame(medium_dir, "subscribers"))

    wide = result.pivot(index="row_id", columns="feature", values="scaled_value")
    pd.testing.assert_frame_equal(
        wide, expected, check_like=True, check_names=False, atol=1e-9
    )
    rows = result[["row_id", "label", "split"]].drop_duplicates()
    assert rows.row_id.is_unique
    for _, stratum in rows.groupby("label"):
        expected_sizes = {
            "train": 0.7 * len(stratum),
            "validation": 0.15 * len(stratum),
            "test": 0.15 * len(stratum),
        }
        assert stratum.split.value_counts().to_dict() == pytest.approx(
            expected_sizes, abs=1
        )

    report = load_json(f"{output}/report.json")
    test_rows = rows[rows.split == "test"]
    channel = np.array(
        [line.split(",") for line in read_output_lines(f"{output}/channels/test")],
        dtype=float,
    )
    features = pd.read_parquet(f"{output}/preparation/features").sort_values(
        list(FEATURE_ORDER)
    )
    test_features = wide.loc[test_rows.row_id, features.feature]
    assert np.allclose(
        channel.sum(axis=0), [test_rows.label.sum(), *test_features.sum()]
    )
    assert report["repeats_removed"] > 0 and not any(report["nulls_after"].values())
    expected_scaling = {
        "features": len(features),
        "mean_error": 0,
        "deviation_error": 0,
    }
    assert report["scaling"] == pytest.approx(expected_scaling, abs=1e-9)

    rerun = prepare_new_churn_files(
        spark,
        f"{output}/preparation",
        f"{output}/raw",
        f"{output}/again",
        multiline=True,
    )
    rerun = rerun.toPandas().pivot(
        index="row_id", columns="feature", values="scaled_value"
    )
    pd.testing.assert_frame_equal(rerun.loc[wide.index], wide)


def test_fitted_encoding_applies_to_new_rows_with_high_cardinality(
    spark, deliver, output
):
    defaults = {
        "extract_date": date(2023, 1, 1),
        "churn": "No",
        "partner": "No",
        "tenure": 5,
    }
    subscribers = [
        {"row_id": n, "contract": f"c{n:04d}", "age": 20 + n % 2 * 20, **defaults}
        for n in range(6_000)
    ]
    new_rows = [
        {"row_id": -1, "contract": "c5999", "age": 60},
        {"row_id": -2, "contract": "other", "partner": "Yes"},
    ]
    subscribers += [{**row, "extract_date": date(2024, 1, 1)} for row in new_rows]
    encoded = churn_preparation_apply(
        spark, deliver(subscribers=subscribers), output
    ).toPandas()
    known, unknown = (
        encoded[encoded.row_id == row_id].set_index("feature") for row_id in (-1, -2)
    )

    above_average = known.scaled_value[known.scaled_value > 0]
    assert above_average.to_dict() == pytest.approx(
        {"age": 3, "contract_c5999": 5999**0.5}
    )
    assert (
        not known.unseen.any()
        and unknown.unseen.sum() == 6_000
        and unknown.scaled_value.max() == 0
    )
    assert [
        line.count(",") + 1 for line in read_output_lines(f"{output}/new_rows")
    ] == [len(known)] * 2


def test_preparation_returns_no_rows_without_labelled_training_data(spark, deliver):
    subscribers = [
        {"row_id": year, "extract_date": date(year, 1, 1), "age": 30}
        for year in (2023, 2024)
    ]
    assert churn_preparation_apply(spark, deliver(subscribers=subscribers)).isEmpty()


def test_folds_are_balanced_and_depend_only_on_seed(spark, medium_dir, deliver):
    folds = (
        stratified_kfold(spark, medium_dir).toPandas().set_index("row_id").sort_index()
    )
    sizes = folds.value_counts().unstack()
    assert (
        list(sizes.columns) == [0, 1, 2, 3, 4]
        and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    )

    reseeded_folds = (
        stratified_kfold(spark, medium_dir, seed=7)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert (reseeded_folds.fold == folds.fold).mean() == pytest.approx(0.2, abs=0.05)
    small_task_session = spark.newSession()
    small_task_session.conf.set(ROWS_PER_TASK_KEY, "50")
    reversed_dir = deliver(subscribers=records(medium_dir, "subscribers")[::-1])
    assert_same_rows(
        stratified_kfold(small_task_session, reversed_dir), folds.itertuples(name=None)
    )


@pytest.mark.parametrize(("positives", "negatives"), [(3, 20), (20, 7), (4, 4), (0, 5)])
def test_rebalancing_produces_equal_class_sizes(
    spark, deliver, output, positives, negatives
):
    labels = ["Yes"] * positives + ["No"] * negatives + ["yes", None]
    data_dir = deliver(
        subscribers=[
            {"row_id": row_id, "churn": churn} for row_id, churn in enumerate(labels)
        ]
    )
    copy_counts = class_rebalancing(spark, data_dir, output).toPandas()
    sizes = [size for size in (positives, negatives) if size]

    assert copy_counts.over_copies.min() == 1 and copy_counts.under_copies.max() == 1
    for name, column, target_fn in [
        ("oversampled", "over_copies", max),
        ("undersampled", "under_copies", min),
    ]:
        assert copy_counts.groupby("label")[column].sum().tolist() == [
            target_fn(sizes)
        ] * len(sizes)
        written = pd.read_parquet(f"{output}/{name}")
        assert sorted(written.row_id) == sorted(
            copy_counts.row_id.repeat(copy_counts[column])
        )


def test_class_weight_is_one_for_single_class(spark, deliver):
    data_dir = deliver(
        subscribers=[{"row_id": 1, "churn": "No"}, {"row_id": 2, "churn": "No"}]
    )
    assert_same_rows(
        class_weights(spark, data_dir), [(1, 0, 1.0, None), (2, 0, 1.0, None)]
    )


def test_missing_value_injection_matches_rates_and_preserves_other_values(
    spark, medium_dir
):
    original = frame(medium_dir, "subscribers").set_index("row_id")
    result = (
        missing_value_injection(spark, medium_dir)
        .toPandas()
        .set_index("row_id")
        .loc[original.index]
    )
    for name, rate in {"monthly_charges": 0.06, "tenure": 0.04}.items():
        assert (result.blanked == name).mean() == pytest.approx(
            rate, abs=len(result) ** -0.5
        )
        pd.testing.assert_series_equal(
            result[name], original[name].where(result.blanked != name)
        )


def test_capture_samples_are_nested(spark, rough_dir):
    sampled = capture_sampling(spark, rough_dir, (10, 50, 100)).toPandas()
    assert sorted(sampled.request_id) == sorted(
        set(frame(rough_dir, "endpoint_requests").request_id)
    )
    assert (sampled.in_10_pct <= sampled.in_50_pct).all() and sampled.in_100_pct.all()
    for _, requests in sampled.groupby("endpoint_name"):
        sample_rates = [requests.in_10_pct.mean(), requests.in_50_pct.mean()]
        assert sample_rates == pytest.approx([0.1, 0.5], abs=3 * len(requests) ** -0.5)


def test_green_variant_assignment_is_sticky_during_ramp_up(spark, rough_dir):
    callers = variant_assignment(spark, rough_dir).toPandas().set_index("customer_id")
    expected = (
        frame(rough_dir, "endpoint_requests")
        .groupby("customer_id")
        .request_id.nunique()
    )
    assert callers.requests.to_dict() == expected.to_dict()
    canary = callers.canary_variant == "green"
    ramp = callers.ramp_variant == "green"
    assert (canary <= ramp).all()
    assert [canary.mean(), ramp.mean()] == pytest.approx(
        [0.1, 0.5], abs=2 * len(callers) ** -0.5
    )


def test_approximate_latency_profile_is_within_error_bounds(spark, rough_dir):
    requests = frame(rough_dir, "endpoint_requests").drop_duplicates("request_id")
    groups = {("all", "*"): requests} | {
        ("endpoint", name): rows for name, rows in requests.groupby("endpoint_name")
    }
    profile = approx_latency_profile(spark, rough_dir).collect()
    assert {row[:2] for row in profile} == set(groups)
    for row in profile:
        group = groups[row[:2]]
        latencies = group.latency_ms.dropna()
        assert (row.requests, row.measured) == (len(group), len(latencies))
        assert row.callers == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )
        for quantile, value in {
            0.5: row.latency_p50,
            0.9: row.latency_p90,
            0.99: row.latency_p99,
        }.items():
            assert value in latencies.values
            assert (
                (latencies < value).mean() - 0.002
                <= quantile
                <= (latencies <= value).mean() + 0.002
            )
