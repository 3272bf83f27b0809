"""Model registry tests across multiple jobs and runs: imports, quality gates, reviews, rollbacks and model cards."""

import json
from datetime import datetime

from modelyard.plans.registry.reviews import (
    REVIEWS_SCHEMA,
    apply_reviews,
    review_version,
    stored_versions,
)
from modelyard.plans.registry.serving import (
    model_cards,
    model_rollback,
    stored_model_cards,
)
from modelyard.plans.training.release import ReleaseSettings, train_gate_register
from modelyard.sources.tables import SCHEMAS
from modelyard.stores.deployments import DeploymentLog, get_latest_deployments
from modelyard.stores.registry import APPROVED, PENDING, REJECTED, ModelRegistry
from tests.comparing import assert_same_rows
from tests.tables import records

PASSING_METRICS = {
    "metrics": {"validation": {"rmse": 0.0, "f1": 0.9}},
    "dpl": 0,
    "top5_share": 0.7,
    "p99_ms": 99,
}


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_package(package_id: int, *statuses: str, group: str = "g") -> dict:
    status_changes = [
        {"changed_at": day(index), "approval_status": status}
        for index, status in enumerate(statuses, 1)
    ]
    base_fields = {
        "package_id": package_id,
        "model_group": group,
        "job_id": package_id,
        "created_at": day(package_id),
    }
    return {
        **base_fields,
        "metrics_json": json.dumps(PASSING_METRICS),
        "status_changes": status_changes,
    }


def make_deployment(
    deployment_id: int, endpoint: str, version: int | None, on: int = 1
) -> dict:
    base_fields = {
        "endpoint_name": endpoint,
        "variant_name": "blue",
        "deployed_at": day(on),
    }
    return {
        "deployment_id": deployment_id,
        **base_fields,
        "model_group": "g",
        "model_version": version,
    }


def test_model_cards_count_requests_per_deployment_period_and_are_overwritten_on_rerun(
    spark, deliver, output
):
    def make_request_row(request_id: int, on: int) -> dict:
        response_fields = {
            "status_code": 200,
            "response_body": '{"churn_probability": 0.5}',
            "latency_ms": 1.0 * on,
        }
        return {
            "request_id": request_id,
            "ts": day(on),
            "endpoint_name": "a",
            "variant_name": "blue",
            **response_fields,
        }

    data_dir = deliver(
        model_packages=[make_package(1, APPROVED), make_package(2)],
        training_jobs=[{"job_id": 1, "params": {"max_depth": 4}}],
        endpoint_deployments=[
            make_deployment(1, "a", 1, on=2),
            make_deployment(2, "a", 2, on=5),
        ],
        endpoint_requests=[
            make_request_row(1, 1),
            make_request_row(2, 2),
            make_request_row(2, 2),
            make_request_row(3, 4),
        ],
        request_outcomes=[{"request_id": 2, "reported_at": day(9), "churned": 0}],
    )
    metrics_df = model_cards(spark, data_dir, output).select(
        "package_id", "requests", "served_p99_ms", "served_accuracy"
    )
    assert_same_rows(metrics_df, [(1, 2, 3.98, 1.0), (2, 0, None, None)])
    model_cards(spark, deliver(endpoint_requests=[make_request_row(4, 5)]), output)
    first_card, second_card = (
        json.loads(row.card)
        for row in sorted(stored_model_cards(spark, output).collect())
    )
    assert (
        first_card["hyperparameters"],
        first_card["approval_status"],
        first_card["reported"],
    ) == ({"max_depth": 4}, APPROVED, PASSING_METRICS)
    assert second_card["requests"] == 1


def test_model_cards_handle_null_and_duplicate_ids_invalid_responses_and_no_traffic(
    spark, deliver
):
    def make_request_row(
        request_id: int | None, probability: object, **overrides
    ) -> dict:
        base_fields = {
            "request_id": request_id,
            "ts": day(2),
            "endpoint_name": "a",
            "variant_name": "blue",
        }
        return {
            **base_fields,
            "status_code": 200,
            "response_body": json.dumps({"churn_probability": probability}),
            **overrides,
        }

    def compute_card_metrics(**tables: list[dict]):
        cards_df = model_cards(spark, deliver(**tables))
        return cards_df.select(
            "package_id", "requests", "endpoints", "labelled", "served_accuracy"
        )

    deployments = [
        make_deployment(1, "a", 1),
        make_deployment(2, "b", 2),
        make_deployment(3, None, 1),
        make_deployment(4, "c", None),
    ]
    deliver(
        model_packages=[make_package(1), make_package(2)],
        training_jobs=[],
        endpoint_deployments=deployments,
    )
    assert_same_rows(
        compute_card_metrics(endpoint_requests=[], request_outcomes=[]),
        [(1, 0, 0, 0, None), (2, 0, 0, 0, None)],
    )

    labelled = [make_request_row(1, p) for p in (0.9, 0.9, 0.8, 0.1)] + [
        make_request_row(2, 1, endpoint_name=None)
    ]
    unlabelled = [
        make_request_row(None, 0.9),
        make_request_row(3, 1.5),
        make_request_row(4, "0.9"),
        make_request_row(5, 0.9, status_code=500),
    ]
    unlabelled += [
        make_request_row(6, 0.9, response_body=None),
        make_request_row(99, 0.9, endpoint_name="b"),
    ]
    unmatched = [
        make_request_row(7, 0.9, ts=None),
        make_request_row(8, 0.9, endpoint_name="c"),
    ]
    outcomes = [
        {"request_id": request_id, "reported_at": day(3), "churned": 1}
        for request_id in [None, *range(9)]
    ]
    actual_df = compute_card_metrics(
        endpoint_requests=labelled + unlabelled + unmatched, request_outcomes=outcomes
    )
    assert_same_rows(actual_df, [(1, 9, 1, 4, 0.75), (2, 1, 1, 0, None)])
