"""Tests for churn classifier training, request scoring, custom scorers and bias mitigation."""

import json
import logging
import os
import random
import re
import uuid

import numpy as np
import pytest
from modelyard.models.scorer import Scorer, run_scorer
from modelyard.models.validation import out_of_fold_probability
from modelyard.plans.training.churn import (
    churn_cross_validation,
    churn_network_training,
)
from modelyard.plans.training.mitigation import bias_mitigation_training
from modelyard.plans.training.scoring import churn_request_scoring
from tests.measures import auc, log_loss
from tests.tables import load_json, frame


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("churn")
    return (
        output_dir / "model",
        churn_network_training(spark, medium_dir, str(output_dir)).toPandas(),
    )


def test_network_outperforms_base_rate_on_validation_split(trained, medium_dir):
    model_dir, result = trained
    train = result[result.split == "train"]
    validation = result[result.split == "validation"]
    assert (
        len(train) == len(result) * 4 // 5
        and train.row_id.max() < validation.row_id.min()
    )
    assert ((result.churn_probability > 0.5) == (result.predicted_churn == "Yes")).all()

    loss = log_loss(validation.label, validation.churn_probability)
    assert loss < log_loss(validation.label, train.label.mean())
    assert auc(validation.label, validation.churn_probability) >= 0.7
    assert load_json(model_dir / "metadata.json")["final"]["val_loss"] == pytest.approx(
        loss
    )
    ages = frame(medium_dir, "subscribers").set_index("row_id").age[train.row_id]
    assert load_json(model_dir / "scaler.json")["age"]["mean"] == pytest.approx(
        ages.mean()
    )


def test_scores_valid_requests_and_reports_errors_for_invalid_ones(
    spark, trained, deliver
):
    # The requests are synthetic.
    valid = [
        '{"features": [40, 2, 95, 190, 3]}',
        '{"x":1,"features":[40.0,2,95,1.9e2,3]}',
    ]
    valid += [
        '{"features": [40, 65, 25, 1600, 3]}',
        '{"features": [1e308, -1e308, 0, 0, 0]}',
    ]
    invalid = [
        '{"features": [40, null, 95, 190, 3]}',
        '{"features": [40, 2, 95, 190]}',
        '{"features": [40, 2',
        "",
        None,
    ]
    requests = [("application/json", body) for body in valid + invalid] + [
        (None, valid[0]),
        ("text/csv", "1,2"),
    ]
    rows = [
        {"request_id": i, "content_type": content_type, "request_body": body}
        for i, (content_type, body) in enumerate(requests)
    ]
    results = sorted(
        churn_request_scoring(
            spark, deliver(endpoint_requests=rows * 2), str(trained[0])
        ).collect()
    )

    assert [row.problem for row in results] == [None] * 4 + ["bad_body"] * 5 + [
        "unsupported_type"
    ] * 2
    assert all(row[2:] == (None, None, None) for row in results[4:])
    assert (
        results[0].churn_probability
        == results[1].churn_probability
        > 0.5
        > results[2].churn_probability
    )
    for _, _, probability, predicted, response in results[:4]:
        assert json.loads(response) == {
            "churn_probability": probability,
            "predicted_churn": predicted,
        }


def test_cross_validation_reports_auc_per_fold(spark, medium_dir):
    result = churn_cross_validation(spark, medium_dir).toPandas()
    assert auc(result.label, result.churn_probability) >= 0.74
    assert result.groupby("label").churn_probability.mean().mean() == pytest.approx(
        0.5, abs=0.01
    )
    for _, fold in result.groupby("fold"):
        assert np.allclose(fold.fold_auc, auc(fold.label, fold.churn_probability))


def test_out_of_fold_predictions_use_only_other_folds(table):
    df = table(
        "fold int, x double, y int",
        *[(fold, x, int(x == fold)) for fold in (0, 1) for x in (0, 1)] * 5,
    )
    scored = df.select("y", out_of_fold_probability(df, "y", ["x"], 2)).collect()
    assert all(round(probability) == 1 - label for label, probability in scored)


def test_scorer_loads_once_per_worker_and_isolates_record_errors(table):
    def predict(model, batch):
        return [(1 / value, len(batch), os.getpid(), model) for value in batch]

    scorer = Scorer(lambda: uuid.uuid4().hex, int, predict, json.dumps)
    payloads_df = table(
        "payload string", *[[f"{value:03d}"] for value in range(600)], ["x"], [None]
    ).repartition(40)
    rows = run_scorer(payloads_df, "payload", scorer, max_batch_bytes=12).collect()

    errors = {
        row.payload: row.error.partition("(")[0] for row in rows if row.response is None
    }
    assert errors == {"000": "ZeroDivisionError", "x": "ValueError", None: "TypeError"}
    responses = {
        int(row.payload): json.loads(row.response) for row in rows if row.response
    }
    assert {value: response[0] for value, response in responses.items()} == {
        n: 1 / n for n in range(1, 600)
    }
    _, batch_sizes, worker_pids, model_ids = map(set, zip(*responses.values()))
    assert max(batch_sizes) == 4 and len(model_ids) == len(worker_pids)


def test_reweighing_reduces_demographic_parity_gap(spark, medium_dir, output):
    result = bias_mitigation_training(spark, medium_dir, output).toPandas()
    train = result[result.split == "train"]
    validation = result[result.split == "validation"]
    assert len(train) == len(result) * 4 // 5 and validation.weight.isna().all()
    for _, group in train.groupby("is_female"):
        assert np.average(group.label, weights=group.weight) == pytest.approx(
            train.label.mean()
        )
        assert group.weight.mean() == pytest.approx(1)

    gaps = (
        train.groupby("is_female")[["label", "plain_probability", "fair_probability"]]
        .mean()
        .diff()
        .abs()
        .max()
    )
    assert gaps.label > 0.05 and gaps.fair_probability < 0.75 * gaps.plain_probability
    report = {
        (entry["model"], entry["split"]): entry
        for entry in load_json(f"{output}/report.json")["models"]
    }
    assert report["fair", "train"]["gap"] == pytest.approx(gaps.fair_probability)
    for model in ("plain", "fair"):
        validation_auc = auc(validation.label, validation[f"{model}_probability"])
        assert validation_auc >= 0.72 and report[model, "validation"][
            "auc"
        ] == pytest.approx(validation_auc)
