"""Tests for the factorization machine's accuracy on held-out texts. All insults and group names are made-up words."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import toxicity
from modelyard.llm.toxicity import (
    FactorizationMachine,
    ToxicitySettings,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def remarks(spark, documents):
    """Return documents and labels where toxicity depends on the (insult, group) pair, so no single word is predictive."""
    rng = random.Random(4)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2_400)]
    texts = [
        f"{generate_text(rng, 10)} {['zob', 'qix'][a]} {generate_text(rng, 10)} {['fyb', 'jex'][b]}"
        for a, b in pairs
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(a == b)) for doc_id, (a, b) in enumerate(pairs)], LABELS_SCHEMA
    )
    return documents(texts), labels_df


def test_learns_pairwise_interactions_that_linear_model_misses(remarks):
    docs_df, labels_df = remarks

    def evaluate_accuracy(settings):
        model = train_toxicity(docs_df, labels_df.filter("doc_id >= 400"), settings)
        scored_df = score_toxicity(docs_df, model).join(
            labels_df.filter("doc_id < 400"), "doc_id"
        )
        return scored_df.agg(F.expr("avg(int(round(score) = toxic))")).first()[0]

    assert (
        evaluate_accuracy(ToxicitySettings()) > 0.97
        and evaluate_accuracy(ToxicitySettings(factors=0)) < 0.65
    )


def test_score_is_sigmoid_of_linear_and_interaction_terms():
    rng = np.random.default_rng(0)
    terms = np.unique(toxicity._hash_terms([b"a b c d"])[1])
    model = FactorizationMachine(
        terms, -1.0, rng.normal(size=4), rng.normal(size=(4, 3))
    )
    interaction_sum = sum(
        left @ right for left, right in combinations(model.vectors, 2)
    )
    expected = 1 / (1 + np.exp([1 - model.weights.sum() - interaction_sum, 1]))
    assert model.score([b"D, c; b a a other", b""])["score"] == pytest.approx(expected)


def test_detects_single_insult_at_end_of_long_text(documents, table, odd, chance):
    texts = [
        generate_text(chance, 30) + " Wüxbag" * (doc_id % 10 == 0)
        for doc_id in range(1_500)
    ]
    labels_df = table(
        LABELS_SCHEMA, *[(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1_500)]
    )
    capped_settings = ToxicitySettings(max_rows_per_class=400)
    model, repartitioned_model = (
        train_toxicity(documents(texts).repartition(n), labels_df, capped_settings)
        for n in (2, 5)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    scores = dict(
        score_toxicity(documents([*odd, f"{odd[-1]} WÜXBAGS"]), model)
        .select("doc_id", "score")
        .collect()
    )
    assert (
        scores.pop(len(odd)) > 0.5
        and 0 < min(scores.values()) <= max(scores.values()) < 0.1
    )


def test_handles_empty_input_duplicates_and_column_collisions(documents, table):
    assert (
        score_toxicity(
            documents([]), train_toxicity(documents([]), table(LABELS_SCHEMA))
        ).count()
        == 0
    )
    docs_df = documents([None, None, "", "a"], ids=[1, 1, 2, None]).withColumns(
        {"label": F.lit(1), "score": F.lit("x")}
    )
    single_class_df = table(LABELS_SCHEMA, (1, 0), (1, 0), (2, None), (None, 1), (9, 1))
    assert_same_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, single_class_df)).select(
            "score"
        ),
        [[1 / 3]] * 4,
    )
    model = train_toxicity(
        docs_df,
        table(LABELS_SCHEMA, (1, 0), (2, 0), (2, 1)),
        replace(ToxicitySettings(), steps=300),
    )
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.5, abs=0.1)
