"""Tests for raking (iterative proportional fitting) to target marginals and sampling at the fitted rates."""

import logging

import pytest
from pyspark.sql import functions as F

from modelyard.llm.mixing import (
    MixSettings,
    add_token_counts_and_topics,
    mix_documents,
    rake,
    repeat_copies,
)
from modelyard.session import ROWS_PER_TASK_KEY
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_near_duplicate, generate_text

TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 1, "de": 1},
    "topic": None,
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed toward one source, with correlated dimensions."""
    return spark.range(30_000).selectExpr(
        "id as doc_id",
        "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' end as source",
        "if(pmod(hash(id), 10) < if(id % 10 < 7, 7, 4), 'en', 'de') as lang",
        "int(sqrt(pmod(hash(id, 1), 9))) as topic",
        "1 + pmod(hash(id, 2), 200) as n_tokens",
    )


def shares(df, dimension: str, weight_expr: str) -> dict:
    totals = dict(df.groupBy(dimension).agg(F.sum(F.expr(weight_expr))).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_rates_and_sample_match_all_target_marginals(corpus):
    mixed_df = mix_documents(corpus, TARGETS, MixSettings(token_share=0.48))
    topic_weights = {
        topic: share**0.5
        for topic, share in shares(corpus, "topic", "n_tokens").items()
    }
    for dimension, weights in {**TARGETS, "topic": topic_weights}.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert shares(mixed_df, dimension, "rate * n_tokens") == pytest.approx(
            expected, abs=1e-5
        )
        assert shares(mixed_df, dimension, "copies * n_tokens") == pytest.approx(
            expected, abs=0.015
        )
    assert tuple(mixed_df.agg(F.max("rate"), F.max("copies")).first()) == (1, 1)
    assert_same_rows(
        mix_documents(corpus.repartition(5), TARGETS, MixSettings(token_share=0.48)),
        mixed_df,
    )


def test_upsamples_rare_source_and_excludes_unlisted_source(corpus):
    mixed_df = mix_documents(
        corpus,
        {"source": {"web": 1, None: 1, "absent": 5}},
        MixSettings(token_share=1, max_rate=9),
    )
    assert shares(repeat_copies(mixed_df), "source", "n_tokens") == pytest.approx(
        {"web": 0.5, None: 0.5}, abs=0.01
    )


def test_distributed_raking_matches_in_memory_raking(spark, corpus):
    targets = {"source": None, "lang": TARGETS["lang"]}
    settings = MixSettings(max_sweeps=2)
    in_memory_rates = collect_rows(rake(corpus, targets, settings))
    small_task_session = spark.newSession()
    small_task_session.conf.set(ROWS_PER_TASK_KEY, "4")
    assert_same_rows(
        rake(small_task_session.createDataFrame(corpus.toArrow()), targets, settings),
        in_memory_rates,
    )


def test_infeasible_targets_are_approximated_with_warning(corpus, caplog):
    with caplog.at_level(logging.WARNING):
        rates_df = rake(corpus, {"source": {"web": 1, None: 1}}).select(
            F.col("cell")[0], F.round("rate", 1)
        )
    assert_same_rows(rates_df, [("web", 0.4), ("books", 0.0), (None, 1.0)])
    assert "cannot all be met" in caplog.text


def test_similar_vocabulary_maps_to_same_topic(documents, odd, chance):
    originals = [generate_text(chance, 400) for _ in range(40)]
    texts = [
        *originals,
        *[make_near_duplicate(chance, text, 1) for text in originals],
        *odd,
    ]
    rows = sorted(
        add_token_counts_and_topics(documents(texts))
        .select("doc_id", "topic", "n_tokens")
        .collect()
    )
    assert (
        sum(
            original.topic == duplicate.topic
            for original, duplicate in zip(rows[:40], rows[40:80])
        )
        >= 32
    )
    assert (
        len({row.topic for row in rows}) > 4
        and rows[80][1:] == (0, 0)
        and rows[-1].n_tokens == 330_000
    )


def test_handles_empty_input_duplicates_and_column_collisions(corpus, table):
    assert mix_documents(corpus.limit(0), TARGETS).count() == 0
    df = table(
        "doc_id bigint, source string, n_tokens int, rate string, cell int",
        *[(None, None, None, "x", 3)] * 2,
    )
    mixed_df = mix_documents(df, {"source": None})
    assert_same_rows(
        mixed_df.groupBy("rate", "cell", "copies").count().drop("copies"), [(0.5, 3, 2)]
    )
