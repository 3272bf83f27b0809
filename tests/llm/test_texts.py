"""Tests for word tokenization, hashing and batched text annotation."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.texts import (
    ALPHANUMERIC,
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    Words,
    annotate,
)

TEXT_FRAGMENTS = [b"a", b"B", b"\x00", b"\xc3\xa4", b"abcdefgh", b" ", b"\n", b"."]
TEXTS_STRATEGY = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(b"".join))


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_tokenization_matches_regex_reference(texts):
    words = Words(texts, ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    expected = [re.findall(rb"[0-9A-Za-z\x80-\xff]+", text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert vocabulary.take(word_ids).to_pylist() == [
        word for tokens in expected for word in tokens
    ]


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_hashes_map_one_to_one_to_words(texts):
    tokens = [word for text in texts for word in text.split()]
    hashes = Words(texts).hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_filter_on_result_does_not_reevaluate_udf(documents, capsys):
    counts_df = annotate(
        documents(["a b", None]),
        "text",
        "n bigint",
        lambda texts: {"n": Words(texts).counts},
    )
    counts_df.filter("n > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(counts_df.select("doc_id", "n").collect()) == [(0, 2), (1, 0)]


def test_arrow_batches_use_default_size_limit_unless_session_overrides_it(spark):
    def get_max_batch_bytes(session):
        docs_df = session.range(150, numPartitions=1).selectExpr(
            "repeat('a', 100000) as text"
        )
        sizes_df = annotate(
            docs_df,
            "text",
            "size bigint",
            lambda texts: {"size": [len(texts) * 10**5] * len(texts)},
            2**30,
        )
        return sizes_df.selectExpr("max(size)").first()[0]

    custom_session = spark.newSession()
    custom_session.conf.set(BATCH_BYTES_SETTING, 3 * BATCH_BYTES)
    assert (
        get_max_batch_bytes(spark.newSession())
        <= BATCH_BYTES + 10**5
        < 3 * BATCH_BYTES
        <= get_max_batch_bytes(custom_session)
    )
