"""Tests for the FM-index and overlap detection against brute-force reference implementations."""

import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm.decontamination import OverlapSettings, find_overlap, remove_spans
from modelyard.llm.fm_index import FmIndex, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    ngram_index = {}
    for item_id, item_text in items:
        tokens = reference_words(item_text)
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    tokens = reference_words(text)
    hits = set()
    item_ids = set()
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - width + 1):
            if (ngram := tuple(tokens[start : start + width])) in ngram_index:
                hits.update(range(start, start + width))
                item_ids.update(ngram_index[ngram])
    starts = sorted(hits - {pos + 1 for pos in hits})
    ends = sorted({pos + 1 for pos in hits} - hits)
    return (
        len(tokens),
        len(hits),
        sorted(map(str, item_ids - {None})),
        starts,
        ends,
        20 * len(hits) >= max(len(tokens), 1),
    )


@given(
    st.lists(st.integers(1, 3)),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1),
)
@settings(database=None, deadline=None)
def test_fm_index_finds_all_occurrences(text, phrases):
    symbols = [3, *text * 9, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    padded_phrases = np.array([phrase + [-1] * (5 - len(phrase)) for phrase in phrases])
    matches = FmIndex(np.array(symbols)).search(
        padded_phrases, (padded_phrases >= 0).sum(axis=1)
    )
    starts = range(len(symbols))
    expected = [
        (i, pos)
        for i, phrase in enumerate(phrases)
        for pos in starts
        if symbols[pos:][: len(phrase)] == phrase
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 700, "block_bytes": 250}])
def test_overlap_matches_reference_across_shard_and_block_sizes(
    documents, table, odd, chance, limits
):
    def make_random_text(count):
        return "".join(
            chance.choice(["a", "B", "é", "7"]) + chance.choice(" ,\n")
            for _ in range(count)
        )

    items = [
        (item_id, make_random_text(chance.randrange(3, 14))) for item_id in range(25)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "again again"),
        (26, None),
        (27, "?!"),
        (28, odd[-1][-90:]),
    ]
    texts = odd + [make_random_text(chance.randrange(80)) for _ in range(150)]
    limits = replace(OverlapSettings(5), **limits)
    result = find_overlap(documents(texts), table(BENCHMARK_SCHEMA, *items), limits)
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "spans.first_word",
        "spans.end_word",
        "contaminated",
    ]
    assert_same_rows(
        result.select(columns),
        [(i, *reference_overlap(text, items, 5)) for i, text in enumerate(texts)],
    )


def test_contamination_threshold_is_five_percent(documents, table, chance):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [f"{item} {generate_text(chance, count)}" for count in (247, 248)] + [
        item.rpartition(" ")[0],
        "q12",
    ]
    result = find_overlap(
        documents(texts).coalesce(1), table(BENCHMARK_SCHEMA, (1, item))
    )
    assert_same_rows(
        result.select("n_hit", "contaminated"),
        [(13, True), (13, False), (0, False), (0, False)],
    )


def test_removes_only_matched_spans(documents, table):
    docs = documents(["Größe: ONE, two! Mitte 😀 one two", "untouched", None])
    cleaned = remove_spans(find_overlap(docs, table(BENCHMARK_SCHEMA, (1, "one two"))))
    assert_same_rows(
        cleaned.select("text"), [["Größe: ! Mitte 😀 "], ["untouched"], [None]]
    )


def test_handles_empty_inputs_duplicates_and_column_name_collisions(documents, table):
    assert find_overlap(documents([]), table(BENCHMARK_SCHEMA, (1, "a"))).count() == 0
    docs = documents(["a b"] * 2, ids=[None, None]).withColumns(
        {"spans": F.lit(1), "n_hit": F.lit("x")}
    )
    assert_same_rows(
        find_overlap(docs, table(BENCHMARK_SCHEMA)).select("n_words", "n_hit"),
        [(2, 0)] * 2,
    )
    assert_same_rows(
        find_overlap(docs, table(BENCHMARK_SCHEMA, (1, "b"))).select("n_hit"), [[1]] * 2
    )


def test_preserves_input_columns_named_like_internal_columns(documents, table):
    docs = documents(["a b c"]).withColumns(
        {name: F.lit(name) for name in ("_hits", "_text_key", "hit")}
    )
    result = find_overlap(
        docs,
        table(BENCHMARK_SCHEMA, (1, "a"), (2, "c")),
        OverlapSettings(block_bytes=1),
    )
    assert_same_rows(
        result.select("_hits", "_text_key", "hit", "n_hit"),
        [("_hits", "_text_key", "hit", 2)],
    )
