"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import jaccard, signatures
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from modelyard.llm.signatures import (
    VOTES,
    JaccardSettings,
    ShingleOrder,
    order_shingles,
    shingle_sets,
    sign_texts,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_near_duplicate, generate_text

HIGH_THRESHOLD_SETTINGS = JaccardSettings(words=3, percent=90, sketch_bits=17)
# These limits make even a small corpus produce every signature class and multi-tile buckets.
SMALL_LIMIT_SETTINGS = JaccardSettings(
    words=2,
    percent=70,
    sketch_bits=17,
    rare=2,
    common=12,
    small_bucket=3,
    tile_shingles=600,
)


def reference_shingle_sets(texts: list, shingle_size: int) -> list[set]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]


def reference_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]


def reference_connected_components(
    count: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(count))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def make_duplicate_clusters(rng: random.Random) -> list[str]:
    """Generate exact duplicates, near-duplicates above and below any threshold, a similarity chain and partial overlaps."""
    texts = []
    for length in (2, 6, 11, 12, 25, 60, 200):
        original = generate_text(rng, length)
        texts += [
            make_near_duplicate(rng, original, rng.randrange(2 + length // 12))
            for _ in range(22)
        ]
    for _ in range(25):
        texts.append(make_near_duplicate(rng, texts[-1], 2))
    passage = generate_text(rng, 80)
    texts += [f"{passage} {generate_text(rng, rng.randrange(40))}" for _ in range(40)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent", [10, 50, 70, 80, 90, 100])
@pytest.mark.parametrize("counts", [(1, 2), (5, 9), (50, 99), (1, 20)])
def test_similar_sets_share_enough_signatures_for_any_shingle_order(
    chance, percent, counts
):
    settings = replace(SMALL_LIMIT_SETTINGS, percent=percent)
    texts = make_duplicate_clusters(chance)
    order = ShingleOrder(
        np.random.default_rng(0).integers(*counts, 256).astype(np.float32), settings
    )
    signature_columns = sign_texts(order, settings, [text.encode() for text in texts])
    size_limits = [
        dict(zip(*row))
        for row in zip(
            signature_columns["signatures"].to_pylist(),
            signature_columns["limits"].to_pylist(),
        )
    ]
    sets = reference_shingle_sets(texts, settings.words)
    assert signature_columns["size"].tolist() == [len(shingles) for shingles in sets]
    for a, b in reference_similar_pairs(sets, percent):
        shared = size_limits[a].keys() & size_limits[b].keys()
        votes = sum(
            size_limits[a][key] >= len(sets[b]) and size_limits[b][key] >= len(sets[a])
            for key in shared
        )
        assert votes >= min(VOTES, len(sets[a] & sets[b]))


def test_bitmap_difference_is_a_lower_bound_and_tight_for_near_duplicates(
    spark, chance
):
    texts = [
        text
        for _ in range(150)
        for text in [generate_text(chance, chance.randrange(400))] * 2
    ]
    texts = [make_near_duplicate(chance, text, chance.randrange(3)) for text in texts]
    order = ShingleOrder(np.ones(4, np.float32), HIGH_THRESHOLD_SETTINGS)
    sets = reference_shingle_sets(texts, HIGH_THRESHOLD_SETTINGS.words)
    bitmaps = sign_texts(
        order, HIGH_THRESHOLD_SETTINGS, [text.encode() for text in texts]
    )["parity"].to_pylist()
    rows = [
        (*bitmaps[i : i + 2], len(sets[i] ^ sets[i + 1])) for i in range(len(texts) - 1)
    ]
    pairs_df = spark.createDataFrame(
        rows, "a array<bigint>, b array<bigint>, truth int"
    )
    lower_bound, exact = np.array(
        pairs_df.select(
            signatures.min_symmetric_difference("a", "b"), "truth"
        ).collect()
    ).T
    assert (lower_bound <= exact).all() and lower_bound[::2].sum() > 0.9 * exact[
        ::2
    ].sum()


def test_signature_arity_increases_with_shingle_frequency(documents):
    texts = ["rare one"] + ["common one"] * 5 + ["every one"] * 50
    order = order_shingles(documents(texts), SMALL_LIMIT_SETTINGS)
    shingles, _ = shingle_sets([b"rare one", b"common one", b"every one"], 2)
    assert order.arities(order.keys(shingles)).tolist() == [1, 2, 3]


@pytest.mark.parametrize("limits", [HIGH_THRESHOLD_SETTINGS, SMALL_LIMIT_SETTINGS])
def test_groups_match_all_pairs_reference(documents, odd, chance, limits):
    texts = (
        odd[:-1]
        + make_duplicate_clusters(chance)
        + (
            [odd[-1], f"{odd[-1]} and more"]
            if limits is HIGH_THRESHOLD_SETTINGS
            else []
        )
    )
    sets = reference_shingle_sets(texts, limits.words)
    expected = zip(
        range(len(texts)),
        map(len, sets),
        reference_connected_components(
            len(texts), reference_similar_pairs(sets, limits.percent)
        ),
    )
    assert_same_rows(find_similarity_groups(documents(texts), limits), expected)


def test_pairs_and_degrees_match_reference_when_hot_keys_are_salted(
    documents, chance, tiny_tasks
):
    texts = [None, "", *make_duplicate_clusters(chance)]
    sets = reference_shingle_sets(texts, SMALL_LIMIT_SETTINGS.words)
    edges = reference_similar_pairs(sets, SMALL_LIMIT_SETTINGS.percent)
    canonical_ids = [sets.index(shingles) for shingles in sets]
    pairs_df, members_df = find_similar_pairs(documents(texts), SMALL_LIMIT_SETTINGS)
    assert_same_rows(
        pairs_df,
        [(a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] == b],
    )
    degrees = Counter(node for edge in edges for node in edge)
    assert_same_rows(
        members_df.select("doc_id", "n_links"),
        [(doc_id, degrees[doc_id]) for doc_id in range(len(texts))],
    )


def test_large_near_duplicate_group_needs_linear_comparisons(
    documents, chance, monkeypatch
):
    comparison_counts = []
    original_similar = jaccard._SimilarityJoin._similar
    original_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "_similar",
        lambda *args: comparison_counts.append(args[1].count())
        or original_similar(*args),
    )
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: comparison_counts.append(args[0].count() ** 2)
        or original_tiles(*args),
    )
    base_text = generate_text(chance, 300)
    groups_df = find_similarity_groups(
        documents([make_near_duplicate(chance, base_text, 1) for _ in range(1_500)]),
        HIGH_THRESHOLD_SETTINGS,
    )
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 1_500)])
    assert sum(comparison_counts) < 5 * 1_500


def test_connected_components_handles_long_chains(table, chance):
    nodes = chance.sample(range(-50, 250), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *zip(nodes[200:], nodes[201:]),
        (7, 7),
        (None, 3),
    ]
    expected = [
        (node, min(component))
        for component in (nodes[:200], nodes[200:])
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(table("left bigint, right bigint", *edges, edges[0])),
        expected,
    )


def test_handles_empty_input_duplicates_and_column_collisions(documents):
    assert find_similarity_groups(documents([]), HIGH_THRESHOLD_SETTINGS).count() == 0
    docs_df = documents(
        ["a b", "a a", "A B", "a b", None, None], ids=[1, 1, 2, None, 3, 4]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumns({"size": F.lit("mine"), "component_id": F.lit(0)}),
        HIGH_THRESHOLD_SETTINGS,
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "size"),
        [(doc_id, "mine") for doc_id in (1, 1, None, 3, 4)],
    )
