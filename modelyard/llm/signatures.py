"""Shingling, frequency ordering and prefix-filter signatures for set similarity joins.

Implements the partitioned k-wise filter of Wang et al. (2016). Shingles are sorted by ascending frequency and split
into classes that are indexed individually, in pairs or in triples. The pair and triple classes are hash-partitioned
into groups, and combinations are generated only within a group, which keeps their count linear in the prefix length.

A set that shares fewer than ``k`` shingles with a group of ``n`` is missing at least ``n - k + 1`` of them, which is
the group's coverage. A prefix is extended until its coverage is ``VOTES`` more than the number of shingles a similar
set can be missing. Two similar sets therefore share at least ``VOTES`` signatures under any ordering. A good ordering
only reduces false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    list_offsets,
    list_parent_indices,
    ranges,
    run_starts,
    mix64,
    sort_lists_in_place,
    rolling_hashes,
)
from modelyard.llm.texts import (
    Words,
    iter_text_slices,
    limit_arrow_batch_size,
    utf8_bytes,
)

VOTES = 2
MAX_ARITY = 3

# Width of a shingle hash, leaving one byte of the sort key for its frequency level.
_HASH_BITS = 56
# Total shingles that one group from each class can hold without adding any coverage.
_IDLE_PER_GROUP = sum(range(MAX_ARITY))
# Below this similarity, groups would have to be so large that their combinations cost more than they save.
_MIN_PERCENT_TO_COMBINE = 50
_LEVELS_PER_DOUBLING = 8
_STRIPE_CELLS = 2**16
_STRIPE_SCHEMA = "stripe bigint, cells binary, counts binary"


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for matching sets of ``words``-word shingles at a Jaccard threshold of ``percent`` percent.

    The remaining settings affect only performance. Frequencies are counted in a sketch of ``2 ** sketch_bits`` cells.
    Shingles are indexed individually up to an estimated document frequency of ``rare``, in pairs up to ``common``,
    and in triples above that. Signature buckets of up to ``small_bucket`` documents are expanded to pairs; larger
    buckets are compared in tiles of about ``tile_shingles`` shingles per side.
    """

    words: int = 5
    percent: int = 80
    sketch_bits: int = 23
    rare: int = 64
    common: int = 4_096
    small_bucket: int = 16
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"need at least one word per shingle and 1 to 100 percent: {self}"
            )


class ShingleOrder:
    """Orders and classifies shingles by ascending frequency, quantised to one byte per sketch cell."""

    def __init__(self, counts: np.ndarray, settings: JaccardSettings):
        # Collisions inflate every cell in a large corpus, so measure frequencies relative to the minimum count.
        self.floor = counts.min()
        self.levels = self._level(counts)
        thresholds = np.array([settings.rare, settings.common], np.float32)
        self.class_ends = np.where(
            thresholds < self.floor, -1, self._level(thresholds).astype(np.int64)
        )

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return sort keys: the shingle hashes with their frequency level in the most significant byte."""
        cells = shingles.view(np.int64) & (len(self.levels) - 1)
        return self.levels[cells].astype(np.uint64) << _HASH_BITS | shingles

    def arities(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of shingles per signature for each key's frequency class."""
        levels = (keys >> _HASH_BITS).view(np.int64)
        return 1 + sum(levels > end for end in self.class_ends)

    def _level(self, counts: np.ndarray) -> np.ndarray:
        log_counts = np.log2(np.maximum(counts - self.floor, 0) + 1)
        return np.minimum(_LEVELS_PER_DOUBLING * log_counts, 255).astype(np.uint8)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and set size. Non-empty texts under ``width`` words yield one."""
    words = Words([text.lower() for text in texts])
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    text_offsets = list_offsets(words.counts + width - 1)[:-1]
    shingles = mix64(
        rolling_hashes(padded, width)[ranges(text_offsets, window_counts)]
    ) >> (64 - _HASH_BITS)
    sort_lists_in_place(shingles, window_counts)
    text_ids = list_parent_indices(window_counts)
    is_distinct = run_starts(shingles) | run_starts(text_ids)
    return shingles[is_distinct], np.bincount(
        text_ids[is_distinct], minlength=len(texts)
    )


def order_shingles(docs: DataFrame, settings: JaccardSettings) -> ShingleOrder:
    """Build the shingle ordering from a frequency sketch of ``text``. Each task emits at most one count per cell."""
    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(utf8_bytes("text"))
        .mapInArrow(partial(_count_partition, settings), _STRIPE_SCHEMA)
    )
    counts = np.zeros(2**settings.sketch_bits, np.float32)
    for stripe in (
        partial_counts.groupBy("stripe")
        .applyInArrow(_merge_stripes, _STRIPE_SCHEMA)
        .toArrow()
        .to_pylist()
    ):
        _add_stripe(counts[stripe["stripe"] :], stripe)
    return ShingleOrder(counts, settings)


def sign_texts(
    order: ShingleOrder, settings: JaccardSettings, texts: list[bytes]
) -> dict:
    """Compute the ``size``, ``fingerprint``, ``parity`` bitmap and prefix ``signatures`` of each text's shingle set.

    For each signature, ``limits`` holds the maximum size of a set that can still meet the similarity threshold if
    that signature is among the first ``VOTES`` the two sets share.
    """
    shingles, sizes = shingle_sets(texts, settings.words)
    offsets = list_offsets(sizes)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    keys = order.keys(shingles)
    sort_lists_in_place(keys, sizes)

    # A pair is filtered using the smaller set's group count, so generate signatures for every possible count.
    min_overlaps = _min_overlap(sizes, settings.percent)
    min_bits = _group_bits(min_overlaps, settings.percent)
    max_bits = _group_bits(sizes, settings.percent)
    prefix_text_ids = list_parent_indices(max_bits - min_bits + 1)
    group_counts = (1 << ranges(min_bits, max_bits - min_bits + 1)) // 2
    target_coverage = (sizes - min_overlaps + VOTES)[prefix_text_ids]
    prefix_lengths = np.minimum(
        target_coverage + _IDLE_PER_GROUP * group_counts, sizes[prefix_text_ids]
    )
    keys = keys[ranges(offsets[prefix_text_ids], prefix_lengths)]
    prefix_ids = list_parent_indices(prefix_lengths)
    signatures, last_indices, prior_coverage = _combinations(
        keys, order.arities(keys), prefix_ids, group_counts, target_coverage
    )

    text_ids = prefix_text_ids[prefix_ids[last_indices]]
    max_overlaps = sizes[text_ids] - np.maximum(prior_coverage - (VOTES - 1), 0)
    size_limits = (
        max_overlaps * (100 + settings.percent) // settings.percent - sizes[text_ids]
    )
    summaries = {
        "size": sizes,
        "fingerprint": fingerprints,
        "parity": _parity_bitmaps(shingles, sizes),
    }
    return summaries | _deduplicate_signatures(
        len(texts), text_ids, signatures, size_limits
    )


def min_symmetric_difference(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the symmetric difference size from two ``parity`` bitmaps (Sandes et al., 2020).

    Shared shingles cancel under XOR, so each differing bit implies a shingle found in only one set. The longer bitmap
    is XOR-folded to the length of the shorter.
    """
    min_length = F.least(F.size(left_col), F.size(right_col))

    def xor_fold(bitmap: str, index: Column) -> Column:
        indices = F.sequence(index, F.size(bitmap) - 1, min_length)
        return F.aggregate(
            indices,
            F.lit(0).cast("bigint"),
            lambda acc, i: acc.bitwiseXOR(F.get(bitmap, i)),
        )

    def add_hamming_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold(left_col, index).bitwiseXOR(xor_fold(right_col, index))
        )

    return F.aggregate(
        F.sequence(F.lit(0), min_length - 1),
        F.lit(0).cast("bigint"),
        add_hamming_distance,
    )


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build bitmaps in which each shingle flips one bit. Lengths are powers of two, at one to two bits per shingle."""
    lengths = 1 << np.frexp(sizes // 64)[1].astype(np.int64)
    bit_offsets = 64 * list_offsets(lengths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(64 * lengths - 1, sizes)
    )
    return to_list_array(
        np.packbits(np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1 == 1).view(
            np.int64
        ),
        lengths,
    )


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return each set's minimum overlap with a similar set, which is also the similar set's minimum size."""
    return -(-sizes * percent // 100)


def _group_bits(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the bit length of each set's group count per class, or 0 if the set is too small for combinations."""
    min_overlaps = _min_overlap(sizes, percent)
    max_groups = (
        np.maximum(min_overlaps - VOTES, 0)
        // _IDLE_PER_GROUP
        * (percent >= _MIN_PERCENT_TO_COMBINE)
    )
    return np.frexp(np.minimum(sizes - min_overlaps + VOTES, max_groups))[1].astype(
        np.int64
    )


def _combinations(
    keys: np.ndarray,
    arities: np.ndarray,
    prefix_ids: np.ndarray,
    group_counts: np.ndarray,
    target_coverage: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Truncate each prefix at its ``target_coverage`` and generate the shingle combinations within each group.

    Returns the signatures, the index of each signature's last shingle, and the coverage before that index.
    """
    group_counts = group_counts[prefix_ids]
    indices = np.arange(len(keys))
    arities = np.where(group_counts > 0, arities, 1)
    hash_buckets = keys.view(np.int64) & (np.maximum(group_counts, 1) - 1)
    group_ids = (prefix_ids * (MAX_ARITY + 1) + arities) << 32 | hash_buckets
    combinable = np.flatnonzero(arities > 1)
    by_group = combinable[np.argsort(group_ids[combinable], kind="stable")]
    # Compute each shingle's position in ``by_group`` and its zero-based rank within its group.
    positions = np.zeros_like(indices)
    ranks = np.zeros_like(indices)
    row_numbers = indices[: len(by_group)]
    positions[by_group] = row_numbers
    ranks[by_group] = row_numbers - np.maximum.accumulate(
        row_numbers * run_starts(group_ids[by_group])
    )

    covering_indices = np.flatnonzero(ranks + 1 >= arities)
    row_numbers = indices[: len(covering_indices)]
    prior_coverage = row_numbers - np.maximum.accumulate(
        row_numbers * run_starts(prefix_ids[covering_indices])
    )
    selected = np.flatnonzero(
        prior_coverage < target_coverage[prefix_ids[covering_indices]]
    )

    # Build each combination backwards from its last shingle by adding earlier shingles from the same group.
    signatures = keys[covering_indices[selected]]
    frontier = covering_indices[selected]
    results = []
    for arity in range(1, MAX_ARITY + 1):
        is_complete = arities[frontier] == arity
        results.append((signatures[is_complete], selected[is_complete]))
        fanout = np.where(is_complete, 0, ranks[frontier])
        frontier = by_group[ranges(positions[frontier] - fanout, fanout)]
        selected = np.repeat(selected, fanout)
        signatures = mix64(np.repeat(signatures, fanout)) + keys[frontier]
    signatures, selected = map(np.concatenate, zip(*results))
    return signatures, covering_indices[selected], prior_coverage[selected]


def _deduplicate_signatures(
    num_texts: int,
    text_ids: np.ndarray,
    signatures: np.ndarray,
    size_limits: np.ndarray,
) -> dict:
    """Deduplicate signatures within each text, keeping the largest size limit."""
    dedup_keys = signatures + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(dedup_keys)
    group_starts = np.flatnonzero(run_starts(dedup_keys[order]))
    size_limits[order[group_starts]] = np.maximum.reduceat(
        size_limits[order], group_starts
    )
    unique_indices = order[group_starts][np.argsort(text_ids[order[group_starts]])]
    counts = np.bincount(text_ids[unique_indices], minlength=num_texts)
    return {
        "signatures": to_list_array(signatures[unique_indices].view(np.int64), counts),
        "limits": to_list_array(
            np.minimum(size_limits[unique_indices], 2**31 - 1).astype(np.int32), counts
        ),
    }


def _count_partition(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**settings.sketch_bits, np.uint32)
    for texts in (texts for batch in batches for texts in iter_text_slices(batch[0])):
        shingles, _ = shingle_sets(texts, settings.words)
        np.add.at(counts, shingles.view(np.int64) & (len(counts) - 1), np.uint32(1))
    starts = range(0, len(counts), _STRIPE_CELLS)
    yield pa.RecordBatch.from_pylist(
        [
            _encode_stripe(start, counts[start : start + _STRIPE_CELLS])
            for start in starts
        ]
    )


def _encode_stripe(start: int, counts: np.ndarray) -> dict:
    """Encode a sketch stripe as a bitmap of its non-zero cells plus their counts."""
    is_nonzero = counts > 0
    return {
        "stripe": start,
        "cells": np.packbits(is_nonzero).tobytes(),
        "counts": counts.compress(is_nonzero).tobytes(),
    }


def _add_stripe(totals: np.ndarray, stripe: dict) -> None:
    nonzero_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(stripe["cells"], np.uint8)).view(bool)
    )
    totals[nonzero_indices] += np.frombuffer(stripe["counts"], np.uint32)


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_STRIPE_CELLS, np.int64)
    for stripe in (stripe for batch in batches for stripe in batch.to_pylist()):
        _add_stripe(totals, stripe)
    yield pa.RecordBatch.from_pylist(
        [_encode_stripe(stripe["stripe"], totals.clip(max=2**32 - 1).astype(np.uint32))]
    )
