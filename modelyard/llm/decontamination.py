"""Detect and remove passages in training documents that overlap with a benchmark.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every shard is searched for
the benchmark's phrases, and the matches are merged into spans. The search never shuffles the documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.llm.arrays import (
    to_list_array,
    list_offsets,
    list_parent_indices,
    ranges,
)
from modelyard.llm.fm_index import FmIndex
from modelyard.llm.rows import PassthroughColumns
from modelyard.llm.texts import ALPHANUMERIC, Words, annotate, utf8_bytes
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import running_sum, with_window_measures
from modelyard.operators.reshape import union_all
from modelyard.session import materialise

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPAN_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>"
_OVERLAP_SCHEMA = f"n_words bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"
_RESULT_COLUMNS = ("n_words", "spans", "item_ids", "n_hit", "contaminated")

# Sort spans and merge those that overlap or are adjacent.
_MERGE_SPANS_SQL = """
    aggregate(array_sort(spans), slice(spans, 1, 0), (merged, span) -> case
        when size(merged) = 0 or span.first_word > element_at(merged, -1).end_word then array_append(merged, span)
        else array_append(slice(merged, 1, size(merged) - 1), named_struct(
            'first_word', element_at(merged, -1).first_word,
            'end_word', greatest(element_at(merged, -1).end_word, span.end_word),
            'first_byte', element_at(merged, -1).first_byte,
            'end_byte', greatest(element_at(merged, -1).end_byte, span.end_byte)))
    end)"""


@dataclass(frozen=True)
class OverlapSettings:
    """Phrases have ``window`` words; a document is contaminated if matches cover at least ``percent`` of its words.

    ``shard_bytes`` is the amount of document text per index, and ``block_bytes`` the amount of benchmark data per
    search pass. They bound task memory and broadcast size, and do not affect the result.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 2**21
    block_bytes: int = 2**22


class BenchmarkPhrases:
    """The distinct phrases (word n-grams) in a block of benchmark items, mapped to their source items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        words = _tokenize(texts)
        token_ids, self.vocabulary = words.numbered()
        widths = np.minimum(words.counts, window)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_indices = list_parent_indices(window_counts)
        columns = np.arange(window)
        ngrams = np.lib.stride_tricks.sliding_window_view(
            np.pad(token_ids, (0, window)), window
        )
        ngrams = np.where(
            columns < widths[item_indices, None],
            ngrams[ranges(words.bounds[:-1], window_counts)],
            -1,
        )
        self.words, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        self.lengths = (self.words >= 0).sum(axis=1)
        phrase_ids, self.items = _distinct_pairs(phrase_ids, item_indices)
        self.item_counts = np.bincount(phrase_ids, minlength=len(self.words))
        self.item_ids = pa.array(item_ids, pa.string())


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A phrase is ``window``
    consecutive words of an item, or the whole item if shorter. Adds ``n_words``, ``spans`` (matched ranges, half-open
    and zero-based, in words and UTF-8 bytes), ``item_ids`` (matched items, as sorted strings), ``n_hit`` (the number
    of words inside spans) and ``contaminated``.

    Null text in either input has no words. Duplicate items count once; an item with a null id still matches but is
    not listed. Duplicate documents get the same result, an empty benchmark matches nothing, empty input gives empty
    output, and existing columns with the same names as the result columns are overwritten.
    """

    def search_block(df: DataFrame, phrases: BenchmarkPhrases) -> DataFrame:
        return annotate(
            df,
            text_col,
            _OVERLAP_SCHEMA,
            partial(search_shard, phrases),
            settings.shard_bytes,
        )

    blocks = _phrase_blocks(benchmark, settings)
    passthrough = PassthroughColumns(docs.drop(*_RESULT_COLUMNS), text_col)
    annotated = search_block(passthrough.rows, next(blocks))
    text_key = F.sha2(utf8_bytes(text_col), 256)
    # Search each remaining block in a separate pass and keep only its hits, so no task holds two blocks in memory.
    hit_columns = alias_columns(_text_key=text_key, hit=F.struct("spans", "item_ids"))
    block_hits = (
        search_block(docs.select(text_col), phrases).filter("size(spans) > 0")
        for phrases in blocks
    )
    if extra_hits := [
        materialise(hits.select(*hit_columns).distinct()) for hits in block_hits
    ]:
        hits_by_text = (
            union_all(*extra_hits)
            .groupBy("_text_key")
            .agg(F.collect_list("hit").alias("_hits"))
        )
        annotated = lookup_join(
            annotated.withColumn("_text_key", text_key), hits_by_text, ["_text_key"]
        )
        for name in ("spans", "item_ids"):
            annotated = annotated.withColumn(
                name, F.coalesce(F.concat(name, F.flatten(f"_hits.{name}")), name)
            )
        annotated = annotated.withColumn("spans", F.expr(_MERGE_SPANS_SQL))

    scored = (
        annotated.withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
            ),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 and 100 * n_hit >= {settings.percent} * n_words"),
        )
    )
    return passthrough.restore(scored, *_RESULT_COLUMNS)


def remove_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the ``spans`` added by ``find_overlap`` from each text. Null texts and texts without spans are unchanged."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end_byte"))
    ends = F.concat(F.col("spans.first_byte"), F.array(F.octet_length(text_col)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(utf8_bytes(text_col), start + 1, end - start).cast(
            "string"
        ),
    )
    return docs.withColumn(
        text_col,
        F.when(F.size("spans") > 0, F.array_join(parts, "")).otherwise(F.col(text_col)),
    )


def search_shard(phrases: BenchmarkPhrases, texts: list[bytes]) -> dict:
    """Build an FM-index over one shard of texts and search it for every phrase."""
    words = _tokenize(texts)
    token_ids, vocabulary = words.numbered()
    # Terminate each text with a unique sentinel so that matches cannot cross document boundaries.
    index = FmIndex(
        np.insert(token_ids + len(texts), words.bounds[1:], np.arange(len(texts)))
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, vocabulary), len(texts))
        .fill_null(-1)
        .to_numpy()
    )
    phrase_ids, positions = index.search(symbols[phrases.words], phrases.lengths)
    text_starts = list_offsets(words.counts + 1)

    starts, ends = _merge_intervals(positions, positions + phrases.lengths[phrase_ids])
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    first = starts - text_indices
    last = ends - text_indices - 1
    word_offsets = np.array([starts, ends]) - text_starts[text_indices]
    byte_offsets = (
        np.array([words.starts[first], words.starts[last] + words.lengths[last]])
        - words.text_starts[text_indices]
    )
    spans = pa.StructArray.from_arrays([*word_offsets, *byte_offsets], _SPAN_FIELDS)

    hit_text_indices, phrase_ids = _distinct_pairs(
        np.searchsorted(text_starts, positions, side="right") - 1, phrase_ids
    )
    item_counts = phrases.item_counts[phrase_ids]
    item_indices = phrases.items[
        ranges(list_offsets(phrases.item_counts)[phrase_ids], item_counts)
    ]
    hit_text_indices, item_indices = _distinct_pairs(
        np.repeat(hit_text_indices, item_counts), item_indices
    )
    return {
        "n_words": words.counts,
        "spans": to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
        "item_ids": to_list_array(
            phrases.item_ids.take(item_indices),
            np.bincount(hit_text_indices, minlength=len(texts)),
        ),
    }


def _tokenize(texts: Sequence[bytes]) -> Words:
    return Words([text.lower() for text in texts], ALPHANUMERIC)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def _phrase_blocks(
    benchmark: DataFrame, settings: OverlapSettings
) -> Iterator[BenchmarkPhrases]:
    """Split the benchmark into one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.select(
        *alias_columns(item_id="cast(item_id as string)", text=utf8_bytes("text"))
    ).distinct()
    size = F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(1))
    indexed = with_window_measures(
        items.withColumn("key", F.xxhash64("item_id", "text")),
        [],
        ["key"],
        end=running_sum(size),
    )
    indexed = materialise(
        indexed.withColumn(
            "block", F.floor((F.col("end") - size) / settings.block_bytes)
        )
    )
    for (block,) in sorted(indexed.select("block").distinct().collect()) or [(0,)]:
        rows = indexed.filter(F.col("block") == block).collect()
        yield BenchmarkPhrases(
            [row.item_id for row in rows],
            [bytes(row.text) for row in rows],
            settings.window,
        )
