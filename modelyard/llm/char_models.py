"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1998), counted and smoothed in Spark."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import Self
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.llm.arrays import list_offsets, run_starts, rolling_hashes
from modelyard.llm.texts import iter_text_slices, limit_arrow_batch_size
from modelyard.operators.reshape import union_all
from modelyard.session import materialise
from modelyard.sources.literals import create_literal_df

# Approximate alphabet size, which sets the uniform base probability of unseen characters.
ALPHABET_SIZE = 2**16

_SPACE = ord(" ")
_CHARS_PER_STEP = 2**21
_MAX_BUFFERED_NGRAMS = 2**19


class NormalisedTexts:
    """Texts normalised to lower-case letters and marks, with each run of other characters collapsed to one space."""

    def __init__(self, texts: Sequence[bytes], order: int):
        # Leading spaces provide context for the first letters; the trailing space terminates the last word.
        padded = [
            f"{' ' * (order - 1)}{text.decode(errors='replace')} " for text in texts
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
        is_letter = np.zeros(code_points.max() + 1, bool)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if category(chr(code_point))[0] in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    chr(code_point).isalpha(),
                )

        starts = list_offsets([len(text) for text in padded])[:-1]
        symbols = char_map[code_points]
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[starts[:, None] + np.arange(order - 1)] = True
        self.order = order
        self.symbols = symbols[keep_mask]
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
        self.counts = np.add.reduceat(keep_mask, starts) - (order - 1)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per bounded chunk, the distinct n-grams as rows and each position's n-gram index and text index."""
        text_indices = np.repeat(
            np.arange(len(self.counts), dtype=np.int32), self.counts + self.order - 1
        )
        for start in range(0, len(self.symbols) - self.order + 1, _CHARS_PER_STEP):
            chunk = slice(start, start + _CHARS_PER_STEP + self.order - 1)
            hashes = rolling_hashes(self.symbols[chunk], self.order)
            within_text = (
                text_indices[chunk][: len(hashes)]
                == text_indices[chunk][self.order - 1 :]
            )
            encoded = pa.array(hashes[within_text]).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy().astype(np.intp)
            ngram_starts = np.empty(len(encoded.dictionary), np.intp)
            ngram_starts[ngram_ids] = np.flatnonzero(within_text)
            ngrams = np.lib.stride_tricks.sliding_window_view(
                self.symbols[chunk], self.order
            )[ngram_starts]
            yield ngrams, ngram_ids, text_indices[chunk][: len(hashes)][within_text]


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by string hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray, values: np.ndarray) -> Self:
        """Build a table that maps the hash of each row of characters to its value."""
        hashes, indices = np.unique(_row_hashes(strings), return_index=True)
        # Append a sentinel that matches nothing, so searches past the last hash stay in bounds.
        return cls(
            np.append(hashes, np.uint64(2**64 - 1)),
            np.append(values[indices], 0).astype(np.float32),
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharModels:
    """One model per language. ``levels`` holds discounted probabilities and back-off weights by n-gram length and language."""

    order: int
    languages: list[str]
    levels: list[list[tuple[HashArray, HashArray]]]

    def as_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the models to flat arrays by concatenating their lookup tables."""
        arrays = [array for level in self.levels for pair in level for array in pair]
        return {
            "order": np.array(self.order),
            "languages": np.array(self.languages, str),
            "bounds": list_offsets([len(array.hashes) for array in arrays]),
            "hashes": np.concatenate(
                [np.empty(0, np.uint64), *[array.hashes for array in arrays]]
            ),
            "values": np.concatenate(
                [np.empty(0, np.float32), *[array.values for array in arrays]]
            ),
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        """Deserialise models from the output of ``as_arrays``."""
        order = int(arrays["order"])
        languages = arrays["languages"].tolist()
        segments = [slice(*bounds) for bounds in pairwise(arrays["bounds"])]
        pairs = batched(
            [
                HashArray(arrays["hashes"][segment], arrays["values"][segment])
                for segment in segments
            ],
            2,
        )
        return cls(
            order, languages, [[next(pairs) for _ in languages] for _ in range(order)]
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, per language and n-gram, the probability of the last character given its context."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        for length, arrays in enumerate(self.levels, 1):
            hashes, ngram_ids = np.unique(
                _row_hashes(ngrams[:, -length:]), return_inverse=True
            )
            context_hashes, context_ids = np.unique(
                _row_hashes(ngrams[:, -length:-1]), return_inverse=True
            )
            for language_index, (discounted_probs, back_off_weights) in enumerate(
                arrays
            ):
                probs[language_index] *= back_off_weights.get(context_hashes, 1)[
                    context_ids
                ]
                probs[language_index] += discounted_probs.get(hashes, 0)[ngram_ids]
        return probs

    def cross_entropies(self, texts: NormalisedTexts) -> np.ndarray:
        """Return the cross-entropy, in bits per character, for each text and language."""
        total_bits = np.zeros((len(texts.counts), len(self.languages)))
        for ngrams, ngram_ids, text_indices in texts.grams():
            text_starts = np.flatnonzero(run_starts(text_indices))
            for language_index, surprisal in enumerate(
                -np.log2(self.probabilities(ngrams))
            ):
                total_bits[
                    text_indices[text_starts], language_index
                ] += np.add.reduceat(surprisal[ngram_ids], text_starts)
        return total_bits / np.maximum(texts.counts, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per language and part, from rows of ``lang``, ``part`` and binary ``text``."""
    schema = "lang string, part boolean, gram string, count bigint"
    inputs = limit_arrow_batch_size(texts).select("lang", "part", "text")
    partial_counts = inputs.mapInArrow(partial(_count_partition, order), schema)
    return partial_counts.groupBy("lang", "part", "gram").agg(
        F.sum("count").alias("count")
    )


def estimate_models(counts: DataFrame, order: int, max_entries: int) -> CharModels:
    """Estimate smoothed models from ``count_ngrams`` output, with a ``max_entries`` n-gram budget split evenly by language.

    Lower-order n-grams use continuation counts (the number of distinct preceding characters). When over budget, the
    rarest n-grams are pruned and their mass moves to their context's back-off weight, so every distribution sums to 1.
    """
    highest_order = materialise(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = highest_order.select(
        "lang",
        F.expr(
            f"explode(transform(sequence(2, {order}), n -> right(gram, n))) as gram"
        ),
    )
    continuation_counts = (
        suffixes.distinct().groupBy("lang", F.expr("substr(gram, 2) as gram")).count()
    )
    ngrams = materialise(
        union_all(highest_order, continuation_counts).withColumn(
            "length", F.length("gram")
        )
    )

    schema = "lang string, length int, discount double, least bigint"
    smoothing_params = create_literal_df(
        counts.sparkSession, _compute_discounts_and_cutoffs(ngrams, max_entries), schema
    )
    # Window partitions are bounded: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", F.expr("left(gram, length - 1)"))
    discounted_prob = F.expr("if(count >= least, count - discount, null)") / F.sum(
        "count"
    ).over(context_window)
    discounted = ngrams.join(
        F.broadcast(smoothing_params), ["lang", "length"]
    ).withColumn("share", discounted_prob)
    retained = discounted.withColumn(
        "back_off", 1 - F.sum("share").over(context_window)
    ).where("share is not null")
    table = retained.select("lang", "length", "gram", "share", "back_off").toArrow()

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    levels = [
        [_build_level_arrays(table, language, length) for language in languages]
        for length in range(1, order + 1)
    ]
    return CharModels(order, languages, levels)


def _compute_discounts_and_cutoffs(
    ngrams: DataFrame, max_entries: int
) -> list[tuple[str, int, float, int]]:
    """Return, per language and n-gram length, the discount and the count cutoff that keeps the language within budget."""
    histogram = ngrams.groupBy(
        "lang", "length", F.expr("length(bin(count)) as bits")
    ).agg(
        *alias_columns(
            grams="count(*)", once="count_if(count = 1)", twice="count_if(count = 2)"
        )
    )
    by_language = histogram.toArrow().to_pandas().groupby("lang")
    params = []
    for language, rows in by_language:
        bin_sizes = rows.groupby("bits").grams.sum().sort_index(ascending=False)
        pruned_bins = bin_sizes.index[
            bin_sizes.cumsum() > max_entries / len(by_language)
        ].tolist()
        for length, (n1, n2) in (
            rows.groupby("length")[["once", "twice"]].sum().iterrows()
        ):
            # Ney's estimate, with a pseudocount added to n1 and n2 to keep it strictly between 0 and 1.
            params.append(
                (
                    language,
                    length,
                    float((n1 + 1) / (n1 + 2 * n2 + 3)),
                    2 ** max(pruned_bins, default=0),
                )
            )
    return params


def _build_level_arrays(
    table: pa.Table, language: str, length: int
) -> tuple[HashArray, HashArray]:
    rows = table.filter((pc.field("lang") == language) & (pc.field("length") == length))
    ngrams = np.frombuffer(
        "".join(rows["gram"].to_pylist()).encode("utf-32-le"), "<u4"
    ).reshape(-1, length)
    return HashArray.of(ngrams, rows["share"].to_numpy()), HashArray.of(
        ngrams[:, :-1], rows["back_off"].to_numpy()
    )


def _row_hashes(strings: np.ndarray) -> np.ndarray:
    n_rows, length = strings.shape
    return (
        rolling_hashes(strings.ravel(), length)[::length]
        if length
        else np.zeros(n_rows, np.uint64)
    )


def _count_partition(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts in a bounded buffer before returning them to the JVM."""
    buffer = []
    for counts in (
        counts for batch in batches for counts in _count_batch_ngrams(order, batch)
    ):
        buffer.append(counts)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_NGRAMS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _count_batch_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for language, part in set(
        zip(batch["lang"].to_pylist(), batch["part"].to_pylist())
    ):
        group_mask = pc.and_(
            pc.equal(batch["lang"], language), pc.equal(batch["part"], part)
        )
        for texts in iter_text_slices(batch["text"].filter(group_mask)):
            for ngrams, ngram_ids, _ in NormalisedTexts(texts, order).grams():
                group_keys = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "part": pa.repeat(part, len(ngrams)),
                }
                yield pa.table(
                    {
                        **group_keys,
                        "gram": ngrams.view(f"<U{order}").ravel(),
                        "count": np.bincount(ngram_ids),
                    }
                )


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(partial_counts).group_by(
        ["lang", "part", "gram"], use_threads=False
    )
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )
