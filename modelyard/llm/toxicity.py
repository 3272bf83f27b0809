"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a low-dimensional latent vector, and each pair of terms in a text adds the dot
product of their vectors to the log-odds. The model can therefore learn interactions that a linear model cannot
express, such as an insult being more toxic when it co-occurs with the mention of a group.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    list_offsets,
    list_parent_indices,
    ranges,
    run_starts,
)
from modelyard.llm.signatures import shingle_sets
from modelyard.llm.storage import read_arrays, write_arrays
from modelyard.llm.texts import (
    ALPHANUMERIC,
    Words,
    annotate,
    iter_text_slices,
    utf8_bytes,
)
from modelyard.operators.reshape import union_all
from modelyard.session import materialise

# Word prefixes of these lengths are also used as terms, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)
# Critical value of the G-test for independence between a term and the label, at p = 0.0001.
SIGNIFICANCE_THRESHOLD = 15.1

_BATCH_ROWS = 256
_COUNT_SLICE_BYTES = 2**22
_INIT_SCALE = 0.01
_SMOOTHING = 1e-4


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``max_rows_per_class`` documents per class. The vocabulary holds at most
    ``telling_terms`` terms that are individually predictive of the label, plus the ``common_terms`` most frequent
    terms, which may matter in interactions. ``factors`` is the latent dimension; 0 gives a linear model. The
    penalties are regularisation strengths per unit of a term's absolute weight or vector norm, relative to the log
    loss summed over the sample.
    """

    max_rows_per_class: int = 20_000
    telling_terms: int = 2_048
    common_terms: int = 256
    factors: int = 8
    steps: int = 1_500
    weight_rate: float = 1.0
    vector_rate: float = 0.1
    telling_penalty: float = 0.3
    common_penalty: float = 5.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: a ``bias``, plus a linear weight and a latent vector for each of the hashed ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file."""
        write_arrays(spark, path, **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        arrays = read_arrays(spark, path)
        return cls(**arrays | {"bias": float(arrays["bias"])})

    def score(self, texts: list[bytes]) -> dict:
        """Return each text's toxicity probability and the contribution of pairwise interactions to its log-odds."""
        text_indices, term_indices = _find_known_terms(self.terms, texts)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values[term_indices], len(texts))

        # The sum over all pairs equals (square of the sum - sum of the squares) / 2.
        interactions = (
            sum(sum_per_text(factor) ** 2 for factor in self.vectors.T)
            - sum_per_text((self.vectors**2).sum(axis=1))
        ) / 2
        return {
            "score": _sigmoid(self.bias + sum_per_text(self.weights) + interactions),
            "pair_log_odds": interactions,
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Train a model on the ``text`` of the documents whose ``doc_id`` is labelled 0 or 1 in ``label_col``.

    Other labels and null ids are ignored, and conflicting labels resolve to 1. Duplicate documents count once per
    occurrence in term selection, but are deduplicated for fitting. Documents are sampled by a hash of the id, and the
    bias is corrected for the sampling rates. If either class is missing, the model predicts the smoothed fraction of
    toxic labels for every text, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("double").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    valid_labels = materialise(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = _class_sizes(valid_labels)
    if not class_counts.all():
        prior = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
        return FactorizationMachine(
            np.empty(0, np.uint32), prior, np.empty(0), np.empty((0, 0))
        )

    sample_order = [uniform(settings.seed, "toxicity sample", "doc_id"), "doc_id"]
    class_dfs = [
        valid_labels.filter(F.col("label") == value).orderBy(*sample_order)
        for value in (0, 1)
    ]
    sampled_labels = materialise(
        union_all(*[df.limit(settings.max_rows_per_class) for df in class_dfs])
    )
    sample = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample_counts = np.minimum(class_counts, settings.max_rows_per_class)

    terms, is_predictive = _select_terms(sample, settings)
    encoded = annotate(
        sample, "text", "numbers array<int>", partial(_term_lists, terms)
    ).drop("text")
    table = (
        encoded.groupBy("doc_id", "label")
        .agg(F.max("numbers").alias("numbers"))
        .toArrow()
        .sort_by("doc_id")
    )
    model = _fit(
        terms,
        is_predictive,
        table["numbers"].combine_chunks(),
        table["label"].to_numpy(),
        settings,
    )
    harmless_rate, toxic_rate = sample_counts / class_counts
    return replace(model, bias=model.bias + math.log(harmless_rate / toxic_rate))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``pair_log_odds``, the contribution of pairwise interactions.

    Terms are binary presence features, so position and text length do not dilute them. A null or empty text has no
    terms and is scored from the bias alone. Duplicate rows get the same score, empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    return annotate(docs, text_col, "score double, pair_log_odds double", model.score)


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of every lower-cased word and stem."""
    words = Words(
        [text.decode(errors="replace").lower().encode() for text in texts], ALPHANUMERIC
    )
    word_to_text = words.owners()
    text_indices = [word_to_text]
    hashes = [words.hashes()]
    for length in STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= length)
        text_indices.append(word_to_text[eligible])
        hashes.append(
            words.hash_pieces(words.starts[eligible], np.full(len(eligible), length))
            * GOLDEN_RATIO_64
        )
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 32).astype(
        np.uint32
    )


def _deduplicate_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text_indices << 32 | values)
    keys = keys[run_starts(keys)]
    return keys >> 32, keys & (2**32 - 1)


def _find_known_terms(
    terms: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for the ``terms`` found in ``texts``, as parallel arrays."""
    text_indices, hashes = _hash_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    known = np.flatnonzero(term_indices >= 0)
    return _deduplicate_per_text(text_indices[known], term_indices[known])


def _term_lists(terms: np.ndarray, texts: list[bytes]) -> dict:
    text_indices, term_indices = _find_known_terms(terms, texts)
    return {
        "numbers": to_list_array(
            term_indices.astype(np.int32),
            np.bincount(text_indices, minlength=len(texts)),
        )
    }


def _compute_minhashes(texts: list[bytes]) -> dict:
    """Compute a MinHash for each text. Near-duplicates usually get the same value."""
    shingles, sizes = shingle_sets(texts, 3)
    return {
        "family": [
            int(hashes[:2].sum()) for hashes in np.split(shingles, sizes.cumsum()[:-1])
        ]
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], label)),
                _COUNT_SLICE_BYTES,
            ):
                terms, doc_counts = np.unique(
                    _deduplicate_per_text(*_hash_terms(texts))[1], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "harmless": doc_counts * (1 - label),
                        "toxic": doc_counts * label,
                    }
                )


def _select_terms(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select the vocabulary and return it with a mask of the individually predictive terms.

    Each near-duplicate cluster counts once; otherwise every word of a heavily duplicated toxic text would look
    predictive.
    """
    clusters = annotate(sample, "text", "family bigint", _compute_minhashes).groupBy(
        "family", "label"
    )
    representatives = materialise(
        clusters.agg(F.min("doc_id").alias("doc_id")).drop("family")
    )
    harmless, toxic = _class_sizes(representatives).tolist()
    deduplicated = sample.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )
    partial_counts = deduplicated.mapInArrow(
        _count_terms, "term bigint, harmless bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        *alias_columns(harmless="sum(harmless)", toxic="sum(toxic)")
    )

    observed = F.col("harmless"), F.col("toxic")
    split_log_likelihood = _log_likelihood(*observed) + _log_likelihood(
        harmless - observed[0], toxic - observed[1]
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(F.lit(harmless), F.lit(toxic))
    )
    skews_toxic = observed[1] * harmless > observed[0] * toxic
    term_stats = counts.select(
        "term",
        *alias_columns(
            documents="harmless + toxic", evidence=F.when(skews_toxic, g_statistic)
        ),
    )
    term_stats = materialise(term_stats.filter("documents > 1"))
    significant = term_stats.filter(F.col("evidence") >= SIGNIFICANCE_THRESHOLD)
    predictive = significant.orderBy(F.desc("evidence"), "term").limit(
        settings.telling_terms
    )
    common = term_stats.orderBy(F.desc("documents"), "term").limit(
        settings.common_terms
    )
    predictive, common = (
        np.array([row.term for row in df.collect()], np.uint32)
        for df in (predictive, common)
    )
    terms = np.union1d(predictive, common)
    return terms, np.isin(terms, predictive)


def _class_sizes(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*[F.count_if(F.col("label") == value) for value in (0, 1)]).first()
    )


def _log_likelihood(harmless: Column, toxic: Column) -> Column:
    """Return the Bernoulli log-likelihood of the class counts at the maximum-likelihood toxic rate."""
    return sum(
        F.coalesce(count * F.log(F.try_divide(count, harmless + toxic)), F.lit(0))
        for count in (harmless, toxic)
    )


def _fit(
    terms: np.ndarray,
    is_predictive: np.ndarray,
    term_lists: pa.ListArray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> FactorizationMachine:
    """Minimise the log loss with mini-batch AdaGrad, soft-thresholding weights and vector norms after each step."""
    rng = np.random.default_rng(settings.seed)
    term_indices = term_lists.flatten().to_numpy()
    lengths = term_lists.value_lengths().to_numpy()
    offsets = list_offsets(lengths)
    penalties = np.where(
        is_predictive, settings.telling_penalty, settings.common_penalty
    ) / len(labels)
    bias = math.log(labels.mean() / (1 - labels.mean()))
    weights = np.zeros(len(terms))
    vectors = rng.normal(0, _INIT_SCALE, (len(terms), settings.factors))
    bias_accumulator, weight_accumulator, vector_accumulator = _SMOOTHING, *np.full(
        (2, len(terms)), _SMOOTHING
    )

    for step in range(settings.steps):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        features = np.zeros((len(batch), len(terms)))
        features[
            list_parent_indices(lengths[batch]),
            term_indices[ranges(offsets[batch], lengths[batch])],
        ] = 1
        vector_sums = features @ vectors
        log_odds = (
            bias
            + features @ (weights - (vectors**2).sum(axis=1) / 2)
            + (vector_sums**2).sum(axis=1) / 2
        )
        errors = (_sigmoid(log_odds) - labels[batch]) / len(batch)
        weight_grads = errors @ features
        vector_grads = (
            features.T @ (errors[:, None] * vector_sums)
            - weight_grads[:, None] * vectors
        )

        bias_accumulator += errors.sum() ** 2
        bias -= settings.weight_rate * errors.sum() / math.sqrt(bias_accumulator)
        weight_accumulator += weight_grads**2
        step_sizes = settings.weight_rate / np.sqrt(weight_accumulator)
        weights -= step_sizes * weight_grads
        weights *= _shrinkage_factor(np.abs(weights), step_sizes * penalties)
        vector_accumulator += (vector_grads**2).sum(axis=1)
        step_sizes = settings.vector_rate / np.sqrt(vector_accumulator)
        vectors -= step_sizes[:, None] * vector_grads
        # All-zero vectors get no gradient, so ramp up their penalty gradually to let the model learn interactions.
        vectors *= _shrinkage_factor(
            np.linalg.norm(vectors, axis=1),
            step_sizes * penalties * step / settings.steps,
        )[:, None]
    return FactorizationMachine(terms, float(bias), weights, vectors)


def _shrinkage_factor(norms: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-12)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
