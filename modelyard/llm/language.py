"""Language identification: predict the language whose character n-gram model has the lowest cross-entropy on a text.

A held-out split of the training documents is used to calibrate the confidence scores and a cross-entropy threshold.
Texts above the threshold are rejected as not belonging to any known language.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.llm.arrays import to_list_array
from modelyard.llm.char_models import (
    NormalisedTexts,
    CharModels,
    count_ngrams,
    estimate_models,
)
from modelyard.llm.storage import read_arrays, write_arrays
from modelyard.llm.texts import annotate, utf8_bytes
from modelyard.session import materialise

UNDETERMINED = "und"
TEMPERATURES = (1, 2, 4, 8, 16, 32, 64)
# Up to this many characters, cross-entropy variance is dominated by sampling noise; beyond it, by the text's topic.
STEADY_LENGTH = 400

_IDENTIFICATION_SCHEMA = "best_language string, confidence double, cross_entropy double, rejected boolean, language string"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``order`` is the n-gram length; ``max_entries`` caps total n-grams to bound the broadcast size.

    ``calibration_share`` is the fraction of texts held out for calibration, and ``false_rejections`` is the target
    rejection rate on those texts.
    """

    order: int = 4
    max_entries: int = 2_000_000
    calibration_share: float = 0.1
    false_rejections: float = 0.01
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("a model needs at least one character of context")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character n-gram ``models`` and their calibration parameters.

    ``temperature`` softens the posterior. A text is rejected if its cross-entropy exceeds the predicted language's
    baseline (``usual``) by more than ``tolerance / sqrt(min(length, STEADY_LENGTH))``.
    """

    models: CharModels
    temperature: float = 1.0
    usual: np.ndarray | float = 0.0
    tolerance: float = np.inf

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models and calibration parameters to a single file."""
        calibration = {
            "temperature": self.temperature,
            "usual": self.usual,
            "tolerance": self.tolerance,
        }
        write_arrays(spark, path, **self.models.as_arrays(), **calibration)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an identifier written by ``save``."""
        arrays = read_arrays(spark, path)
        temperature = float(arrays["temperature"])
        tolerance = float(arrays["tolerance"])
        return cls(
            CharModels.from_arrays(arrays), temperature, arrays["usual"], tolerance
        )


def train_identifier(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageIdentifier:
    """Train an identifier on the full text of every row with a non-null ``label_col``. Rows are not deduplicated.

    Calibration uses models trained without the held-out texts or their duplicates. The final models are trained on
    all texts. If the calibration split is empty, the rejection threshold is disabled.
    """
    labelled = docs.select(
        *alias_columns(lang=F.col(label_col).cast("string"), text=utf8_bytes(text_col))
    ).filter("lang is not null")
    labelled = labelled.withColumn(
        "part",
        uniform(settings.seed, "calibration", "text") < settings.calibration_share,
    )
    counts = materialise(count_ngrams(labelled, settings.order))
    models = estimate_models(counts, settings.order, settings.max_entries)
    calibration_models = estimate_models(
        counts.filter("not part"), settings.order, settings.max_entries
    )
    calibrated = _calibrate(
        calibration_models, labelled.filter("part"), settings.false_rejections
    )
    baselines = dict(
        zip(
            calibration_models.languages,
            np.broadcast_to(calibrated.usual, len(calibration_models.languages)),
        )
    )
    return replace(
        calibrated,
        models=models,
        usual=np.array([baselines.get(lang, np.inf) for lang in models.languages]),
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add a ``language`` column predicted from the full text: ``best_language``, or ``und`` if ``rejected``.

    ``confidence`` is the best language's posterior probability, and ``cross_entropy`` is its bits per character.
    Null texts, texts without letters, and all texts if the identifier has no languages get ``und``, confidence 0 and
    a null cross-entropy. Ties go to the first language in sorted order. Duplicate rows get the same result, empty
    input gives empty output, and existing columns with the same names as the output columns are overwritten.
    """
    return annotate(
        docs, text_col, _IDENTIFICATION_SCHEMA, partial(_identify_batch, identifier)
    )


def _identify_batch(identifier: LanguageIdentifier, texts: list[bytes]) -> dict:
    models = identifier.models
    normalised = NormalisedTexts(texts, models.order)
    scorable = normalised.has_letter & bool(models.languages)
    predictions = np.full(len(texts), UNDETERMINED, object)
    bits_per_char = np.full(len(texts), None)
    confidence = np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    if scorable.any():
        entropies = models.cross_entropies(normalised)[scorable]
        lengths = normalised.counts[scorable]
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        odds = np.exp2(
            (min_entropy[:, None] - entropies)
            * lengths[:, None]
            / identifier.temperature
        )
        excess = (min_entropy - identifier.usual[best_idx]) * np.sqrt(
            np.minimum(lengths, STEADY_LENGTH)
        )
        predictions[scorable], bits_per_char[scorable] = (
            np.array(models.languages, object)[best_idx],
            min_entropy,
        )
        confidence[scorable], rejected[scorable] = (
            1 / odds.sum(axis=1),
            excess > identifier.tolerance,
        )
    verdict_cols = {
        "rejected": rejected,
        "language": np.where(rejected, UNDETERMINED, predictions),
    }
    return {
        "best_language": predictions,
        "confidence": confidence,
        "cross_entropy": bits_per_char,
        **verdict_cols,
    }


def _compute_entropies(models: CharModels, texts: list[bytes]) -> dict:
    normalised = NormalisedTexts(texts, models.order)
    entropies = to_list_array(
        models.cross_entropies(normalised).ravel(),
        np.full(len(texts), len(models.languages)),
    )
    return {"length": normalised.counts, "entropies": entropies}


def _calibrate(
    models: CharModels, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Choose the temperature that minimises log loss, and set the tolerance to a quantile of held-out excess entropy."""
    known_lang_docs = held_out.filter(F.col("lang").isin(models.languages))
    scored = annotate(
        known_lang_docs,
        "text",
        "length bigint, entropies array<double>",
        partial(_compute_entropies, models),
    )
    lang_idx = (
        F.array_position(
            F.lit(models.languages).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    true_lang_cols = alias_columns(number=lang_idx, own=F.get("entropies", lang_idx))
    scored = materialise(
        scored.filter("length > 0").select("length", "entropies", *true_lang_cols)
    )
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    medians = dict(
        scored.groupBy("number").agg(F.percentile(F.round("own", 2), 0.5)).collect()
    )
    if not medians:
        return LanguageIdentifier(models)

    baselines = [
        medians.get(lang_idx, np.inf) for lang_idx in range(len(models.languages))
    ]
    excess = (F.col("own") - F.get(F.lit(baselines), "number")) * F.sqrt(
        F.least("length", F.lit(STEADY_LENGTH))
    )
    # Clip the log odds so that a few mislabelled texts cannot dominate the choice of temperature.
    loss_sql = "avg(log2(aggregate(entropies, 0D, (odds, other) -> odds + pow(2, least((own - other) * length / {}, 20)))))"
    tolerance, *losses = scored.agg(
        F.percentile(F.ceil(excess * 10) / 10, 1 - false_rejection_rate),
        *[F.expr(loss_sql.format(temperature)) for temperature in TEMPERATURES],
    ).first()
    return LanguageIdentifier(
        models, TEMPERATURES[np.argmin(losses)], np.array(baselines), tolerance
    )
