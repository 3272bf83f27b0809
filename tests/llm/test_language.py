"""Tests for character n-gram models against reference Kneser-Ney, and language identification on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm.char_models import ALPHABET_SIZE, count_ngrams, estimate_models
from modelyard.llm.language import (
    LanguageSettings,
    identify_languages,
    train_identifier,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import SYLLABLES, generate_text

LANGUAGES = {
    "one": SYLLABLES,
    "two": "ka lo zü schrä ö tu min".split(),
    "three": "да ро ми ще ну".split(),
}


def to_code_points(ngrams: list[str]) -> np.ndarray:
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def plain_probability(counts: dict[int, Counter], ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    ngram_counts = counts[len(ngram)]
    backoff_prob = plain_probability(counts, ngram[1:])
    count_of_counts = Counter(ngram_counts.values())
    context_counts = [
        count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
    ]
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 3
    )
    return (
        (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


@pytest.fixture(scope="module")
def identifier(documents):
    rng = random.Random(2)
    labels = rng.choices(list(LANGUAGES), k=1_500)
    texts = [
        generate_text(rng, rng.randrange(3, 120), LANGUAGES[label]) for label in labels
    ]
    return train_identifier(
        documents([*texts, None, "unlabelled"], lang=[*labels, "one", None])
    )


@pytest.mark.parametrize("max_entries", [10_000, 60])
def test_probabilities_match_kneser_ney_and_sum_to_one_even_when_pruned(
    documents, chance, max_entries
):
    texts = [generate_text(chance, 12) for _ in range(6)]
    train_df = documents(texts).selectExpr(
        "'one' as lang", "false as part", "binary(text) as text"
    )
    models = estimate_models(count_ngrams(train_df, 3), 3, max_entries)
    assert (
        sum(len(prob_table.hashes) - 1 for [(prob_table, _)] in models.levels)
        <= max_entries
    )
    for context in ("ka", " s", "qa", "qq"):
        continuations = np.column_stack(
            [
                np.tile(to_code_points([context]), (ALPHABET_SIZE, 1)),
                np.arange(ALPHABET_SIZE, dtype=np.uint32),
            ]
        )
        assert models.probabilities(continuations).sum() == pytest.approx(1, abs=1e-5)

    if max_entries > 1_000:
        counts = {
            3: Counter(
                f"  {text} "[i : i + 3] for text in texts for i in range(len(text) + 1)
            )
        }
        for length in (2, 1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        ngrams = [*counts[3], "kaq", "qka", "qqa", "ooo"]
        expected = [plain_probability(counts, ngram) for ngram in ngrams]
        assert models.probabilities(to_code_points(ngrams))[0] == pytest.approx(
            expected, rel=1e-5
        )


def test_identifies_known_languages_and_rejects_unknown(documents, identifier, chance):
    syllables_by_lang = {**LANGUAGES, "und": "xi qua bef wy joz ph".split()}
    labels = chance.choices(list(syllables_by_lang), k=800)
    docs_df = documents(
        [
            generate_text(
                chance, chance.randrange(8, 200), syllables_by_lang[label]
            ).title()
            for label in labels
        ],
        lang=labels,
    )
    predictions_pdf = identify_languages(docs_df, identifier).toPandas()
    known_pdf = predictions_pdf[predictions_pdf.lang != "und"]
    assert (
        known_pdf.best_language == known_pdf.lang
    ).all() and known_pdf.confidence.min() > 0.9
    assert (
        known_pdf.rejected.mean() < 0.05
        and (predictions_pdf[predictions_pdf.lang == "und"].language == "und").all()
    )


def test_prediction_uses_full_text(documents, identifier, chance):
    text = f"{generate_text(chance, 5_000, LANGUAGES['two'])} {generate_text(chance, 400_000)}"
    assert (
        identify_languages(documents([text]), identifier).first().best_language == "one"
    )


def test_texts_without_letters_are_undetermined(documents, identifier, odd):
    predictions = identify_languages(documents(odd), identifier).collect()
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (
            row.best_language != "und",
            row.confidence > 0,
            row.cross_entropy is not None,
        ) == (has_letter,) * 3


def test_handles_empty_input_duplicates_ties_and_column_collisions(
    documents, identifier
):
    assert identify_languages(documents([]), identifier).count() == 0
    docs_df = documents(["same"] * 2, ids=[None, None], lang=["b", "a"])
    docs_df = docs_df.withColumns({"part": F.lit(1), "language": F.lit(2)})
    untrained_model, tied_model = (
        train_identifier(df, LanguageSettings(calibration_share=0))
        for df in (docs_df.limit(0), docs_df)
    )
    assert_same_rows(
        identify_languages(docs_df, untrained_model).select("language", "confidence"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(
        identify_languages(docs_df, tied_model).select("language", "confidence"),
        [("a", 0.5)] * 2,
    )
