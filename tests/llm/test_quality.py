"""Tests for the quality rule cascade against pure-Python reference counts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from modelyard.llm import quality
from modelyard.llm.jobs import BASE_COUNTS
from modelyard.llm.quality import (
    PROSE_RULES,
    Rule,
    Trial,
    judge_quality,
    order_rules,
    run_cascade,
    profile_rules,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, words


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(documents, odd, chance):
    texts = odd + [
        "".join(chance.choices("ab#é \n\r", k=chance.randrange(60))) for _ in range(300)
    ]
    verdicts_df = judge_quality(documents(texts), report=BASE_COUNTS)
    counts_df = verdicts_df.select(
        "doc_id", *[count_fn.__name__ for count_fn in BASE_COUNTS]
    )
    assert_same_rows(
        counts_df,
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_its_violation_and_clean_prose_passes(documents, chance):
    # Synthetic texts keyed by the rule they deliberately violate (None for clean text).
    texts = {
        None: generate_text(chance, 50),
        "too_short": generate_text(chance, 49),
        "repetitive": "buy it now " * 30,
        "symbols": " | ".join(words(chance, 60)),
        "word_length": " ".join("".join(words(chance, 5)) for _ in range(60)),
        "repeated_lines": "\n".join(
            f"{generate_text(chance, 4)}\nSubscribe-to-our-newsletter"
            for _ in range(20)
        ),
        "few_letters": " ".join(str(chance.randrange(10**6)) for _ in range(60)),
        "shouting": generate_text(chance, 60).upper(),
    }
    verdicts_df = judge_quality(documents(texts.values())).select(
        "text", "rejected_by", "kept"
    )
    assert_same_rows(
        verdicts_df, [(text, rule, rule is None) for rule, text in texts.items()]
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    cheap = Rule("cheap", (quality.n_words,), np.isnan)
    expensive = Rule("dear", (quality.n_repeat_words,), np.isnan)
    redundant = Rule("twin", (quality.n_symbols,), np.isnan)
    free = Rule("free", (quality.n_words,), np.isnan)
    failures = {
        frozenset(["cheap", "twin"]): 40,
        frozenset(["dear"]): 100,
        frozenset(["free"]): 1,
    }
    profile = Trial(
        {"n_words": 1.0, "n_symbols": 2.0, "n_repeat_words": 10.0}, failures
    )
    assert order_rules([expensive, redundant, free, cheap], profile) == [
        cheap,
        free,
        expensive,
        redundant,
    ]
    assert (
        order_rules(
            [expensive, redundant, free, cheap], profile, known=[quality.n_repeat_words]
        )[0]
        == expensive
    )


def test_profiling_measures_cost_and_selectivity(documents, chance):
    profile = profile_rules(
        documents(["tiny"] * 30 + [generate_text(chance, 3_000) for _ in range(60)]),
        PROSE_RULES,
        1_000,
    )
    assert profile.failures == {frozenset(["too_short"]): 30}
    assert profile.seconds["n_repeat_words"] > profile.seconds["n_symbols"] > 0


def test_cascade_short_circuits_on_rejection():
    seen = []

    def spy(texts):
        seen.extend(texts)
        return np.zeros(len(texts))

    verdicts = run_cascade(
        [quality.TOO_SHORT, Rule("later", (spy,), np.isnan)],
        [],
        [b"short", b"word " * 50],
    )
    assert seen == [b"word " * 50] and verdicts["kept"].tolist() == [False, True]


def test_verdicts_are_independent_of_rule_order(odd, chance):
    texts = [(text or "").encode() for text in odd]
    verdicts = {
        tuple(run_cascade(chance.sample(PROSE_RULES, 7), [], texts)["kept"])
        for _ in range(4)
    }
    assert len(verdicts) == 1


def test_handles_empty_input_duplicates_and_column_collisions(documents):
    assert judge_quality(documents([])).count() == 0
    docs_df = documents([None, None], ids=[None, None]).withColumns(
        {"kept": F.lit("mine"), "other": F.lit(1)}
    )
    assert_same_rows(judge_quality(docs_df).select("kept", "other"), [(False, 1)] * 2)
