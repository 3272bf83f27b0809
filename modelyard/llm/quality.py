"""Heuristic quality rules, run as a cascade that stops at a document's first failure.

A sample shows what each count costs and which documents each rule rejects. The rules are then ordered by rejections
per second, so that the dear counts are taken of as few documents as possible. The order changes the work and which
rule gets the blame, but never the verdict.
"""

import logging
import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import DEFAULT_SEED
from modelyard.llm.arrays import GOLDEN_RATIO_64, rolling_hashes
from modelyard.llm.texts import (
    Words,
    annotate,
    arrow_schema,
    iter_text_slices,
    utf8_bytes,
)

log = logging.getLogger(__name__)

# Takes UTF-8 texts and returns one integer for each. Its name is that of its column.
CountFunction = Callable[[Sequence[bytes]], np.ndarray]

REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_PROFILE_SCHEMA = "count string, seconds double, failed array<string>, documents bigint"


def _count_byte_occurrences(texts: Sequence[bytes], wanted: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, wanted)) for text in texts], np.int64
    )


def n_words(texts: Sequence[bytes]) -> np.ndarray:
    """Runs of anything but ASCII white space."""
    return Words(texts).counts


def word_chars(texts: Sequence[bytes]) -> np.ndarray:
    """Code points inside words."""
    return np.array(
        [
            len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        np.int64,
    )


def n_symbols(texts: Sequence[bytes]) -> np.ndarray:
    """Characters that are typical of markup, menus and spam."""
    return _count_byte_occurrences(texts, SYMBOLS)


def n_letters(texts: Sequence[bytes]) -> np.ndarray:
    """ASCII letters, and all code points beyond ASCII."""
    return _count_byte_occurrences(
        texts, string.ascii_letters.encode() + _LEADING_BYTES
    )


def n_capitals(texts: Sequence[bytes]) -> np.ndarray:
    """The letters A to Z."""
    return _count_byte_occurrences(texts, string.ascii_uppercase.encode())


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def n_dup_lines(texts: Sequence[bytes]) -> np.ndarray:
    """Lines that have a word and equal an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in map(_lines, texts)], np.int64
    )


def dup_line_chars(texts: Sequence[bytes]) -> np.ndarray:
    """Code points in the words of lines that equal an earlier line."""
    tallies = (Counter(_lines(text)) for text in texts)
    return word_chars(
        [
            b"".join(line * (times - 1) for line, times in tally.items())
            for tally in tallies
        ]
    )


def n_repeat_words(texts: Sequence[bytes]) -> np.ndarray:
    """Words inside a three-word window that occurs more than once in its text, the first occurrence included."""
    words = Words(texts)
    owners = words.owners()
    hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(owners[: len(hashes)] == owners[REPEAT_WINDOW - 1 :])
    keys = hashes[starts] + owners[starts].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    twins = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = starts[order[np.concatenate([twins, twins + 1])]]
    covered = np.zeros(len(owners), bool)
    covered[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(owners[covered], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``rejects``, given one array per count that it ``needs``, is true."""

    name: str
    needs: tuple[CountFunction, ...]
    rejects: Callable[..., np.ndarray]


TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive",
    (n_repeat_words, n_words),
    lambda repeated, words: 100 * repeated > 50 * words,
)
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols",
        (n_symbols, n_words),
        lambda symbols, words: 100 * symbols > 10 * words,
    ),
    Rule(
        "word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "repeated_lines",
        (dup_line_chars, word_chars),
        lambda repeated, chars: 100 * repeated > 30 * chars,
    ),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 100 * letters < 50 * chars,
    ),
    Rule(
        "shouting",
        (n_capitals, n_letters),
        lambda capitals, letters: 100 * capitals > 50 * letters,
    ),
)


@dataclass(frozen=True)
class Trial:
    """What a sample showed: the CPU ``seconds`` of each count, and how many documents failed each set of rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[CountFunction] = (),
    sample_rows: int = 2_000,
    text: str = "text",
) -> DataFrame:
    """Add ``kept``, the name of the rule that a document was ``rejected_by``, and a column per count to ``report``.

    The order of the rules is planned on about ``sample_rows`` documents; every whole text is judged. A null text
    is an empty one, and has no words. Repeated rows get the same verdict, an empty table stays empty, and columns
    with the names of the results are replaced.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, sample_rows, text), report)
    log.info("quality cascade: %s", [rule.name for rule in cascade])
    columns = [
        *(f"{count.__name__} bigint" for count in report),
        "kept boolean",
        "rejected_by string",
    ]
    return annotate(
        docs, text, ", ".join(columns), partial(run_cascade, cascade, report)
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int, text: str = "text"
) -> Trial:
    """Run every rule on a sample drawn from all partitions, timing the counts where they will run later."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(utf8_bytes(text)).sample(share, DEFAULT_SEED)
    tried = sample.mapInArrow(
        partial(_try_partition, rules, arrow_schema(_PROFILE_SCHEMA)), _PROFILE_SCHEMA
    )
    totals = (
        tried.groupBy("count", "failed")
        .agg(F.sum("seconds"), F.sum("documents"))
        .collect()
    )
    return Trial(
        {count: seconds for count, _, seconds, _ in totals if count},
        {frozenset(failed): documents for _, failed, _, documents in totals if failed},
    )


def order_rules(
    rules: Sequence[Rule], trial: Trial, known: Sequence[CountFunction] = ()
) -> list[Rule]:
    """Pick again and again the rule that rejects the most remaining documents per second of new counting.

    A count that is ``known`` anyway, or that an earlier rule has taken, costs nothing. Among rules that reject
    nothing more, the cheapest comes first.
    """
    taken, failures = {count.__name__ for count in known}, dict(trial.failures)
    waiting, cascade = list(rules), []

    def merit(rule: Rule) -> tuple[float, float]:
        cost = sum(
            trial.seconds.get(count.__name__, 0)
            for count in rule.needs
            if count.__name__ not in taken
        )
        rejected = sum(
            documents for failed, documents in failures.items() if rule.name in failed
        )
        return rejected / max(cost, 1e-9), -cost

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        cascade.append(best)
        taken.update(count.__name__ for count in best.needs)
        failures = {
            failed: documents
            for failed, documents in failures.items()
            if best.name not in failed
        }
    return cascade


def run_cascade(
    cascade: Sequence[Rule], report: Sequence[CountFunction], texts: list[bytes]
) -> dict[str, np.ndarray]:
    """Apply the rules in order. A count is taken once, and only of the texts that have passed so far."""
    reported = {count.__name__: count(texts) for count in report}
    known, passing = dict(reported), np.arange(len(texts))
    rejected_by = np.full(len(texts), None)
    for rule in cascade:
        for count in rule.needs:
            if count.__name__ not in known:
                known[count.__name__] = count([texts[row] for row in passing])
        rejected = rule.rejects(*[known[count.__name__] for count in rule.needs])
        rejected_by[passing[rejected]] = rule.name
        passing, known = passing[~rejected], {
            name: values[~rejected] for name, values in known.items()
        }
    return {**reported, "kept": np.equal(rejected_by, None), "rejected_by": rejected_by}


def _try_partition(
    rules: Sequence[Rule], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = {count.__name__: count for rule in rules for count in rule.needs}
    for texts in (texts for batch in batches for texts in iter_text_slices(batch[0])):
        values, rows = {}, []
        for name, count in counts.items():
            started = time.thread_time()
            values[name] = count(texts)
            rows.append({"count": name, "seconds": time.thread_time() - started})
        verdicts = [
            rule.rejects(*[values[count.__name__] for count in rule.needs])
            for rule in rules
        ]
        for outcome, documents in Counter(zip(*verdicts)).items():
            rows.append(
                {
                    "failed": [rule.name for rule, bad in zip(rules, outcome) if bad],
                    "documents": documents,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
