"""Synthetic text generators."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tu sha vel do pri nu ste gor".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(rng, count, syllables))


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with words randomly replaced, deleted or inserted."""
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def make_edge_case_texts() -> list[str | None]:
    """Return edge cases: nulls, blanks, repeated content, unusual characters and texts longer than any slice."""
    rng = random.Random(1)
    return [
        *[
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "a",
            "A",
            "a b",
            "a  B\n",
            "12 345 ... !!!",
        ],
        *[
            "x\x00y \x1c z\x85w \xa0",
            "ÄÖÜ äöü İ ß ΣΑΣ 漢字 😀 e\u0301",
            "same line\n\nsame line\n \n \nsame line \n",
        ],
        *[
            "w" * 33 + " " + "w" * 32 + "v " + "w" * 33,
            "z" * 70_000,
            "again " * 5_000,
            generate_text(rng, 330_000),
        ],
    ]
