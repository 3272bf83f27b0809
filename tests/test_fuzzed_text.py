"""Fuzz the optimised text expressions against Python reference implementations. All text is synthetic."""

import json
import random
import re

from modelyard.functions import parsing
from modelyard.operators.cleaning import mask_personal_data
from tests.comparing import assert_same_rows

REFERENCE_PATTERNS = {
    "[EMAIL]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "[KEY]": r"[0-9a-f]{32,}",
    "[CARD]": r"(?<![0-9])[0-9]{13,19}(?![0-9])",
    "[PHONE]": r"(\+[0-9]{1,3} )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}",
}


def masked(text: str) -> tuple:
    counts = []
    for placeholder, pattern in REFERENCE_PATTERNS.items():
        text, count = re.subn(pattern, placeholder, text)
        counts.append(count)
    return text, *counts


def fuzz_document(document: str, count: int) -> list[str]:
    """Generate ``count`` distinct variants of a document using random deletions, replacements and insertions."""
    rng, variants = random.Random(4), set()
    fragments = [
        *'{}[]",:.-+0 \n\\',
        "",
        "",
        "null",
        "true",
        '"x"',
        "NaN",
        '"NaN"',
        "}]",
        ',"b":1',
        '},{"a":',
    ]
    while len(variants) < count:
        text = document
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(fragments)
                + text[start + rng.choice([0, 0, 1, 3, 99]) :]
            )
        variants.add(text)
    return sorted(variants)


def reference_json_value(text: str, *path: str) -> object:
    """Return the value at a JSON path, with numbers as floats, or None for a missing path or invalid JSON."""
    try:
        value = json.loads(text, parse_int=float, parse_constant=int)
    except ValueError:
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def test_pii_masking_matches_reference(table):
    rng = random.Random(1)
    fragments = [
        *"@.+-_ \né1z",
        "a@b.c",
        "x.y",
        "1234567",
        "abcdef0123456789",
        "(555) 555-0100",
        "+44 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    assert_same_rows(
        mask_personal_data(table("text string", *zip(texts)), "text"),
        map(masked, texts),
    )


def test_json_numeric_array_parsing_matches_reference(table):
    def build_expected_row(text):
        value = reference_json_value(text, "v")
        is_valid = isinstance(value, list) and all(
            item is None or isinstance(item, float) for item in value
        )
        return text, value if is_valid else None

    texts = fuzz_document('{"a": {"n": [1]}, "v": [12, -3.5, null], "z": "t"}', 8_000)
    result_df = table("text string", *zip(texts)).select(
        "text", parsing.parse_json_field("text", "v", "array<double>")
    )
    assert_same_rows(result_df, map(build_expected_row, texts))


def test_nested_json_number_parsing_matches_reference(table):
    def build_expected_row(text):
        value = reference_json_value(text, "m", "x")
        return text, value if isinstance(value, float) else None

    texts = fuzz_document('{"m": {"w": [1], "x": 10.25}, "z": "t"}', 8_000)
    parsed_col = parsing.parse_json_field("text", "m.x")
    assert_same_rows(
        table("text string", *zip(texts)).select("text", parsed_col),
        map(build_expected_row, texts),
    )
