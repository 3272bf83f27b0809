"""Check column expressions against hand-computed values. The malformed inputs are synthetic."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from modelyard.functions import draws, numeric, parsing, statistics, temporal, text


@pytest.fixture
def mapped(table):
    """Return a helper that evaluates an expression on column ``x`` and maps each input value to its result."""

    def evaluate(data_type, expression, cases):
        results = (
            table(f"x {data_type}", *[[value] for value in cases])
            .select(expression)
            .collect()
        )
        return {value: row[0] for value, row in zip(cases, results)}

    return evaluate


def test_parse_decimal_accepts_only_plain_decimals(mapped):
    cases = {" 12.50 ": 12.5, "-3": -3.0, "007": 7.0}
    cases |= dict.fromkeys(
        [
            "1e3",
            "NaN",
            "$1,200",
            "+1",
            ".5",
            "5.",
            "1\n",
            "\t1",
            "١٢",
            "1d",
            "9" * 400,
            "",
            None,
        ]
    )
    assert mapped("string", parsing.parse_decimal("x"), cases) == cases


def test_parse_integer_part_truncates_and_returns_null_on_overflow(mapped):
    cases = {
        "3.99": 3,
        "-0.5": 0,
        " 2147483647.9 ": 2147483647,
        "2147483648": None,
        "10.99999999999999999999": 10,
    }
    assert mapped("string", parsing.parse_integer_part("x"), cases) == cases


def test_parse_csv_numbers_requires_exact_field_count(mapped):
    cases = {
        "1, 2.5 ,-3": [1.0, 2.5, -3.0],
        **dict.fromkeys(["1,2", "1,2,3,4", ",2,3", "1;2;3", "a,b,c", "", None]),
    }
    assert mapped("string", parsing.parse_csv_numbers("x", 3), cases) == cases


def test_parse_json_field_accepts_only_well_formed_objects(mapped):
    cases = {
        ' {"a": {"b": 1}, "v": [1, null, 2e1]} ': [1.0, None, 20.0],
        '{"v": []}': [],
    }
    wrong_types = [
        f'{{"v": {value}}}'
        for value in ('["1"]', '[1, "NaN"]', '[1, ""]', "[true]", "[[1]]", '"[1]"')
    ]
    malformed = [
        '{"v": [1]',
        '{"v": [1]} x',
        '{"v": [1]}}',
        "{'v': [1]}",
        '{"v": [NaN]}',
        '{"v": [1], "w": nope}',
        "",
    ]
    cases |= dict.fromkeys(
        [
            *wrong_types,
            *malformed,
            '[{"v": [1]}]',
            '{"V": [1]}',
            '{"v": [1], "w": [',
            None,
        ]
    )
    assert (
        mapped("string", parsing.parse_json_field("x", "v", "array<double>"), cases)
        == cases
    )


def test_nested_json_field_is_null_unless_numeric(mapped):
    cases = {'{"a": {"b": 0.85}, "c": "x"}': 0.85, '{"a": {"b": 3}}': 3.0}
    cases |= dict.fromkeys(
        ['{"a": {"b": "1"}}', '{"a": {"b": true}}', '{"a": 1}', None]
    )
    cases['{"a": {"b": 1}, "c": {"d": NaN}}'] = None
    assert mapped("string", parsing.parse_json_field("x", "a.b"), cases) == cases


def test_bins_are_right_closed(mapped):
    cases = {
        0.0: None,
        12.0: "low",
        12.5: "middle",
        24.0: "middle",
        73.0: "high",
        None: None,
    }
    assert (
        mapped(
            "double",
            numeric.right_closed_bins("x", [0, 12, 24], ["low", "middle", "high"]),
            cases,
        )
        == cases
    )


def test_bands_are_left_closed(mapped):
    cases = {-10: None, 0: 1, 49: 1, 50: 2, 300: 2}
    assert (
        mapped("int", numeric.band_lookup("x", {1: (0, 50), 2: (50, math.inf)}), cases)
        == cases
    )


def test_clip_preserves_nulls(mapped):
    cases = {-1: 0, 5: 5, 11: 10, None: None}
    assert mapped("int", numeric.clip("x", 0, 10), cases) == cases


def test_normalise_whitespace_preserves_non_breaking_spaces(mapped):
    cases = {
        " a \t\r\n b ": "a b",
        "a\N{NO-BREAK SPACE}": "a\N{NO-BREAK SPACE}",
        " \n": None,
        None: None,
    }
    assert mapped("string", text.normalise_whitespace("x"), cases) == cases


def test_extracts_parent_folder_and_base_name(mapped):
    cases = {"a/b/c.csv": ["a/b", "c.csv"], "c.csv": ["", "c.csv"], "a/": ["a", ""]}
    assert (
        mapped("string", F.array(text.parent_folder("x"), text.base_name("x")), cases)
        == cases
    )


def test_escape_path_changes_only_unsafe_paths_and_round_trips(mapped):
    cases = {
        "a b/c+d%20.csv": "a b/c+d%20.csv",
        "../x": "~..%2Fx~",
        "_a*": "~_a%2A~",
        "a.gz": "~a.gz~",
        "~": "~%7E~",
    }
    assert mapped("string", text.escape_path("x"), cases) == cases
    assert list(
        mapped("string", text.unescape_path("x"), cases.values()).values()
    ) == list(cases)


def test_p_values_match_published_tables(mapped):
    cases = {0.1: 1.0, 0.5**0.5: 0.699374, 1.3581: 0.05, 9.0: 0.0}
    assert mapped("double", statistics.kolmogorov_p_value("x"), cases) == pytest.approx(
        cases, abs=1e-6
    )
    cases = {1.829182: 0.767139, 9.487729: 0.05, 500.0: 0.0}
    assert mapped(
        "double", statistics.chi_square_p_value("x", F.lit(4)), cases
    ) == pytest.approx(cases, abs=1e-6)


def test_constant_column_has_exactly_zero_stddev(table):
    constant_df = table("x double", *[[0.1]] * 7).repartition(3)
    assert tuple(
        constant_df.agg(statistics.mean("x"), statistics.deviation("x")).first()
    ) == (0.1, 0.0)


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(table):
    dst_gap_time = datetime(2024, 3, 10, 2, 37, 1, 250_001)
    result_df = table("x timestamp_ntz", [dst_gap_time]).select(
        temporal.period_start("x", temporal.HOUR),
        temporal.from_instant(temporal.as_instant("x")),
        F.unix_micros(temporal.as_instant("x")),
        temporal.seconds_between(
            temporal.timestamp_literal(
                datetime(2024, 3, 10, 2, tzinfo=timezone(timedelta(hours=1)))
            ),
            "x",
        ),
        temporal.format_iso_seconds("x"),
    )
    micros = round(dst_gap_time.replace(tzinfo=UTC).timestamp() * 1e6)
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2),
        dst_gap_time,
        micros,
        5821.250001,
        "2024-03-10T02:37:01Z",
    )


def test_weighted_choice_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        draws.weighted_choice("x", {"a": 1.2, "b": -0.2})
