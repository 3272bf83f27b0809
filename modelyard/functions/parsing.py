"""Strict parsers for numbers in strings, CSV payloads and JSON. Malformed input returns null."""

from collections.abc import Callable
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column

# An ASCII number with optional sign, fraction and surrounding spaces. Limited to 308 integer digits to fit a double.
DECIMAL_PATTERN = r" *-?0*[0-9]{1,308}(?:\.[0-9]+)? *"
INTEGER_PATTERN = r" *-?[0-9]+ *"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal string as a double. Values such as ``1e3``, ``NaN`` and ``$1,200`` return null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def parse_integer(text: ColumnLike) -> Column:
    """Parse a string with no decimal point as a 32-bit integer."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("int"))


def parse_integer_part(text: ColumnLike) -> Column:
    """Parse a plain decimal's integer part, truncating the string to avoid rounding. 32-bit overflow returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def parse_csv_numbers(line: ColumnLike, count: int) -> Column:
    """Parse a line of exactly ``count`` comma-separated plain decimals into an array of doubles."""
    line = as_column(line)
    pattern = rf"\A{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN}){{{count - 1}}}\z"
    return F.when(line.rlike(pattern), F.split(line, ",").try_cast("array<double>"))


def parse_json_field(text: ColumnLike, path: str, data_type: str = "double") -> Column:
    """Extract the value at a dotted path in a JSON object. Malformed JSON or a type mismatch returns null."""
    *parent_keys, name = path.split(".")
    field_ddl = reduce(
        lambda acc, key: f"`{key}`: struct<{acc}>",
        reversed(parent_keys),
        f"`{name}`: {data_type}",
    )
    # Spark's parser ignores trailing content. Append a sentinel, which comes second only if the input is one value.
    with_sentinel = F.concat(F.lit("["), as_column(text), F.lit(',{"_is_end":true}]'))
    parsed = F.from_json(
        with_sentinel,
        f"array<struct<{field_ddl}, _is_end: boolean>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)["_is_end"],
            reduce(getitem, [*parent_keys, name], F.get(elements, 0)),
        )

    # Bind the result to a lambda argument so the JSON is parsed once even though it is referenced twice.
    return F.transform(F.array(parsed), extract_value)[0]


def filter_without_pushdown(
    value: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Select ``value`` and drop rows where it does not satisfy ``predicate``.

    A regular filter would be pushed below the projection and evaluate an expensive expression twice.
    """
    return F.explode(F.filter(F.array(value), predicate))
