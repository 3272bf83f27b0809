"""Data cleaning: deduplication, sparse column removal, range checks, text standardisation and PII masking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike
from modelyard.functions.numeric import clip, flag
from modelyard.functions.text import normalise_whitespace
from modelyard.operators.ordering import get_latest_per_key
from modelyard.operators.profiling import count_nulls
from modelyard.operators.reshape import columns_except

OUT_OF_RANGE_STRATEGIES = ("clip", "flag", "remove")

# PII rules in masking order: (count column, placeholder, regex, substring present in every match).
# The email regex is anchored to the start of a word to avoid rescanning long words.
PII_PATTERNS = (
    (
        "emails",
        "[EMAIL]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    ("secrets", "[KEY]", r"[0-9a-f]{32,}", ""),
    ("cards", "[CARD]", r"[0-9](?<![0-9]{2})[0-9]{12,18}+(?![0-9])", ""),
    ("phones", "[PHONE]", r"(?:\+[0-9]{1,3} )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}", ") "),
)


def once_each(df: DataFrame, keys: Sequence[str], *columns: ColumnLike) -> DataFrame:
    """Select ``keys`` and ``columns`` and deduplicate, assuming rows with the same keys are exact duplicates.

    Grouping by all selected columns lets Spark use hash aggregation, which removes duplicates before the shuffle.
    """
    return df.select(*keys, *columns).distinct()


def deduplicate_rows(df: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate rows that differ only in ``row_id``, keeping the lowest ID. Nulls compare as equal."""
    return (
        df.groupBy(*columns_except(df, row_id))
        .agg(F.min(row_id).alias(row_id))
        .select(*df.columns)
    )


def get_latest_rows(
    df: DataFrame, key: str, order_by: Sequence[str], row_id: str
) -> DataFrame:
    """Return the latest row per key (ties: highest ``row_id``), with counts of ``copies`` and distinct ``versions``."""
    versions = df.groupBy(*columns_except(df, row_id)).agg(
        F.max(row_id).alias(row_id), F.count("*").alias("_copies")
    )
    counts = [F.sum("_copies").alias("copies"), F.count("*").alias("versions")]
    return get_latest_per_key(versions, [key], [*order_by, row_id], *counts).select(
        *df.columns, "copies", "versions"
    )


def drop_sparse(df: DataFrame, max_null_pct: float) -> DataFrame:
    """Drop columns whose null percentage exceeds ``max_null_pct``, then drop rows that still contain a null."""
    row_count, null_counts = count_nulls(df)
    return df.drop(
        *[
            name
            for name, count in null_counts.items()
            if 100 * count > max_null_pct * row_count
        ]
    ).dropna()


def handle_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]], strategy: str
) -> DataFrame:
    """List each row's out-of-range columns in ``flagged_columns`` and apply ``strategy``.

    ``flag`` leaves the values unchanged, ``clip`` clamps them to the nearest bound and ``remove`` drops their rows.
    """
    if strategy not in OUT_OF_RANGE_STRATEGIES:
        raise ValueError(
            f"remedy must be one of {OUT_OF_RANGE_STRATEGIES}, not {strategy!r}"
        )
    violations = [
        F.when(~F.col(name).between(low, high), name)
        for name, (low, high) in ranges.items()
    ]
    flagged = df.withColumn("flagged_columns", F.concat_ws(",", *violations))
    if strategy == "clip":
        return flagged.withColumns(
            {name: clip(name, low, high) for name, (low, high) in ranges.items()}
        )
    return flagged.filter("flagged_columns = ''") if strategy == "remove" else flagged


def standardise_text(
    df: DataFrame, upper: Sequence[str] = (), lower: Sequence[str] = ()
) -> DataFrame:
    """Normalise whitespace and case in the given columns, and count each row's modified values in ``changed``."""
    normalised = {name: F.upper(normalise_whitespace(name)) for name in upper}
    normalised |= {name: F.lower(normalise_whitespace(name)) for name in lower}
    with_normalised = df.withColumns(
        {f"_standard_{name}": value for name, value in normalised.items()}
    )
    changed_count = sum(
        flag(~F.col(name).eqNullSafe(F.col(f"_standard_{name}"))) for name in normalised
    )
    columns = [
        F.col(f"_standard_{name}").alias(name) if name in normalised else name
        for name in df.columns
    ]
    return with_normalised.select(*columns, changed_count.alias("changed"))


def mask_personal_data(df: DataFrame, column: str) -> DataFrame:
    """Mask emails, secret keys, card numbers and phone numbers in a column, and count each PII type per row."""
    text = F.col(column)
    for count_col, placeholder, pattern, substring in PII_PATTERNS:
        df = df.withColumn(
            count_col,
            F.when(
                text.contains(substring), F.regexp_count(text, F.lit(pattern))
            ).otherwise(0),
        )
        masked = F.regexp_replace(text, pattern, placeholder)
        df = df.withColumn(column, F.when(F.col(count_col) > 0, masked).otherwise(text))
    return df
