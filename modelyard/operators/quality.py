"""Schema validation and rule-based data quality checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import label_by_threshold
from modelyard.functions.parsing import parse_decimal, parse_integer
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import group_size, with_window_measures
from modelyard.operators.profiling import iqr_bounds
from modelyard.operators.quantiles import QUARTILES, aggregate_with_percentiles
from modelyard.operators.reshape import (
    to_numeric_columns,
    columns_except,
    melt,
    melt_numbers,
    validate_required_columns,
    stack_rows,
    text_columns,
    union_all,
)
from modelyard.session import materialise
from modelyard.sources.literals import create_literal_df

POINTS_PER_ISSUE = 10
# Exclusive upper bound of each tier. Scores at or above the last threshold are "excellent".
TIER_THRESHOLDS = {"poor": 70, "acceptable": 90}

# Predicates that check whether a raw string conforms to an expected type.
TEXT_TYPE_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "decimal": lambda text: parse_decimal(text).isNotNull(),
    "integer": lambda text: parse_integer(text).isNotNull(),
    "zip": lambda text: F.length(text) == 5,
}


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules for a table. Range and length bounds are inclusive, and categories must match exactly."""

    key: str
    ranges: Mapping[str, tuple[float, float]]
    categories: Mapping[str, Sequence[str]]
    lengths: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    max_null_pct: float = 20

    @property
    def columns(self) -> list[str]:
        """All columns referenced by the rules."""
        return list(
            dict.fromkeys([self.key, *self.categories, *self.ranges, *self.lengths])
        )


def diff_schema(df: DataFrame, expected: StructType) -> dict:
    """Return the ``missing``, ``extra`` and ``mistyped`` columns relative to the expected schema."""
    expected_types = {
        column.name: column.dataType.simpleString() for column in expected
    }
    actual_types = dict(df.dtypes)
    return {
        "missing": [name for name in expected_types if name not in actual_types],
        "extra": [name for name in actual_types if name not in expected_types],
        "mistyped": {
            name: {"expected": dtype, "actual": actual_types[name]}
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        },
    }


def check_text_conformance(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Report each expected or actual column's ``presence`` and conformance to its type in ``TEXT_TYPE_VALIDATORS``."""
    present = [name for name in expected if name in df.columns]
    presence_rows = [
        (name, "present" if name in present else "missing", text_type)
        for name, text_type in expected.items()
    ]
    presence_rows += [
        (name, "extra", None) for name in df.columns if name not in expected
    ]
    presence_df = create_literal_df(
        df.sparkSession,
        presence_rows,
        "column_name string, presence string, expected_type string",
    )

    def build_check(name: str) -> tuple[Column, ...]:
        text = (F.col(name) if name in present else F.lit(None)).cast("string")
        return F.lit(name), F.length(text), TEXT_TYPE_VALIDATORS[expected[name]](text)

    checked = df.select(
        stack_rows(
            [build_check(name) for name in expected],
            "column_name",
            "length",
            "conforms",
        )
    )
    aggregates = alias_columns(
        non_null="count(length)",
        conforming="count_if(conforms)",
        min_length="min(length)",
        max_length="max(length)",
    )
    stats = checked.groupBy("column_name").agg(*aggregates)
    return presence_df.join(stats, "column_name", "left").selectExpr(
        *presence_df.columns,
        "if(presence = 'present', coalesce(non_null, 0), null) as non_null",
        "if(presence = 'present', coalesce(conforming, 0), null) as conforming",
        "try_divide(conforming, non_null) as conforming_share",
        "min_length",
        "max_length",
    )


def check_rules(
    df: DataFrame, rules: QualityRules, batch_key: str, row_id: str
) -> DataFrame:
    """Evaluate the rules for each batch, returning one row per value of ``batch_key``, ``rule`` and ``column_name``.

    Each row has a ``measure`` and ``is_issue``, plus its batch's ``row_count``, ``score`` and ``tier``. Outlier
    results also include their quartiles and bounds. Duplicates are counted but do not affect the score.
    """
    validate_required_columns(df, [batch_key, row_id, *rules.columns])
    findings = union_all(
        _check_value_rules(df, rules, batch_key),
        _check_duplicates(df, rules.key, batch_key, row_id),
    )
    # Window partitions are small: one row per rule and column.
    batch_window = Window.partitionBy(batch_key)
    score = F.greatest(
        100 - POINTS_PER_ISSUE * F.count_if("is_issue").over(batch_window), F.lit(0)
    ).cast("int")
    scored = findings.withColumns(
        {"row_count": F.max("row_count").over(batch_window), "score": score}
    )
    return scored.withColumn(
        "tier", label_by_threshold("score", TIER_THRESHOLDS, "excellent")
    )


def _check_value_rules(df: DataFrame, rules: QualityRules, batch_key: str) -> DataFrame:
    """Evaluate all value-level rules in a single aggregation."""
    numeric_exprs = to_numeric_columns(df, rules.ranges)
    checks = [
        *[
            ("type", name, F.isnotnull(name) & numeric_exprs[name].isNull())
            for name in text_columns(df)
            if name in numeric_exprs
        ],
        *[
            ("range", name, ~numeric_exprs[name].between(*bounds))
            for name, bounds in rules.ranges.items()
        ],
        *[
            ("category", name, ~F.col(name).isin(*allowed))
            for name, allowed in rules.categories.items()
        ],
        *[
            ("length", name, ~F.length(name).between(*bounds))
            for name, bounds in rules.lengths.items()
        ],
    ]
    measures = [
        (rule, name, F.count_if(is_violation), 0) for rule, name, is_violation in checks
    ]
    for name in rules.columns:
        measures.append(
            (
                "missing",
                name,
                100 * F.count_if(F.isnull(name)) / F.count("*"),
                rules.max_null_pct,
            )
        )
    for name, number in numeric_exprs.items():
        column_bounds = F.col("fences")[name]
        measures.append(
            (
                "outlier",
                name,
                F.count_if(
                    ~number.between(
                        column_bounds["lower_bound"], column_bounds["upper_bound"]
                    )
                ),
                0,
            )
        )

    def build_finding(rule: str, name: str, value: Column, threshold: float) -> Column:
        fields = alias_columns(
            rule=F.lit(rule),
            column_name=F.lit(name),
            measure=value.cast("double"),
            is_issue=value > threshold,
        )
        outlier_pct = (
            F.try_divide(100 * value, F.count(numeric_exprs[name]))
            if rule == "outlier"
            else F.lit(None)
        )
        return F.struct(*fields, outlier_pct.cast("double").alias("outlier_pct"))

    bounds_df = materialise(_compute_iqr_bounds(df, rules, batch_key))
    aggregates = alias_columns(
        row_count="count(*)",
        findings=F.array(*[build_finding(*measure) for measure in measures]),
    )
    checked = (
        lookup_join(df, bounds_df, [batch_key])
        .groupBy(batch_key)
        .agg(*aggregates)
        .join(bounds_df, batch_key, "left")
    )
    exploded = checked.select(batch_key, "row_count", "fences", F.inline("findings"))
    outlier_bounds = F.expr("if(rule = 'outlier', fences[column_name], null)")
    return (
        exploded.withColumn("fences", outlier_bounds)
        .select("*", "fences.*")
        .drop("fences")
    )


def _compute_iqr_bounds(
    df: DataFrame, rules: QualityRules, batch_key: str
) -> DataFrame:
    """For each batch, compute a map from numeric column name to its quartiles and outlier bounds."""
    lower, upper = iqr_bounds()
    values = melt_numbers(df, rules.ranges, [batch_key], "column_name")
    entry = F.struct(
        "column_name",
        F.struct("q1", "q3", *alias_columns(lower_bound=lower, upper_bound=upper)),
    )
    quartiles = aggregate_with_percentiles(
        values, [batch_key, "column_name"], {"value": QUARTILES}
    )
    return quartiles.groupBy(batch_key).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def _check_duplicates(
    df: DataFrame, key: str, batch_key: str, row_id: str
) -> DataFrame:
    """Count duplicate rows and duplicate keys, excluding first occurrences.

    Key counts are derived from the distinct rows, so both are computed in a single pass.
    """
    row_counts = df.groupBy(*columns_except(df, row_id)).agg(
        F.count("*").alias("_copies")
    )
    key_counts = row_counts.groupBy(batch_key, key).agg(
        *alias_columns(_copies="sum(_copies)", _versions="count(*)")
    )
    duplicate_counts = key_counts.groupBy(batch_key).agg(
        *alias_columns(_keys="sum(_copies - 1)", _rows="sum(_copies - _versions)")
    )
    finding = alias_columns(
        rule="'duplicate'", measure="double(value)", is_issue="false"
    )
    return melt(
        duplicate_counts, {key: "_keys", "*": "_rows"}, [batch_key], "column_name"
    ).select(batch_key, "column_name", *finding)


def list_violations(df: DataFrame, rules: QualityRules, row_id: str) -> DataFrame:
    """Return every value that violates a range or category rule, with its number of ``occurrences`` in that column."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    checks = [
        (
            F.lit(name),
            F.lit("range"),
            F.when(~number.between(*rules.ranges[name]), number),
            null_string,
        )
        for name, number in to_numeric_columns(df, rules.ranges).items()
    ]
    checks += [
        (
            F.lit(name),
            F.lit("category"),
            null_double,
            F.when(~F.col(name).isin(*allowed), F.col(name)),
        )
        for name, allowed in rules.categories.items()
    ]
    checked = df.select(
        row_id,
        rules.key,
        stack_rows(checks, "column_name", "rule", "number_value", "text_value"),
    )
    violations = materialise(
        checked.filter("number_value is not null or text_value is not null")
    )
    with_counts = with_window_measures(
        violations,
        ["column_name", "number_value", "text_value"],
        [row_id],
        occurrences=group_size(),
    )
    return with_counts.select(
        row_id,
        "column_name",
        rules.key,
        "rule",
        "number_value",
        "text_value",
        "occurrences",
    )
