"""Schema and data quality validation of source data before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.churn import CHURN_RULES
from modelyard.functions.columns import alias_columns
from modelyard.operators.quality import (
    check_rules,
    list_violations,
    diff_schema,
    check_text_conformance,
)
from modelyard.session import materialise, resolve_work_folder
from modelyard.sources import files
from modelyard.sources.formats import to_schema, write_folder
from modelyard.sources.tables import SCHEMAS, read_with_inferred_schema, read_table

__all__ = ["raw_schema_conformance", "churn_quality_report", "offending_values"]

# Expected columns in the raw sales data, and the type that their string values should parse as.
EXPECTED_SALES_COLUMNS = {
    "price": "decimal",
    "bedrooms": "integer",
    "bathrooms": "decimal",
    "sqft_living": "integer",
    "sqft_lot": "integer",
    "floors": "integer",
    "yr_built": "integer",
    "yr_renovated": "integer",
    "zipcode": "zip",
}


def raw_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw sales data against its expected columns, data types and string lengths.

    Type conversion silently turns malformed numbers into nulls. This report counts them per column before
    conversion, and shows which columns are ``missing`` or ``extra``.
    """
    return check_text_conformance(
        read_with_inferred_schema(spark, data_dir, "home_sales"), EXPECTED_SALES_COLUMNS
    )


def churn_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each subscriber extract against the data quality rules and score its readiness for training.

    Writes ``schema.json`` and, under ``extracts``, one JSON report per extract with the issues to fix first.
    """
    output_dir = resolve_work_folder(spark, "quality", output)
    subscribers = read_with_inferred_schema(spark, data_dir, "subscribers")
    schema_diff = diff_schema(subscribers, to_schema(SCHEMAS["subscribers"]))
    files.write_report(spark, f"{output_dir}/schema.json", **schema_diff)

    rule_results = materialise(
        check_rules(subscribers, CHURN_RULES, "extract_date", "row_id")
    )
    detail_fields = "rule, column_name, measure, is_issue, q1, q3, lower_bound, upper_bound, outlier_pct"
    report_exprs = alias_columns(
        created_at=F.current_timestamp(),
        shape=f"named_struct('rows', row_count, 'columns', {len(subscribers.columns)})",
        to_fix="sort_array(collect_list(if(is_issue, concat(rule, ': ', column_name), null)))",
        findings=f"sort_array(collect_list(struct({detail_fields})))",
    )
    reports = (
        rule_results.groupBy("extract_date", "row_count", "score", "tier")
        .agg(*report_exprs)
        .drop("row_count")
    )
    write_folder(
        reports, f"{output_dir}/extracts", "json", partition_by=["extract_date"]
    )
    return rule_results.select(
        "extract_date", "rule", "column_name", "measure", "is_issue", "score", "tier"
    )


def offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every subscriber value that violates a range or category rule.

    The quality report only counts violations; this lists them so they can be corrected. A high ``occurrences``
    count suggests a placeholder value or a systematic error rather than a typo.
    """
    return list_violations(
        read_table(spark, data_dir, "subscribers"), CHURN_RULES, "row_id"
    )
