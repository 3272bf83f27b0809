"""URL filtering against allowlists and blocklists of any size, without a cross join of rules and URLs.

Each rule is indexed by its rarest literal token, the one that occurs in the fewest URLs. URLs are joined to this
inverted index on their tokens, and only the regular expressions of the resulting candidate rules are evaluated.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, alias_columns
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise
from modelyard.sources.literals import create_literal_df

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Skip tokens next to a wildcard, as they may be only part of a longer token in a matching URL.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Added to every URL as the join key for rules that have no other token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from ``(action, kind, rule)`` tuples."""
    return create_literal_df(spark, rules, "action string, kind string, rule string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's key, URL, ``host`` and ``path``, with the applied ``rule``, its ``kind`` and the ``verdict``.

    ``rules`` has the columns ``action`` (``allow`` or ``block``), ``kind`` and ``rule``:

    - a ``site`` such as ``example.com/en/`` matches that host and its subdomains with the given path prefix;
    - a ``pattern`` matches case-insensitively anywhere in the host, path and query. ``*`` is a wildcard, and ``^``
      matches the start, the end or a non-alphanumeric character.

    Precedence goes to sites over patterns, then to the longest rule, then to ``block``. If no rule matches, the
    verdict is ``default``. The host is everything between ``://`` and the path, with ASCII letters lower-cased. A URL
    that is null or has no ``://`` has an empty host and path. Rules with a null or empty field are ignored, duplicate
    rules count once, duplicate pages are preserved, empty input gives empty output, and other columns are ignored.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    urls = pages.select(
        *alias_columns(key=F.col(key_col), url=F.col(url_col).cast("string"))
    )
    urls = urls.withColumns({"host": _ascii_lower(host), "path": path}).withColumn(
        "subject", F.concat("host", "path", query)
    )

    matches = find_candidate_rules(urls.select("key", "subject"), rules).filter(
        F.regexp_like("subject", "expression")
    )
    precedence = F.struct(
        F.col("kind") == "site", F.length("rule"), F.col("action") == "block", "rule"
    )
    # Include the page key in the grouping key to avoid skew when many pages share a URL.
    best_matches = matches.groupBy(F.struct("key", "subject").alias("page")).agg(
        F.max_by(F.struct("rule", "kind", "action"), precedence).alias("winner")
    )
    return urls.join(
        best_matches, F.struct("key", "subject") == F.col("page"), "left"
    ).select(
        F.col("key").alias(key_col),
        F.col("url").alias(url_col),
        *["host", "path", "winner.rule", "winner.kind"],
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
    )


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules indexed by any token of its ``subject``."""
    tokens = F.array_distinct(
        F.regexp_extract_all(_ascii_lower("subject"), F.lit("[a-z0-9]+"), 0)
    )
    url_tokens = urls.withColumn(
        "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
    )
    return lookup_join(
        url_tokens,
        index_rules(rules, url_tokens.groupBy("token").count()),
        ["token"],
        "inner",
    )


def index_rules(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each rule with its regex ``expression`` and its rarest ``token`` by ``count`` in ``frequencies``."""
    rule_cols = ["action", "kind", "rule"]
    non_empty = rules.select(*rule_cols).filter(
        "action != '' and kind != '' and rule != ''"
    )
    is_valid = F.expr("action in ('allow', 'block') and kind in ('site', 'pattern')")
    validation_error = F.raise_error(F.concat_ws(" ", F.lit("not a rule:"), *rule_cols))
    validated = non_empty.withColumn(
        "rule", F.when(is_valid, F.col("rule")).otherwise(validation_error)
    )

    is_site = F.col("kind") == "site"
    has_path = F.col("rule").contains("/")
    prefix = F.when(~is_site, "*")
    suffix = F.when(~is_site | has_path, "*")
    tokens = F.regexp_extract_all(
        F.concat_ws("", prefix, _ascii_lower("rule"), suffix),
        F.lit(_WHOLE_TOKEN_PATTERN),
        0,
    )
    rule_tokens = materialise(
        validated.withColumn(
            "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
        )
    )
    with_counts = lookup_join(
        rule_tokens,
        frequencies.join(rule_tokens.select("token").distinct(), "token"),
        ["token"],
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    indexed = with_counts.groupBy(*rule_cols).agg(
        F.min_by("token", sort_key).alias("token")
    )
    return indexed.withColumn(
        "expression",
        F.when(is_site, _site_expression()).otherwise(_pattern_expression()),
    )


def _ascii_lower(text: ColumnLike) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: ColumnLike) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_expression() -> Column:
    host, path = (
        F.regexp_extract("rule", r"(?s)\A([^/]*)(.*)", group) for group in (1, 2)
    )
    path_regex = F.when(path == "", r"(?:[/?]|\z)").otherwise(_escape_regex(path))
    return F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"), _escape_regex(_ascii_lower(host)), path_regex
    )


def _pattern_expression() -> Column:
    # An atomic group commits each segment between wildcards to its first match, preventing catastrophic backtracking.
    def to_atomic_group(segment: Column) -> Column:
        segment_regex = F.replace(
            _escape_regex(segment), F.lit(r"\^"), F.lit(r"(?:\A|\z|[^a-z0-9])")
        )
        return F.concat(F.lit("(?>.*?"), segment_regex, F.lit(")"))

    return F.concat(
        F.lit(r"(?is)\A"),
        F.array_join(F.transform(F.split("rule", r"\*"), to_atomic_group), ""),
    )
