"""Compare indexed URL rule matching with a brute-force reference. All URLs are synthetic."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from modelyard.llm.jobs import URL_RULES
from modelyard.llm.url_filter import (
    find_candidate_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.comparing import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path, query = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url).groups()

    def matches_rule(kind: str, rule: str) -> bool:
        if kind == "site":
            site, slash, prefix = rule.partition("/")
            return f".{host}".lower().endswith(f".{site}".lower()) and path.startswith(
                slash + prefix
            )
        pattern = (
            re.escape(rule).replace(r"\*", ".*").replace(r"\^", "(?:^|$|[^a-z0-9])")
        )
        return bool(re.search(pattern, host + path + query, re.IGNORECASE))

    matches = [
        (kind == "site", len(rule), action, rule)
        for action, kind, rule in rules
        if matches_rule(kind, rule)
    ]
    return max(matches, default=(0, 0, "allow", None))[2:]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, table):
    cases = {
        "HTTP://WWW.Example.COM/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/casino": ("example.com", "/EN/casino", "com/", "allow"),
        "https://example.com?to=://a.net/es/": ("example.com", "", None, "allow"),
        "https://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "https://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "://Ä\n.net/fr/\n": ("Ä\n.net", "/fr/\n", "net/fr/", "block"),
        "http://a.org/Casino-"
        + "x" * 200_000: ("a.org", "/Casino-" + "x" * 200_000, "^casino^", "block"),
        **dict.fromkeys([None, "", "a.net/es/"], ("", "", None, "allow")),
    }
    result_df = apply_url_rules(
        table(PAGES_SCHEMA, *enumerate(cases)), create_rule_table(spark, URL_RULES)
    )
    assert_same_rows(
        result_df.drop("page_id", "kind"),
        [(url, *expected) for url, expected in cases.items()],
    )


def test_rule_index_matches_brute_force_without_broadcast(
    spark, table, chance, tiny_tasks
):
    def join_random_tokens(separators, max_tokens):
        parts = [
            chance.choice(["ad", "ads", "b", "Bad", "c7"]) + chance.choice(separators)
            for _ in range(max_tokens)
        ]
        return "".join(parts[: chance.randint(1, max_tokens)])[:-1]

    sites = [
        (
            "site",
            join_random_tokens(".", 3)
            + chance.choice(["", "/", f"/{join_random_tokens('/-', 2)}"]),
        )
        for _ in range(40)
    ]
    patterns = [
        ("pattern", chance.choice(["", "^", "/"]) + join_random_tokens("*^/.-", 3))
        for _ in range(60)
    ]
    rules = [
        (chance.choice(["allow", "block"]), *rule) for rule in sites[::4] + patterns
    ]
    urls = [
        f"http://{join_random_tokens('.', 3)}/{join_random_tokens('/-?.', 4)}"
        for _ in range(300)
    ]
    result_df = apply_url_rules(
        table(PAGES_SCHEMA, *enumerate(urls)), create_rule_table(spark, rules)
    )
    assert_same_rows(
        result_df.select("url", "verdict", "rule"),
        [(url, *reference_verdict(url, rules)) for url in urls],
    )


def test_candidate_rules_match_only_on_rare_tokens(spark, table):
    rules_df = create_rule_table(
        spark, [("block", "site", f"site{i}.example.com/") for i in range(200)]
    )
    subjects_df = table(
        "subject string", *[[f"site{i}.example.com/page"] for i in range(150, 250)]
    )
    candidates_df = find_candidate_rules(subjects_df, rules_df).select("token")
    assert_same_rows(candidates_df, [[f"site{i}"] for i in range(150, 200)])


def test_handles_empty_input_duplicates_ties_and_column_collisions(spark, table):
    tied_rules_df = create_rule_table(
        spark,
        [
            ("allow", "site", "a/"),
            *[("block", "site", "a/")] * 2,
            ("block", "pattern", None),
        ],
    )
    assert apply_url_rules(table(PAGES_SCHEMA), tied_rules_df).count() == 0
    pages_df = table(PAGES_SCHEMA, *[(None, "x://a/")] * 2).withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    assert_same_rows(
        apply_url_rules(pages_df, tied_rules_df).select("host", "verdict"),
        [("a", "block")] * 2,
    )
    assert_same_rows(
        apply_url_rules(pages_df, create_rule_table(spark, []), default="block").select(
            "verdict"
        ),
        [["block"]] * 2,
    )
    with pytest.raises(PySparkException, match="not a rule"):
        apply_url_rules(pages_df, create_rule_table(spark, [("deny", "site", "a/")]))
