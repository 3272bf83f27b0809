"""Tests for detecting and classifying candidate secrets. All credentials here are random, synthetic test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from modelyard.llm import secret_scan
from modelyard.llm.jobs import scan_for_secrets
from modelyard.llm.secret_scan import (
    SecretFilter,
    find_common_words,
    find_candidates,
    classify_findings,
    train_filter,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import SYLLABLES, generate_text


def examples(rng: random.Random, count: int) -> list[tuple[str, str, bool]]:
    """Generate (text, path, label) examples. Each hard negative differs from a secret in one feature type."""

    def generate_string(alphabet: str, length: int = 32) -> str:
        return "".join(rng.choices(alphabet, k=length))

    alphanumeric = string.ascii_letters + string.digits
    lowercase = string.ascii_lowercase
    factories = [
        lambda: (f"token = {generate_string(alphanumeric)}", "app/config.py", True),
        lambda: (f"token = {generate_string(lowercase)}", "app/config.py", True),
        lambda: (
            f"token = {generate_string(alphanumeric)}",
            "tests/fixtures.py",
            False,
        ),
        lambda: (f"commit = {generate_string(alphanumeric)}", "app/config.py", False),
        lambda: (
            f"token = {generate_string(alphanumeric, 300)}",
            "app/config.py",
            False,
        ),
        lambda: (
            f"token = {''.join(sorted(generate_string(alphanumeric)))}",
            "app/config.py",
            False,
        ),
        lambda: (
            f"token = {generate_string(['ren', 'sha', 'vel', 'pri', 'ste', 'gor'])[:32]}",
            "app/config.py",
            False,
        ),
    ]
    samples = [factory() for factory in rng.choices(factories, k=count)]
    return [
        (f"{generate_text(rng, 5)} {line} {generate_text(rng, 5)}", path, label)
        for line, path, label in samples
    ]


def labelled(documents, rows):
    texts, paths, labels = zip(*rows)
    findings_df = find_candidates(documents(texts, source=paths))
    return findings_df.withColumn(
        "truth",
        F.col("doc_id").isin([doc_id for doc_id, label in enumerate(labels) if label]),
    )


@pytest.fixture(scope="module")
def model(documents):
    return train_filter(
        labelled(documents, examples(random.Random(3), 900)), SYLLABLES, label="truth"
    )


def test_candidates_include_offset_and_context(documents, odd):
    token = "Ab3/" * 5 + "=="
    texts = [
        f"😀 {token}\npassword: 'p@ss-w0rd' and \"not_this\"",
        "a" * 15,
        *odd[:4],
        f"{odd[-1]} {token}",
    ]
    expected = [
        (0, 2, token, "😀 ", "\npassword: '"),
        (0, 36, "p@ss-w0rd", "\npassword: '", '\' and "not_this"'),
        (6, len(odd[-1]) + 1, token, f"{odd[-1][-47:]} ", ""),
    ]
    assert_same_rows(
        find_candidates(documents(texts)).drop("path", "version"), expected
    )


def test_url_passwords_private_keys_and_jwts_are_matched_in_full(documents):
    key_body = "\r\n".join(["Ab+/" * 16] * 3_000 + ["Zz=="])
    jwt = "eyJhbGci.eyJzdWIi.c2ln-_"
    texts = [
        "db://me:pa55!@host:5432/name, kv://:pw@host, http://host:80/a@b and mailto:me@host",
        f"-----BEGIN RSA PRIVATE KEY-----\r\n{key_body}\r\n-----END RSA PRIVATE KEY-----",
        f"Bearer {jwt}.",
    ]
    expected = [(0, 8, "pa55!"), (0, 36, "pw"), (1, 33, key_body), (2, 7, jwt)]
    assert_same_rows(
        find_candidates(documents(texts)).select("doc_id", "start", "candidate"),
        expected,
    )


def test_dictionary_coverage_is_fraction_of_characters_in_known_words(table):
    candidates_df = table("candidate string", ["xxCatalog9dog"], ["cat"], ["zzzz"])
    assert_same_rows(
        candidates_df.select(secret_scan._dictionary_coverage(["cat", "talog", "dog"])),
        [[10 / 13], [1.0], [0.0]],
    )


def test_dictionary_contains_most_frequent_words(documents):
    assert find_common_words(
        documents(["bbb aaa, ccc ccc Ddd Ddd x9yyy", None]), size=2
    ) == ["ccc", "aaa"]


def test_filters_all_false_positive_types_without_python_udfs(
    documents, model, chance, capsys
):
    classified_df = classify_findings(labelled(documents, examples(chance, 400)), model)
    assert classified_df.agg(F.expr("avg(int(is_secret = truth))")).first()[0] >= 0.98
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan


def test_saved_filter_redacts_only_secrets(spark, documents, model, output):
    model.save(spark, output)
    value = "q7Rk2ZpX9vLm4TbN8wYc3HdF6sJg1AeU"
    blob = "Zm9v" * 50_000
    docs_df = documents(
        [f"token = {value};", f"commit = {value}", blob, None], source=["config"] * 4
    )
    classified_df = classify_findings(
        find_candidates(docs_df), SecretFilter.load(spark, output)
    )
    expected = [["token = <SECRET>;"], [f"commit = {value}"], [blob], [None]]
    assert_same_rows(
        secret_scan.redact_secrets(docs_df, classified_df).select("text"), expected
    )


def test_documents_with_null_ids_are_redacted_independently(documents, model):
    value = "q7Rk2ZpX9vLm4TbN8wYc3HdF6sJg1AeU"
    colliding_columns = {name: F.lit(name) for name in ("features", "_secrets")}
    docs_df = documents(
        [f"{name} = {value}" for name in ("token", "token", "commit")],
        [None] * 3,
        source=["config"] * 3,
    )
    classified_df = classify_findings(
        find_candidates(docs_df).withColumns(colliding_columns), model
    )
    redacted_df = secret_scan.redact_secrets(
        docs_df.withColumns(colliding_columns), classified_df
    )
    expected = [
        (text, *colliding_columns)
        for text in ("token = <SECRET>", "token = <SECRET>", f"commit = {value}")
    ]
    assert_same_rows(redacted_df.select("text", *colliding_columns), expected)
    assert classified_df.first().features == "features"


def test_job_reports_secrets_without_exposing_values(
    spark, documents, chance, tmp_path
):
    findings_df = labelled(documents, examples(chance, 300)).withColumnRenamed(
        "truth", "is_secret"
    )
    findings_df.write.parquet(str(tmp_path / "findings"))
    texts, paths, labels = zip(*examples(chance, 200))
    documents(texts, source=paths).write.parquet(str(tmp_path / "documents"))
    report = scan_for_secrets(
        spark, str(tmp_path / "documents"), str(tmp_path / "findings")
    ).collect()
    assert sum(row.is_secret == labels[row.doc_id] for row in report) >= 190
    assert all(len(row.preview) < row.length / 4 for row in report)


def test_handles_empty_input_duplicates_and_column_collisions(documents):
    empty_df = find_candidates(documents([]))
    untrained_model = train_filter(empty_df.withColumn("is_secret", F.lit(True)), [])
    assert classify_findings(empty_df, untrained_model).count() == 0
    docs_df = documents(["x" * 16] * 2, ids=[None, None]).withColumns(
        {"candidate": F.lit(1), "path": F.lit(2)}
    )
    classified_df = classify_findings(
        find_candidates(docs_df).withColumn("score", F.lit("x")), untrained_model
    )
    assert_same_rows(
        classified_df.select("doc_id", "path", "start", "score", "is_secret"),
        [(None, "", 0, 1.0, True)],
    )
