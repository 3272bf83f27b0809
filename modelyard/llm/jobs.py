"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Jobs that can be expressed in SQL have a ``<job>.sql`` next to this file.

Jobs that train a model accept a ``model_file``. If the file exists, the model is loaded and training is skipped;
otherwise the trained model is saved there. This allows later crawls to be scored consistently with the same model.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from modelyard.llm.signatures import JaccardSettings
from modelyard.llm.token_shards import (
    ShardSettings,
    read_token_shards,
    write_token_shards,
)
from modelyard.session import resolve_work_folder
from modelyard.sources import files
from modelyard.sources.tables import read_with_inferred_schema

__all__ = [
    "scan_for_secrets",
    "toxicity_scores",
    "warc_round_trip",
    "language_predictions",
    "url_verdicts",
    "token_export",
    "near_duplicate_groups",
    "quality_verdicts",
    "corpus_mix",
    "benchmark_overlap",
]

TOKENIZER_NAME = "word_bpe_49k.json"
TOKEN_SHARD_SETTINGS = ShardSettings(end_id=1, by_word=True)
NEAR_DUPLICATE_SETTINGS = JaccardSettings(words=3, percent=90)
FLATTENED_MARGINALS = {"source": None, "lang": None, "topic": None}
BASE_RULES = (quality.TOO_SHORT, quality.REPETITIVE)
BASE_COUNTS = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)

# Site rules for the crawl, followed by patterns for gambling, adult, login, shopping cart and session-specific pages.
URL_RULES = (
    ("allow", "site", "com/"),
    ("block", "site", "example.com/en/"),
    ("allow", "site", "www.example.com/en/"),
    ("block", "site", "net/es/"),
    ("block", "site", "net/fr/"),
    ("block", "pattern", "^casino^"),
    ("block", "pattern", "^porn^"),
    ("block", "pattern", "/wp-login.php^"),
    ("block", "pattern", "/cart/*^add^"),
    ("block", "pattern", "?*sessionid="),
)


def scan_for_secrets(
    spark: SparkSession,
    documents: str,
    labelled_findings: str,
    threshold: float = 0.5,
    model_file: str | None = None,
) -> DataFrame:
    """Scan a Parquet table of documents for credentials, using a random forest trained on labelled findings."""
    return report_secrets(
        spark.read.parquet(documents),
        spark.read.parquet(labelled_findings),
        threshold,
        model_file,
    )


def report_secrets(
    docs: DataFrame,
    labelled_findings: DataFrame,
    threshold: float = 0.5,
    model_file: str | None = None,
) -> DataFrame:
    """Return one row per candidate secret with its location and classification. Values are redacted to a short prefix."""

    def train() -> secret_scan.SecretFilter:
        return secret_scan.train_filter(
            labelled_findings, secret_scan.find_common_words(docs)
        )

    model = _load_or_train_model(
        docs.sparkSession, model_file, secret_scan.SecretFilter, train
    )
    classified = secret_scan.classify_findings(
        secret_scan.find_candidates(docs), model, threshold
    )
    redacted_cols = alias_columns(
        length=F.length("candidate"),
        preview="left(candidate, least(length(candidate) div 8, 8)) || '...'",
    )
    return classified.select(
        "doc_id", "path", "start", *redacted_cols, "score", "is_secret"
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    settings: toxicity.ToxicitySettings = toxicity.ToxicitySettings(),
    model_file: str | None = None,
) -> DataFrame:
    """Score each document for toxicity. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)

    def train() -> toxicity.FactorizationMachine:
        return toxicity.train_toxicity(
            docs,
            read_with_inferred_schema(spark, data_dir, "labels").filter(~held_out),
            settings,
        )

    model = _load_or_train_model(
        spark, model_file, toxicity.FactorizationMachine, train
    )
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(held_out=held_out, score="score", predicted=predicted),
        "pair_log_odds",
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read back each page's record metadata."""
    output_dir = resolve_work_folder(spark, "warc", output)
    monolithic_dir = f"{output_dir}/monolithic"
    seekable_dir = f"{output_dir}/seekable"
    warc.write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"),
        monolithic_dir,
        min_revisit_bytes,
    )
    if (
        corrupt := warc.normalise_archives(spark, monolithic_dir, seekable_dir)
        .filter("error is not null")
        .first()
    ):
        raise OSError(f"{corrupt.src_file} was damaged in storage: {corrupt.error}")
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *["payload_bytes", "payload_digest", "record_type"],
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: language.LanguageSettings = language.LanguageSettings(),
    model_file: str | None = None,
) -> DataFrame:
    """Predict each document's language and flag ``rejected`` predictions. A third are ``held_out`` from training."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)

    def train() -> language.LanguageIdentifier:
        return language.train_identifier(docs.filter(~held_out), settings)

    identifier = _load_or_train_model(
        spark, model_file, language.LanguageIdentifier, train
    )
    return language.identify_languages(
        docs.select("doc_id", "text"), identifier
    ).select(
        "doc_id",
        *alias_columns(
            held_out=held_out, lang_pred="best_language", score="confidence"
        ),
        "cross_entropy",
        "rejected",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using the longest matching site ``rule`` and falling back to a ``pattern``.

    ``rules`` is the path of a Parquet table (action, kind, rule) that replaces the built-in rules.
    """
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else url_filter.create_rule_table(spark, URL_RULES)
    )
    verdicts = url_filter.apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"), rules_df
    )
    verdict_cols = alias_columns(
        rule="if(kind = 'site', rule, null)",
        verdict="verdict",
        pattern="if(kind = 'pattern', rule, null)",
    )
    return verdicts.select("page_id", "host", "path", *verdict_cols)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    settings: ShardSettings = TOKEN_SHARD_SETTINGS,
) -> DataFrame:
    """Write the documents as token shards, then read them back and return each document's offset and checksum."""
    return export_tokens(
        read_with_inferred_schema(spark, data_dir, "documents"),
        output,
        tokenizer_file,
        settings,
    )


def export_tokens(
    docs: DataFrame,
    output: str | None = None,
    tokenizer_file: str | None = None,
    settings: ShardSettings = TOKEN_SHARD_SETTINGS,
) -> DataFrame:
    """Same as ``token_export``, but takes a DataFrame. The tokenizer defaults to the one in ``TOKENIZER_DIR``."""
    output_dir = resolve_work_folder(docs.sparkSession, "tokens", output)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_shards(docs, output_dir, tokenizer_file, settings)
    exported = read_token_shards(docs.sparkSession, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    settings: JaccardSettings = NEAR_DUPLICATE_SETTINGS,
) -> DataFrame:
    """Group near-duplicate documents into connected components, each identified by its smallest document id."""
    return jaccard.find_similarity_groups(
        read_with_inferred_schema(spark, data_dir, "documents"), settings
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    base_failures = [
        rule.rejects(*[F.col(count_fn.__name__) for count_fn in rule.needs])
        for rule in BASE_RULES
    ]
    return quality.judge_quality(docs, report=BASE_COUNTS).select(
        "doc_id",
        *[count_fn.__name__ for count_fn in BASE_COUNTS],
        F.greatest(*base_failures).alias("base_failed"),
        "kept",
    )


def corpus_mix(
    spark: SparkSession,
    data_dir: str,
    settings: mixing.MixSettings = mixing.MixSettings(),
) -> DataFrame:
    """Sample a mix rebalanced by source, language and topic, and return each document's sampling rate and copy count."""
    mixed = draw_mix(read_with_inferred_schema(spark, data_dir, "documents"), settings)
    return mixed.select("doc_id", *FLATTENED_MARGINALS, "n_tokens", "rate", "copies")


def draw_mix(
    docs: DataFrame, settings: mixing.MixSettings = mixing.MixSettings()
) -> DataFrame:
    """Sample documents to match flattened source, language and topic marginals. Topics are derived if missing."""
    return mixing.mix_documents(
        mixing.add_token_counts_and_topics(docs), FLATTENED_MARGINALS, settings
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    settings: decontamination.OverlapSettings = decontamination.OverlapSettings(),
) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    overlap = decontamination.find_overlap(
        docs, read_with_inferred_schema(spark, data_dir, "benchmark"), settings
    )
    item_cols = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def _load_or_train_model[M](
    spark: SparkSession, model_file: str | None, kind: type[M], train: Callable[[], M]
) -> M:
    if model_file and files.exists(spark, model_file):
        return kind.load(spark, model_file)
    model = train()
    if model_file:
        model.save(spark, model_file)
    return model


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate selecting one fold. Splits on the CRC32 of ``doc_id`` so other systems can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
