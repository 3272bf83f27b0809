"""Corpus pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in shared storage and read back, so executor loss never triggers recomputation of earlier stages, and an
interrupted run resumes after the last completed stage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.llm.decontamination import find_overlap, remove_spans
from modelyard.llm.jaccard import drop_near_duplicates
from modelyard.llm.jobs import draw_mix, export_tokens
from modelyard.llm.mixing import repeat_copies
from modelyard.llm.quality import judge_quality
from modelyard.llm.rows import PassthroughColumns
from modelyard.llm.signatures import JaccardSettings
from modelyard.session import resolve_work_folder
from modelyard.sources.formats import read_folder, round_trip_parquet
from modelyard.sources.tables import read_with_inferred_schema
from modelyard.stores.journal import StepAttempt, CommitLog

# Columns read by the stages. All other columns pass through unchanged, regardless of name.
READ_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    passthrough = PassthroughColumns(docs, *READ_COLUMNS)
    return passthrough.restore(judge_quality(passthrough.rows).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8.

    Rows with no words or a null id never match and are retained. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, JaccardSettings(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove matching spans from those with only minor overlap.

    All other rows, including null and empty texts, pass through unchanged. Duplicate rows get the same result.
    """
    passthrough = PassthroughColumns(docs, *READ_COLUMNS)
    overlap_df = find_overlap(
        passthrough.rows, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )
    n_chars = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return passthrough.restore(
        remove_spans(overlap_df.filter("not contaminated")).withColumn(
            "n_chars", n_chars
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to half the token count, so no source, language or topic dominates.

    A null source or language forms its own group, and rows with the same id share one sampling decision.
    """
    passthrough = PassthroughColumns(docs, *READ_COLUMNS)
    return passthrough.restore(repeat_copies(draw_mix(passthrough.rows)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: str | None = None
) -> DataFrame:
    """Write token shards and return each row's location and checksum. Null or empty text encodes as one EOS token."""
    return export_tokens(docs, shards)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result. Empty input produces no rows.

    ``output`` stores each stage's rows, plus a commit record in ``finished`` with the row count and the token
    ``shards`` path. Rerunning with the same ``output`` skips completed stages. Raises ``ValueError`` if ``output``
    was built from a different data directory.
    """
    commit_log = CommitLog(spark, resolve_work_folder(spark, "corpus", output))
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt = commit_log.run_once(
            name, partial(_persist_stage, stage, docs, sf_dir)
        )
        record = commit_log.outputs(attempt)
        if record["data_dir"] != sf_dir:
            raise ValueError(
                f"{output} holds a run over {record['data_dir']}, not over {sf_dir}"
            )
        docs = read_folder(
            spark, attempt.path(name), StructType.fromJson(record["schema"])
        )
    return docs


def _persist_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, attempt: StepAttempt
) -> dict:
    output_paths = {"shards": attempt.path("shards")} if stage is write_tokens else {}
    persisted_df = round_trip_parquet(
        stage(docs.sparkSession, docs, sf_dir, **output_paths),
        attempt.path(attempt.step),
    )
    return {
        "data_dir": sf_dir,
        "rows": persisted_df.count(),
        **output_paths,
        "schema": persisted_df.schema.jsonValue(),
    }
