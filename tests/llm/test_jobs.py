"""Tests for the LLM jobs and the corpus pipeline on the shared test tables."""

import os
import pickle
import subprocess
import sys
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard import cli, llm
from modelyard.llm import jobs, quality
from modelyard.llm.token_shards import read_token_shards
from modelyard.sources.formats import round_trip_parquet
from modelyard.stores.journal import CommitLog
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_near_duplicate, generate_text
from tests.tables import frame


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in Path(jobs.__file__).parent.glob("*.sql"))
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    job = getattr(jobs, name)
    assert_matches_sql(job(spark, medium_dir), job, medium_dir)


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    scored_pdf = jobs.toxicity_scores(spark, large_dir).toPandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(frame(large_dir, "labels"))
    assert (
        held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.85
        and held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01
    )


def test_identifies_languages_in_held_out_documents(spark, medium_dir):
    held_out_pdf = (
        jobs.language_predictions(spark, medium_dir).where("held_out").toPandas()
    )
    held_out_pdf = held_out_pdf.merge(frame(medium_dir, "documents"))
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.97 and held_out_pdf.score.between(0, 1).all()


@pytest.mark.parametrize(
    ("job", "trainer"),
    [
        (jobs.toxicity_scores, "toxicity.train_toxicity"),
        (jobs.language_predictions, "language.train_identifier"),
    ],
)
def test_saved_model_reproduces_results_without_retraining(
    spark, small_dir, output, monkeypatch, job, trainer
):
    expected = job(spark, small_dir, model_file=output).collect()
    monkeypatch.delattr(f"modelyard.llm.{trainer}")
    assert_same_rows(job(spark, small_dir, model_file=output), expected)


def test_quality_rules_agree_with_labels(spark, large_dir):
    verdicts_pdf = (
        jobs.quality_verdicts(spark, large_dir).where("not base_failed").toPandas()
    )
    verdicts_pdf = verdicts_pdf.merge(frame(large_dir, "labels"))
    assert (
        verdicts_pdf[verdicts_pdf.quality == 1].kept.mean() > 0.995
        and verdicts_pdf[verdicts_pdf.quality == 0].kept.mean() < 0.05
    )


def test_corpus_mix_halves_tokens_and_upweights_low_resource_languages(
    spark, medium_dir
):
    by_lang = (
        jobs.corpus_mix(spark, medium_dir)
        .toPandas()
        .eval("drawn = rate * n_tokens")
        .groupby("lang")
    )
    sqrt_tokens = by_lang.n_tokens.sum() ** 0.5
    assert np.allclose(
        by_lang.drawn.sum(),
        sqrt_tokens / sqrt_tokens.sum() * by_lang.n_tokens.sum().sum() / 2,
        rtol=1e-3,
    )


def test_each_stage_processes_previous_stage_output(
    spark, documents, odd, chance, tmp_path
):
    benchmark_text = generate_text(chance, 20)
    clean_texts = [generate_text(chance, 200) for _ in range(40)]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    long_text = generate_text(chance, 900)
    texts = [
        *clean_texts,
        f"{long_text} {benchmark_text}",
        f"{generate_text(chance, 60)} {benchmark_text}",
        clean_texts[0],
        make_near_duplicate(chance, clean_texts[1], 1),
    ]
    docs_df = documents(texts + odd[:-1]).withColumns(
        {name: F.lit(name) for name in ("kept", "n_hit", "rate", "topic")}
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            round_trip_parquet(
                stage(spark, [docs_df, *results][-1], str(tmp_path)),
                str(tmp_path / name),
            )
        )

    ids = [{row.doc_id for row in df.collect()} for df in results]
    assert (
        ids[:3] == [set(range(44)), set(range(42)), set(range(41))]
        and set() < ids[4] == ids[3] < ids[2]
    )
    assert all(
        df.columns == docs_df.columns and df.first().rate == "rate"
        for df in results[:-1]
    )
    assert_same_rows(
        results[2].select("text"), [[text] for text in (*clean_texts, f"{long_text} ")]
    )
    assert results[2].where("doc_id = 40").first().n_chars == len(long_text) + 1
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    encoded = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in results[3].collect()
    }
    assert_same_rows(
        results[4].select("doc_id", "ids_crc32"),
        [(doc_id, zlib.crc32(ids)) for doc_id, ids in encoded.items()],
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, output, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "read_token_shards", raise_interrupted)
        corpus_pipeline.run(spark, small_dir, output)
    for func_name in (
        "judge_quality",
        "drop_near_duplicates",
        "find_overlap",
        "draw_mix",
    ):
        monkeypatch.delattr(corpus_pipeline, func_name)
    result_df = corpus_pipeline.run(spark, small_dir, output)

    commit_log = CommitLog(spark, output)
    records = [commit_log.outputs(attempt) for attempt in commit_log.finished()]
    counts = [record["rows"] for record in records]
    assert (
        len(counts) == 5
        and counts == sorted(counts, reverse=True)
        and counts[-1] == result_df.count() > 0
    )
    stored_df = read_token_shards(spark, records[-1]["shards"])
    assert_same_rows(stored_df.withColumn("ids", F.crc32("ids")), result_df.collect())
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, medium_dir, output)


@pytest.mark.parametrize("rows", [[], [{"doc_id": None}] * 2])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["a"]}), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_stage_handles_edge_cases_and_duplicate_rows(
    spark, documents, odd, small_dir
):
    docs_df = documents(
        [*odd, "twice", "twice", "no id"], ids=[*range(len(odd)), 99, 99, None]
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, small_dir).where("doc_id = 99").count() in (0, 2)


def test_cli_parses_job_settings():
    options = cli.build_parser([llm]).parse_args(
        "near_duplicate_groups --data-dir d --percent 75".split()
    )
    assert cli.get_job_kwargs(options)["settings"].percent == 75


def test_executors_do_not_need_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(quality.run_cascade, quality.PROSE_RULES, [], [b"short"])
    )
    script = "import pickle, sys; sys.modules['modelyard'] = None; "
    script += "pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        capture_output=True,
        check=True,
        cwd=tmp_path,
    )
    assert pickle.loads(process.stdout)["rejected_by"].tolist() == ["too_short"]
