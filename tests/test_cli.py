"""Tests for the command-line interface."""

import pandas as pd
import pytest

from modelyard import cli
from modelyard.plans.evaluation.fairness import BiasSettings, measure_label_bias


def parse_job_arguments(command: str) -> dict:
    return cli.get_job_kwargs(cli.build_parser().parse_args(command.split()))


def test_requires_output_folder_argument(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("convert_sales --job-name nightly --input-folder raw")
    assert "--output-folder" in capsys.readouterr().err


def test_runs_job_and_writes_result(spark, small_dir, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    cli.main(
        [
            "threshold_sweep",
            "--data-dir",
            small_dir,
            "--percentages",
            "20",
            "80",
            "--result",
            output,
        ]
    )
    assert set(pd.read_parquet(output).threshold_pct) == {20, 80}


def test_measures_label_bias_in_any_csv_with_required_columns(spark, tmp_path, output):
    (tmp_path / "loans.csv").write_text(
        "granted,region,branch\n1,north,a\n0,south,a\n1,south,b\n"
    )
    settings = BiasSettings(
        "granted", "1", "0", facet="region", reference="north", group="branch"
    )
    metrics_df = measure_label_bias(
        spark, str(tmp_path / "loans.csv"), output, settings=settings
    )
    assert tuple(metrics_df.where("metric = 'dpl'").first()) == ("dpl", 0.5, True)
    with pytest.raises(ValueError, match="missing columns"):
        measure_label_bias(spark, str(tmp_path / "loans.csv"), output)
