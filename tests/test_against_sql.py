"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from modelyard.cli import discover_jobs
from modelyard.session import ROWS_PER_TASK_KEY
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in discover_jobs().items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
}


def check(spark: SparkSession, data_dir: str, name: str) -> None:
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir), JOBS_WITH_SQL[name], data_dir
    )


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir) -> Iterator[dict[str, Future]]:
    """Run the selected tests' comparisons concurrently, since a small job leaves most cores idle."""
    small_task_session = spark.newSession()
    small_task_session.conf.set(ROWS_PER_TASK_KEY, "4")
    params_by_test = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            test_name: pool.submit(
                check,
                small_task_session if params["splits_groups"] else spark,
                rough_dir,
                params["name"],
            )
            for test_name, params in params_by_test.items()
        }


@pytest.mark.parametrize(
    ("name", "splits_groups"), [*[(name, False) for name in JOBS_WITH_SQL]]
)
def test_job_matches_reference_sql(request, checks, name, splits_groups):
    checks[request.node.name].result()
