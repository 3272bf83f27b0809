"""Helpers for building test input tables and reading job output."""

import json
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.sources.formats import to_schema
from modelyard.sources.tables import SCHEMAS

# Per table: (primary key, whether duplicates occur, key to skew, columns to inject nulls into).
DIRTY_DATA_SPECS = {
    "home_sales": (
        "row_id",
        False,
        "block_id",
        "sold_at price bedrooms yr_built zipcode",
    ),
    "housing_blocks": (
        "write_id",
        True,
        "block_id",
        "event_time total_bedrooms median_income ocean_proximity",
    ),
    "subscribers": (
        "row_id",
        False,
        "customer_id",
        "gender age contract monthly_charges total_charges churn",
    ),
    "holdout_scores": ("row_id", False, "customer_id", "y_true y_pred"),
    "batch_lines": ("line_id", False, "src_file", "payload"),
    "endpoint_requests": (
        "request_id",
        True,
        "endpoint_name",
        "content_type request_body response_body latency_ms",
    ),
    "request_outcomes": ("request_id, reported_at", True, "request_id", "churned"),
    "instance_metrics": (
        "instance_id, ts",
        True,
        "endpoint_name",
        "invocation_count cpu_pct memory_pct",
    ),
    "training_jobs": ("job_id", False, "model_group", "artifact_uri params"),
    "training_logs": ("log_id", True, "job_id", "message"),
    "model_packages": (
        "package_id",
        False,
        "model_group",
        "job_id metrics_json status_changes",
    ),
    "load_probes": ("probe_id", False, "test_id", "hourly_cost latency_ms status_code"),
    "endpoint_deployments": (
        "deployment_id",
        False,
        "endpoint_name",
        "model_group model_version",
    ),
    "conversations": ("conv_id, turn", True, "conv_id", "turn role text"),
    "documents": ("doc_id", False, "text", "lang"),
    "embeddings": ("vec_id", False, "label", "embedding"),
}


def make_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting skew, nulls and duplicates where their data contracts allow."""
    with duckdb.connect() as conn:
        for name, (
            primary_key,
            has_duplicates,
            skew_key,
            nullable,
        ) in DIRTY_DATA_SPECS.items():
            source = f"'{source_dir}/{name}.parquet'"
            exprs = [
                f"if(hash({primary_key}) % 3 = 0, (select min({skew_key}) from {source}), {skew_key}) as {skew_key}"
            ]
            exprs += [
                f"if(hash(({primary_key}, '{c}')::varchar) % 25 = 0, null, {c}) as {c}"
                for c in nullable.split()
            ]
            duplicates_sql = (
                f"union all from changed where hash({primary_key}) % 7 = 0"
                if has_duplicates
                else ""
            )
            query = f"with changed as (select * replace ({', '.join(exprs)}) from {source}) from changed {duplicates_sql}"
            conn.execute(f"copy ({query}) to '{target_dir}/{name}.parquet'")
    return str(target_dir)


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Omitted columns default to null."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(to_schema(SCHEMAS[name])))
    pq.write_table(
        arrow_table,
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def records(data_dir: str, name: str) -> list[dict]:
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def frame(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table as a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_json(path: str | Path) -> dict:
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all Spark part files under a directory, recursively."""
    texts = [
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).rglob("part-*"))
    ]
    return [line for text in texts for line in text.split("\n")[:-1]]


def parse_plain_decimals(values: pd.Series) -> pd.Series:
    """Parse plain decimal strings as floats, returning NaN for anything else."""
    return values.str.extract(r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\Z")[0].astype(float)
