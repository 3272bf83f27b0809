"""Schemas and batch and streaming readers for the input tables.

Each table is a Parquet file or folder named ``<name>.parquet`` in the data folder.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "home_sales": """
        row_id bigint, src_file string, block_id bigint, sold_at timestamp_ntz, price string, bedrooms string,
        bathrooms string, sqft_living string, sqft_lot string, yr_built string, yr_renovated string,
        zipcode string, garage string""",
    "housing_blocks": """
        write_id bigint, block_id bigint, event_time timestamp_ntz, longitude double, latitude double,
        housing_median_age int, total_rooms int, total_bedrooms int, population int, households int,
        median_income double, median_house_value double, ocean_proximity string""",
    "subscribers": """
        row_id bigint, extract_date date, customer_id string, gender string, senior_citizen int, age int,
        partner string, dependents string, tenure int, phone_service string, multiple_lines string,
        internet_service string, online_security string, tech_support string, contract string,
        paperless_billing string, payment_method string, num_services int, monthly_charges double,
        total_charges string, churn string""",
    "holdout_scores": """
        row_id bigint, model_name string, task string, customer_id string, y_true double, y_pred double""",
    "batch_lines": "line_id bigint, src_file string, payload string",
    "endpoint_requests": """
        request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, endpoint_name string, variant_name string,
        customer_id string, content_type string, request_body string, response_body string, status_code int,
        latency_ms double, overhead_ms double""",
    "request_outcomes": "request_id bigint, reported_at timestamp_ntz, churned int",
    "instance_metrics": """
        instance_id bigint, ts timestamp_ntz, endpoint_name string, variant_name string, invocation_count int,
        cpu_pct double, memory_pct double""",
    "training_jobs": """
        job_id bigint, job_name string, model_group string, tuning_id bigint, job_status string,
        created_at timestamp_ntz, artifact_uri string,
        params struct<max_depth: int, eta: double, num_round: int, subsample: double, hidden_dim: int,
                      learning_rate: double>""",
    "training_logs": "log_id bigint, job_id bigint, ts timestamp_ntz, message string",
    "model_packages": """
        package_id bigint, model_group string, job_id bigint, created_at timestamp_ntz, metrics_json string,
        status_changes array<struct<changed_at: timestamp_ntz, approval_status: string>>""",
    "load_probes": """
        probe_id bigint, test_id bigint, instance_type string, hourly_cost double, started_at timestamp_ntz,
        sent_at timestamp_ntz, latency_ms double, status_code int""",
    "endpoint_deployments": """
        deployment_id bigint, endpoint_name string, variant_name string, deployed_at timestamp_ntz,
        model_group string, model_version int""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect the actual schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` new files per micro-batch."""
    # The file source only accepts folders and globs, so use a glob to support single-file tables too.
    path_glob = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )
