"""Metrics parsed from training job logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.parsing import parse_decimal
from modelyard.operators.reshape import melt
from modelyard.sources.tables import read_table

__all__ = ["training_log_metrics", "best_tuning_trial", "training_run_summary"]

# Regex for extracting each metric from a log line. With (?d), a dot matches anything except a line feed.
METRIC_PATTERNS = {
    "train_loss": r"Train Loss: ([0-9.]+)",
    "val_loss": r"Val Loss: ([0-9.]+)",
    "val_accuracy": r"Val Acc: ([0-9.]+)",
    "validation_rmse": r"(?d)validation.*rmse: ([0-9.]+)",
}
# Regexes for the epoch number and, as a fallback, the boosting round.
STEP_PATTERNS = (r"Epoch +([0-9]{1,9})/", r"\[([0-9]{1,9})\]")

OVERFITTING_MARGIN = 0.01


def _extract_from_message(pattern: str) -> Column:
    return F.regexp_extract("message", pattern, 1)


def parse_logged_metrics(logs: DataFrame, *metrics: str) -> DataFrame:
    """Return one row per log line and metric with a valid numeric value. Log lines are not deduplicated."""
    step = F.coalesce(
        *[
            F.nullif(_extract_from_message(pattern), F.lit(""))
            for pattern in STEP_PATTERNS
        ]
    ).cast("int")
    metric_exprs = {
        name: _extract_from_message(METRIC_PATTERNS[name]) for name in metrics
    }
    melted_df = melt(
        logs.withColumn("step_no", step),
        metric_exprs,
        ["log_id", "job_id", "ts", "step_no"],
        "metric",
    )
    output_cols = [
        "log_id",
        "metric",
        "job_id",
        "ts",
        "step_no",
        parse_decimal("value").alias("metric_value"),
    ]
    return (
        melted_df.filter("value != ''")
        .select(*output_cols)
        .dropna(subset=["metric_value"])
    )


def training_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw training logs into a table of loss, accuracy and RMSE values.

    Training jobs report metrics only through their logs. Returns one row per line and metric, with the epoch or
    boosting round if present. Lines without metrics and values such as ``nan`` are skipped.
    """
    return parse_logged_metrics(
        read_table(spark, data_dir, "training_logs"), *METRIC_PATTERNS
    ).distinct()


def best_tuning_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best completed trial in each hyperparameter search, ranked by last logged validation RMSE.

    The last value is used rather than the lowest because it corresponds to the saved model. A search without a
    scored trial is still included, with nulls.
    """
    logged_metrics = parse_logged_metrics(
        read_table(spark, data_dir, "training_logs"), "validation_rmse"
    )
    final_rmse = logged_metrics.groupBy("job_id").agg(
        *alias_columns(rmse="max_by(metric_value, struct(ts, log_id))")
    )
    trials = read_table(spark, data_dir, "training_jobs").dropna(subset=["tuning_id"])
    scored_trial = "if(job_status = 'Completed' and rmse is not null, struct(rmse, job_id, params), null)"
    agg_exprs = alias_columns(
        trials="count(*)",
        scored_trials=f"count({scored_trial})",
        best=f"min({scored_trial})",
    )
    searches = (
        trials.join(final_rmse, "job_id", "left").groupBy("tuning_id").agg(*agg_exprs)
    )
    hyperparam_cols = [
        f"best.params.{name}" for name in ("max_depth", "eta", "num_round", "subsample")
    ]
    best_trial_cols = alias_columns(best_job_id="best.job_id", best_rmse="best.rmse")
    return searches.select(
        "tuning_id", "trials", "scored_trials", *best_trial_cols, *hyperparam_cols
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training job's final and best validation metrics, and flag jobs that needed early stopping.

    The validation error is the loss for neural networks or the RMSE for boosted trees. ``overfitted`` is true if the
    final error exceeds the lowest error by a fraction greater than ``OVERFITTING_MARGIN``.
    """
    error = "if(metric in ('val_loss', 'validation_rmse'), metric_value, null)"
    accuracy = "if(metric = 'val_accuracy', metric_value, null)"

    def last_non_null(expr: str) -> str:
        return f"max_by({expr}, nvl2({expr}, struct(ts, log_id, metric), null))"

    agg_exprs = alias_columns(
        last_step="max(step_no)",
        final_train_loss=last_non_null("if(metric = 'train_loss', metric_value, null)"),
        final_error=last_non_null(error),
        best_error=f"min({error})",
        best_step=f"min_by(step_no, nvl2({error}, struct(metric_value, ts, log_id), null))",
        final_accuracy=last_non_null(accuracy),
        best_accuracy=f"max({accuracy})",
    )
    metrics_by_job = parse_logged_metrics(
        read_table(spark, data_dir, "training_logs"), *METRIC_PATTERNS
    ).groupBy("job_id")
    jobs = read_table(spark, data_dir, "training_jobs").select(
        "job_id", "job_name", "job_status"
    )
    is_overfitted = F.col("final_error") > (1 + OVERFITTING_MARGIN) * F.col(
        "best_error"
    )
    return jobs.join(metrics_by_job.agg(*agg_exprs), "job_id", "left").withColumn(
        "overfitted", is_overfitted
    )
