"""Blue/green rollouts: variant assignment, canary analysis and A/B testing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.datasets.traffic import (
    IS_SERVER_ERROR,
    IS_SUCCESS,
    VARIANT_KEYS,
    load_distinct_requests,
    load_distinct_samples,
    load_evaluated_predictions,
)
from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from modelyard.functions.statistics import SIGNIFICANT_Z, two_proportion_z
from modelyard.operators.quantiles import aggregate_with_percentiles
from modelyard.sources.tables import read_table

__all__ = ["variant_assignment", "canary_verdict", "ab_outcome_test"]

# Traffic weights for each rollout stage. Green is listed first so its callers stay on green as its weight increases.
CANARY_WEIGHTS = {"green": 10, "blue": 90}
RAMP_WEIGHTS = {"green": 50, "blue": 50}

# Canary promotion criteria.
CANARY_CHECKS = (
    "green_p99 < 150",
    "green_p99 < 1.5 * blue_p99",
    "green_error_rate < 0.01",
    "green_cpu < 80",
    "green_memory < 85",
    "throughput_ratio > 0.9",
)


def _pivot_blue_green(variant_stats: DataFrame) -> DataFrame:
    """Pivot to one row per endpoint with ``blue`` and ``green`` structs, dropping endpoints that lack either."""

    def build_variant_struct(name: str) -> Column:
        return F.max(
            F.when(F.col("variant_name") == name, F.struct(*variant_stats.columns))
        ).alias(name)

    return (
        variant_stats.groupBy("endpoint_name")
        .agg(build_variant_struct("blue"), build_variant_struct("green"))
        .dropna()
    )


def variant_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically assign each caller to blue or green for the canary and ramp-up stages.

    Assignment is sticky because callers switching variants would contaminate the comparison. The random draw
    depends only on ``customer_id`` and the seed, and callers on green in the canary stay on green during ramp-up.
    """
    by_customer = (
        load_distinct_requests(spark, data_dir, "customer_id")
        .dropna()
        .groupBy("customer_id")
    )
    random_draw = uniform(seed, "variant", "customer_id")
    assignment_cols = alias_columns(
        canary_variant=weighted_choice(random_draw, CANARY_WEIGHTS),
        ramp_variant=weighted_choice(random_draw, RAMP_WEIGHTS),
    )
    return by_customer.agg(*alias_columns(requests="count(*)")).select(
        "*", *assignment_cols
    )


def canary_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each green canary against its blue baseline: ``promote``, ``rollback``, or ``hold`` for lack of data.

    A new model should receive all traffic only if it passes every check in ``CANARY_CHECKS``. ``throughput_ratio``
    is the ratio of green to blue successful requests, normalised by traffic weight.
    """
    request_logs = read_table(spark, data_dir, "endpoint_requests").filter(
        "variant_name in ('blue', 'green')"
    )
    requests = request_logs.select(
        "request_id", *VARIANT_KEYS, "status_code", "latency_ms"
    )
    count_exprs = alias_columns(
        requests="count(*)",
        successes=f"count_if({IS_SUCCESS})",
        errors=f"count_if({IS_SERVER_ERROR})",
    )
    traffic = _pivot_blue_green(
        aggregate_with_percentiles(
            requests,
            VARIANT_KEYS,
            {"latency_ms": {"p99": 0.99}},
            *count_exprs,
            distinct=True,
        )
    )

    samples = load_distinct_samples(
        spark, data_dir, *VARIANT_KEYS, "cpu_pct", "memory_pct"
    ).filter("variant_name = 'green'")
    utilisation = samples.groupBy("endpoint_name").agg(
        *alias_columns(cpu="avg(cpu_pct)", memory="avg(memory_pct)")
    )
    blue_weight = CANARY_WEIGHTS["blue"]
    green_weight = CANARY_WEIGHTS["green"]
    metric_cols = alias_columns(
        blue_requests="blue.requests",
        green_requests="green.requests",
        blue_p99="blue.p99",
        green_p99="green.p99",
        green_error_rate="green.errors / green.requests",
        green_cpu="cpu",
        green_memory="memory",
        throughput_ratio=f"try_divide({blue_weight} * green.successes, {green_weight} * blue.successes)",
    )
    # SQL three-valued logic: false if any check fails, otherwise null if any check is null.
    passes_checks = F.expr(" and ".join(CANARY_CHECKS))
    verdict = (
        F.when(passes_checks, "promote")
        .when(~passes_checks, "rollback")
        .otherwise("hold")
    )
    return (
        traffic.join(utilisation, "endpoint_name", "left")
        .select("endpoint_name", *metric_cols)
        .withColumn("verdict", verdict)
    )


def ab_outcome_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each endpoint's green variant predicts churn more accurately than its blue one.

    ``canary_verdict`` checks operational health, whereas this compares model quality. Only predictions with ground
    truth are included, and a ``winner`` is declared only if the two-proportion z-test is significant.
    """
    predictions = load_evaluated_predictions(spark, data_dir, *VARIANT_KEYS).filter(
        "variant_name in ('blue', 'green')"
    )
    count_exprs = alias_columns(n="count(*)", correct="count_if(is_correct)")
    variant_stats = _pivot_blue_green(
        predictions.filter("churned is not null")
        .groupBy(*VARIANT_KEYS)
        .agg(*count_exprs)
    )
    metric_cols = alias_columns(
        blue_n="blue.n",
        green_n="green.n",
        blue_accuracy="blue.correct / blue.n",
        green_accuracy="green.correct / green.n",
        z=two_proportion_z(
            *map(F.col, ("blue.correct", "blue.n", "green.correct", "green.n"))
        ),
    )
    winner = (
        F.when(F.col("z") > SIGNIFICANT_Z, "green")
        .when(F.col("z") < -SIGNIFICANT_Z, "blue")
        .otherwise("none")
    )
    return variant_stats.select("endpoint_name", *metric_cols).withColumn(
        "winner", winner
    )
