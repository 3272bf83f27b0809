"""Bias metrics that compare a binary outcome between a reference group and a comparison group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.numeric import exact_product, ratio_or_zero
from modelyard.operators.reshape import melt

FAIRNESS_THRESHOLD = 0.1
THRESHOLDED_METRICS = ("dpl", "kl", "js", "ks")
FACET_COUNT_COLUMNS = (
    "reference_n",
    "reference_positives",
    "compared_n",
    "compared_positives",
)


def facet_counts(
    df: DataFrame,
    facet: str,
    reference: str,
    by: Sequence[str],
    positives: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``FACET_COUNT_COLUMNS`` per group. Each row represents ``weight`` cases, ``positives`` of them positive.

    Rows with a null ``facet`` are excluded.
    """
    conditions = (F.col(facet) == reference, F.col(facet) != reference)
    sums = [
        F.sum(F.when(condition, count).otherwise(0))
        for condition in conditions
        for count in (weight, positives)
    ]
    return (
        df.dropna(subset=[facet])
        .groupBy(*by)
        .agg(*alias_columns(**dict(zip(FACET_COUNT_COLUMNS, sums))))
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the positive rates of both groups, their difference ``dpl`` and their ``impact_ratio``.

    ``dpl`` uses a single division of integers, so rounding can't push a difference of exactly 0.1 over the threshold.
    """
    numerator = exact_product("reference_positives", "compared_n") - exact_product(
        "compared_positives", "reference_n"
    )
    rates = alias_columns(
        reference_rate="try_divide(reference_positives, reference_n)",
        compared_rate="try_divide(compared_positives, compared_n)",
        dpl=F.try_divide(
            numerator.cast("double"),
            exact_product("reference_n", "compared_n").cast("double"),
        ),
    )
    return counts.select("*", *rates).withColumn(
        "impact_ratio", F.try_divide("compared_rate", "reference_rate")
    )


def compute_label_bias(strata: DataFrame) -> DataFrame:
    """Compute pre-training bias metrics from per-stratum ``facet_counts``. Undefined metrics are null.

    ``ci`` compares the group sizes and ``ci_ratio`` their positive counts. ``dpl``, ``kl``, ``kl_symmetric``, ``js``,
    ``lp``, ``tvd`` and ``ks`` are distances between their label distributions. ``cddl`` is the demographic
    disparity conditioned on the strata.
    """
    row_count = F.expr("reference_n + compared_n")
    positives = F.expr("reference_positives + compared_positives")
    share_of_negatives = ratio_or_zero(
        F.expr("compared_n - compared_positives"), row_count - positives
    )
    disparity = share_of_negatives - ratio_or_zero("compared_positives", positives)
    totals = [F.sum(name).alias(name) for name in FACET_COUNT_COLUMNS]
    overall = with_rates(
        strata.agg(
            *totals, (F.sum(row_count * disparity) / F.sum(row_count)).alias("cddl")
        )
    )

    reference = F.col("reference_rate")
    compared = F.col("compared_rate")
    abs_dpl = F.abs("dpl")
    mixture = (reference + compared) / 2
    metrics = {
        "ci": F.expr("reference_n - compared_n") / row_count,
        "ci_ratio": F.try_divide("reference_positives", "compared_positives"),
        "dpl": "dpl",
        "kl": _kl_divergence(reference, compared),
        "kl_symmetric": (
            _kl_divergence(reference, compared) + _kl_divergence(compared, reference)
        )
        / 2,
        "js": (_kl_divergence(reference, mixture) + _kl_divergence(compared, mixture))
        / 2,
        # With binary labels, the negative rates differ by the same amount as the positive rates.
        "lp": abs_dpl * 2**0.5,
        "tvd": abs_dpl,
        "ks": abs_dpl,
        "cddl": "cddl",
    }
    is_unfair = F.when(
        F.col("metric").isin(*THRESHOLDED_METRICS), F.abs("value") > FAIRNESS_THRESHOLD
    )
    return melt(overall, metrics, name="metric").select(
        "metric", *alias_columns(metric_value="value", unfair=is_unfair)
    )


def _kl_divergence(rate: Column, other_rate: Column) -> Column:
    """Return the Kullback-Leibler divergence between two Bernoulli distributions, or null if it is infinite."""
    positive_term, negative_term = (
        F.when(p == 0, 0.0).otherwise(p * F.ln(F.try_divide(p, q)))
        for p, q in ((rate, other_rate), (1 - rate, 1 - other_rate))
    )
    return positive_term + negative_term
