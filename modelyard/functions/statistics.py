"""Statistical moments that are exact for constant columns, and p-values for the drift tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column

SIGNIFICANT_Z = 1.96
SIGNIFICANT_P = 0.05
NEGLIGIBLE_P = 1e-12


def mean(value: ColumnLike) -> Column:
    """Return an aggregate for the mean, with no floating-point error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def variance(value: ColumnLike, sample: bool = False) -> Column:
    """Return an aggregate for the population or sample variance, which is exactly 0 when all values are equal."""
    raw_variance = F.var_samp(value) if sample else F.var_pop(value)
    return raw_variance * (F.min(value) < F.max(value)).cast("int")


def deviation(value: ColumnLike, sample: bool = False) -> Column:
    """Return an aggregate for the population or sample standard deviation."""
    return F.sqrt(variance(value, sample))


def kolmogorov_p_value(scaled_statistic: ColumnLike) -> Column:
    """Compute the upper-tail probability of the Kolmogorov distribution.

    For statistics of at least 0.2, 25 series terms give full precision. Below 0.2, the result is 1.
    """
    scaled_statistic = as_column(scaled_statistic)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(25)),
        F.lit(0.0),
        lambda acc, k: acc
        + (k % 2 * 4 - 2) * F.exp(-2 * k * k * scaled_statistic * scaled_statistic),
        _zero_if_negligible,
    )
    return F.when(scaled_statistic < 0.2, 1.0).otherwise(series)


def chi_square_p_value(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Compute the chi-square upper-tail probability using Apache Commons Math, which ships with Spark."""
    statistic = as_column(statistic)
    dof = as_column(dof).cast("double")
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.java_method(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    return F.when(statistic.isNotNull() & (dof > 0), _zero_if_negligible(p_value))


def two_proportion_z(
    successes_a: Column, size_a: Column, successes_b: Column, size_b: Column
) -> Column:
    """Compute the pooled two-proportion z-statistic for b minus a, or null if the pooled rate is 0 or 1."""
    pooled_rate = (successes_a + successes_b) / (size_a + size_b)
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / size_a + 1 / size_b))
    return F.try_divide(successes_b / size_b - successes_a / size_a, standard_error)


def _zero_if_negligible(p_value: Column) -> Column:
    return F.when(p_value < NEGLIGIBLE_P, 0.0).otherwise(p_value)
