"""Arithmetic and binning expressions that never raise or produce NaN."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Perform true division, returning 0 if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def log1p_or_zero(value: ColumnLike) -> Column:
    """Compute ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(as_column(value), F.lit(0.0)))


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def label_by_threshold(
    value: ColumnLike, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold is strictly greater than the value, or ``default`` if there is none."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value < threshold, label) for label, threshold in thresholds.items()],
        F.lit(default)
    )


def right_closed_bins(
    value: ColumnLike, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label values by ``(edge, next edge]`` bin. The last bin is unbounded; values <= the first edge map to null."""
    value = as_column(value)
    bins = list(zip(edges, labels, strict=True))
    return F.coalesce(*[F.when(value > edge, label) for edge, label in reversed(bins)])


def band_lookup(
    value: ColumnLike, bands: Mapping[str | int, tuple[float, float]]
) -> Column:
    """Return the key of the ``[start, end)`` band containing the value, or null if none matches."""
    value = as_column(value)
    return F.coalesce(
        *[
            F.when((value >= start) & (value < end), key)
            for key, (start, end) in bands.items()
        ]
    )


def exact_product(left: ColumnLike, right: ColumnLike) -> Column:
    """Multiply two counts as decimals, avoiding overflow and rounding so fractions can be compared exactly."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
