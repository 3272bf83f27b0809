"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand()``, they are stable across row ordering, partitioning and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Sample uniformly from ``[0, 1)``. Different salts produce independent samples."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 11) / float(
        2**53
    )


def normal(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log1p(-uniform(seed, f"{salt} radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{salt} angle", *keys))


def weighted_choice(
    random_value: ColumnLike, weights: Mapping[str | int, float]
) -> Column:
    """Map a uniform value in ``[0, 1)`` to a key, with probability proportional to the key's weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative or all zero: {weights}")
    random_value = as_column(random_value)
    *other_keys, last_key = weights
    cum_weights = accumulate(weights.values())
    return F.coalesce(
        *[
            F.when(random_value < bound / total, key)
            for key, bound in zip(other_keys, cum_weights)
        ],
        F.lit(last_key),
    )
