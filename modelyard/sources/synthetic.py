"""Seeded synthetic tables of any size, for testing a job before real data is available."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions import draws

# Builds a column from the seed and the column's name. It may refer to ``row_id`` and to earlier columns.
type Generator = Callable[[int, str], Column]


def generate_table(
    spark: SparkSession,
    num_rows: int,
    generators: Mapping[str, Generator],
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Generate a DataFrame with ``row_id`` and one column per generator, reproducible on any cluster size."""
    df = spark.range(num_rows).toDF("row_id")
    for name, generator in generators.items():
        df = df.withColumn(name, generator(seed, name))
    return df


def uniform(low: float, high: float) -> Generator:
    """Return a generator of uniformly distributed doubles in ``[low, high)``."""
    return lambda seed, name: low + (high - low) * draws.uniform(seed, name, "row_id")


def integers(low: int, high: int) -> Generator:
    """Return a generator of uniformly distributed integers in ``[low, high)``."""
    return lambda seed, name: F.floor(uniform(low, high)(seed, name)).cast("int")


def normal(mean: Column | float, std_dev: float) -> Generator:
    """Return a generator of normally distributed values. ``mean`` may be an expression over earlier columns."""
    return lambda seed, name: mean + std_dev * draws.normal(seed, name, "row_id")


def choice(weights: Mapping[str | int, float]) -> Generator:
    """Return a generator that samples each key with probability proportional to its weight."""
    return lambda seed, name: draws.weighted_choice(
        draws.uniform(seed, name, "row_id"), weights
    )


def bernoulli(probability: Column | float) -> Generator:
    """Return a generator of 0/1 values. The ``probability`` of a 1 may depend on earlier columns."""
    return lambda seed, name: (draws.uniform(seed, name, "row_id") < probability).cast(
        "int"
    )


def evenly_spaced(start: float, stop: float, num_rows: int) -> Generator:
    """Return a generator of ``num_rows`` evenly spaced values from ``start`` to ``stop`` inclusive."""
    return lambda seed, name: start + (stop - start) * F.col("row_id") / max(
        num_rows - 1, 1
    )
