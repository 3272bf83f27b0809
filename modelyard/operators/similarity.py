"""Cosine similarity search. For unit vectors, the smallest Euclidean distance gives the highest cosine similarity."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import DEFAULT_SEED
from modelyard.functions.matrices import as_lists, as_matrix
from modelyard.operators.neighbours import approximate_knn_self_join, nearest_to_few

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_valid_vector(vector_col: str, dimensions: int) -> Column:
    """Check that a vector has the expected length, only finite elements, and at least one non-zero element."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    # Also rejects NaN and nulls: NaN sorts above infinity, and array_contains is null given a null and no match.
    is_finite = (max_value < math.inf) & ~F.array_contains(vector_col, -math.inf)
    return (
        (F.size(vector_col) == dimensions)
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )


def compute_mean_vectors(
    df: DataFrame, key_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Compute the element-wise mean vector for each key."""
    mean_exprs = ", ".join(
        f"avg(`{vector_col}`[{index}])" for index in range(dimensions)
    )
    return df.groupBy(key_col).agg(F.expr(f"array({mean_exprs})").alias(vector_col))


def to_normalised_points(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """L2-normalise the vectors and return them as ``id`` and ``point`` columns for the kNN joins."""
    point = F.arrow_udf(_l2_normalise, "array<double>")(vector_col)
    return df.select(F.col(key_col).cast("bigint").alias("id"), point.alias("point"))


def _l2_normalise(vectors: pa.Array) -> pa.Array:
    matrix = as_matrix(vectors).astype(float)
    return as_lists(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))


def cosine_knn_join(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top ``k`` candidates as ``id``, ``rank``, ``neighbour_id`` and ``cosine``.

    Both inputs must be normalised with ``to_normalised_points``.
    """
    return _with_cosine(nearest_to_few(queries, candidates, k))


def approximate_cosine_knn_self_join(
    points: DataFrame, k: int, recall: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Approximate ``cosine_knn_join`` for every point against all others, with the given target ``recall``."""
    return _with_cosine(approximate_knn_self_join(points, k, recall, seed))


def _with_cosine(neighbours: DataFrame) -> DataFrame:
    return neighbours.selectExpr(
        "id", "rank", "neighbour_id", "1 - squared_distance / 2 as cosine"
    )
