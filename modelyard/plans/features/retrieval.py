"""Embedding retrieval by cosine similarity."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.draws import DEFAULT_SEED
from modelyard.operators.similarity import (
    is_valid_vector,
    compute_mean_vectors,
    cosine_knn_join,
    approximate_cosine_knn_self_join,
    to_normalised_points,
)
from modelyard.sources.tables import read_table

__all__ = ["similarity_topk", "similarity_topk_approx"]

DIMENSIONS = 64


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", DIMENSIONS)
    )


def similarity_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact top ``k`` vectors by cosine similarity to each label's centroid.

    These are the most representative items for a label. Every valid vector is a candidate regardless of its own
    label, and ties are broken by lowest ``vec_id``.
    """
    vectors = _read_valid_embeddings(spark, data_dir)
    centroids = compute_mean_vectors(
        vectors.dropna(subset=["label"]), "label", "embedding", DIMENSIONS
    )
    queries = to_normalised_points(
        centroids.filter(is_valid_vector("embedding", DIMENSIONS)), "label", "embedding"
    )
    neighbours = cosine_knn_join(
        queries, to_normalised_points(vectors, "vec_id", "embedding"), k
    )
    return neighbours.selectExpr(
        "int(id) as query_label", "rank as hit_rank", "neighbour_id as vec_id", "cosine"
    )


def similarity_topk_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    recall: float = 0.85,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each vector's approximate ``k`` nearest neighbours at the target ``recall``, without comparing all pairs.

    Used for related-item retrieval. True neighbours may be missed, but each returned ``cosine`` is exact and every
    vector gets a full set of results. The more clustered the vectors are, the fewer comparisons are needed.
    """
    neighbours = approximate_cosine_knn_self_join(
        to_normalised_points(
            _read_valid_embeddings(spark, data_dir), "vec_id", "embedding"
        ),
        k,
        recall,
        seed,
    )
    return neighbours.selectExpr(
        "id as vec_id", "rank as hit_rank", "neighbour_id", "cosine"
    )
