"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.operators.joins import lookup_join
from modelyard.session import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a ``left``/``right`` edge list with its ``component``, the smallest reachable node id.

    Component roots are omitted. Neighbours are only aggregated, never collected into lists, and the number of
    iterations is logarithmic in the longest path. Self-loops, duplicate edges and null endpoints are ignored.
    """
    endpoints = alias_columns(
        high=F.greatest("left", "right"), low=F.least("left", "right")
    )
    edges = materialise(edge_list.select(*endpoints).filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(edges))
        if _is_star_forest(edges):
            break
        edges = materialise(_large_star(edges))
    return edges.toDF("node", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _smallest_neighbours(edges), ["high"])
    return joined.select(
        *alias_columns(high="if(low = smallest, high, low)", low="smallest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(has_smaller="max(is_high) = 1", degree=F.count("*"))
    )
    return degrees.filter("has_smaller and degree > 1").count() == 0
