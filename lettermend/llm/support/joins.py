"""Skew-resistant joins and graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.sources.scratch import materialize

NUM_SALT_BUCKETS = 1024


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with one row per ``join_key``.

    The salt is a hash of the ``spread_by`` column. Lookup rows are replicated only for the salts
    that occur with their key, so hot keys are spread across partitions without needlessly
    replicating rare keys.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each ``node`` to its component's minimum, ``root``.

    Root nodes are omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and converge in roughly O(log n)
    iterations, even on a path graph.
    """
    oriented_edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined_df = salted_left_join(edges, min_neighbours, "other", spread_by="node")
    return joined_df.selectExpr("node", "coalesce(lowest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_left_join(
        edges, _find_min_neighbours(edges), "node", spread_by="other"
    )
    return joined_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_upper").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter("down > 0 AND n > 1").count() == 0
