"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of a component's size rather than with its diameter, and the number of edges never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import skew_join
from cardsieve.scratch import materialize


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, the smallest reachable node ID.

    An isolated node can be passed as a self-loop.
    """
    oriented_df = graph_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    graph_df = materialize(oriented_df.distinct(), "links")
    edges = graph_df.filter(F.col("high") != F.col("low"))
    for step in cycle([_large_star, _small_star]):
        if _has_converged(edges):
            break
        edges = materialize(step(edges).distinct(), "edges")

    nodes_df = graph_df.select(
        F.explode(F.array("high", "low")).alias("high")
    ).withColumn("low", F.col("high"))
    return (
        edges.unionByName(nodes_df)
        .groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _get_min_neighbours(edges), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning no node with a smaller neighbour has another edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
