"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a pre-aggregated minimum and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("least"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its minimum neighbour."""
    large_star = edges.join(_min_neighbours(edges).toDF("low", "least"), "low", "left")
    large_star = large_star.select("high", F.coalesce("least", "low").alias("low"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = large_star.join(_min_neighbours(large_star), "high")
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.where("is_leaf AND degree > 1").count() == 0


def connected_components(raw_edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each `node` and its `component`, the minimum reachable ID, omitting the root nodes.

    `raw_edges` has two ID columns. Duplicate edges are allowed; self-loops and edges with a null
    endpoint are ignored.
    """
    valid_edges = raw_edges.toDF("a", "b").where("a != b")
    edges = valid_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_contract_edges(edges))
    return edges.toDF("node", "component")
