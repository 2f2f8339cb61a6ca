"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.common import store
from dealerlake.operators.relational import join_splitting_hot_keys


def _with_least(edges: DataFrame) -> DataFrame:
    """``u, v`` with the smallest id ``m`` among u and its neighbours v."""
    return join_splitting_hot_keys(edges, edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), ["u"])


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges point to the smaller node."""
    around = _with_least(edges)
    moved = around.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(around.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def are_stars(edges: DataFrame) -> bool:
    """Whether each node of ``edges`` either has one link to a smaller node, or only links from larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 and down > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id) for each node of the undirected edges ``u, v``, except the smallest nodes themselves.

    Each step is stored, so a lost executor repeats one step at most. The number of steps grows with the
    logarithm of the nodes; edges that already form stars take none.
    """
    edges = store(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "edges")
    while not are_stars(edges):
        edges = store(small_star(large_star(edges)), "edges")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
