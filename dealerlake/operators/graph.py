"""Connected components of a large undirected graph, with DataFrames.

Uses the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). Each step is one
aggregation and one join; the number of rounds grows with the logarithm of
the graph size, not with the length of chains in it. Every round's edge set
is checkpointed so that lineage stays short and a lost executor recomputes
only the current round. A round changed nothing when the edge sets have the
same size and one holds no edge the other lacks (both are distinct sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.relational import join_splitting_hot_keys
from dealerlake.runtime import checkpoint_root


def _both_directions(edges: DataFrame) -> DataFrame:
    """Each edge in both directions.

    Edge sets here are always distinct and oriented (``src > dst``), so the
    reversed copies can never repeat an edge and no de-duplication is needed.
    """
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    nbr = _both_directions(edges)
    smallest = nbr.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        join_splitting_hot_keys(nbr.where(F.col("dst") > F.col("src")), smallest, ["src"])
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    nbr = _both_directions(edges)
    lower = nbr.where(F.col("dst") < F.col("src"))
    smallest = lower.groupBy("src").agg(F.min("dst").alias("m"))
    linked = join_splitting_hot_keys(lower, smallest, ["src"])
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        smallest.select("src", F.col("m").alias("dst"))
    )
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_steps: int = 200) -> DataFrame:
    """Component of every node, labelled by its smallest member.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction). Returns ``node, component``. Raises if the algorithm has not
    converged after ``max_steps`` rounds, which would mean a bug, not a large graph.
    """
    checkpoint_root(nodes.sparkSession)
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    current = oriented.distinct().checkpoint()
    n_current = current.count()
    for _ in range(max_steps):
        after_large = _large_star(current).checkpoint()
        after_small = _small_star(after_large).checkpoint()
        n_after = after_small.count()
        unchanged = n_after == n_current and after_small.exceptAll(current).limit(1).count() == 0
        current, n_current = after_small, n_after
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = _both_directions(current).groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
