"""Connected components of a large undirected graph, as DataFrame joins and aggregates.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a handful of aggregates and joins over the edge
list, the number of rounds grows only logarithmically with the graph, and no node's whole
neighbourhood is ever collected into one task. Each round's edges are checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = _symmetric(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges).where(F.col("v") < F.col("u"))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(low, "u")
    pairs = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return pairs.where(F.col("a") != F.col("b")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Exact stop test: every larger node a has one parent b, and no parent has a parent itself.

    Then the edges are disjoint stars around their smallest nodes, which are the components.
    Costs one aggregate and one semi-join over the edge list.
    """
    parents = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if not parents.where(F.col("n") > 1).isEmpty():
        return False
    nested = edges.join(parents.select(F.col("a").alias("b")), "b", "left_semi")
    return nested.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of an edge list (columns a, b: bigint) to the smallest node of its component.

    Returns (node, component). Self-loops and repeated edges are allowed.
    """
    current = (
        edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    while not _is_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    # After convergence every edge is (node, root) with root the smallest node of its component.
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).distinct()
