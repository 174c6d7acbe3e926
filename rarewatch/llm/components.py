"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .base import stored


def _hooked(edges: DataFrame) -> DataFrame:
    """Every neighbour of a node, and the node, linked to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    far = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return far.unionByName(least.select("a", F.col("root").alias("b"))).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge (a, b): the smallest node that it reaches.

    Each pass links the neighbours of a node to their smallest, which about
    halves the distances, until only stars around the roots are left.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while True:
        leaves_with_two = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1)
        inner = edges.select(F.col("b").alias("a")).distinct().join(edges, "a").limit(1)
        if leaves_with_two.isEmpty() and inner.isEmpty():
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        edges = stored(_hooked(edges), "links")
