"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def _hook(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Least neighbour of each node, joined back to its edges."""
    least = edges.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("least"))
    return edges.join(least, node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a long, b long) with the smallest node it is connected to: node, component.

    Alternates the large-star and small-star steps, which rewire each node's neighbours to the
    smallest of them. Both are joins and pre-aggregated minima, so a node with very many
    neighbours is never gathered in one place. Repeated edges and loops do no harm. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _hook(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _hook(large, "a", "b")
        edges = materialize(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        # In the end every edge leads straight to its component's smallest node; then nothing changes any more.
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
