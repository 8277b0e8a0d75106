"""Connected components of large graphs, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge table ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, and then its smaller ones, to its smallest neighbour.  The
    number of steps grows with the logarithm of the graph, rows never grow,
    and each step is checkpointed to the folder all executors share.
    """

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        # Rows (a, b) with a > b; the smallest neighbour may be the node itself.
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        linked = both.join(smallest, "a")
        if larger:
            out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        else:
            out = linked.select(F.col("b").alias("a"), F.col("to").alias("b")).union(smallest.select("a", "to"))
        return out.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        edges = step(step(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
