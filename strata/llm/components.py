"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` but the roots; the root is the smallest node reachable.

    Alternates large-star and small-star steps: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Every
    step is one partial aggregation and one join, so a node with very many
    edges is spread over tasks, and the number of steps grows with the
    logarithm of the longest path.  An empty edge table gives an empty result;
    null nodes and loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while (now := _mark(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        met = large.join(small, "a")
        edges = met.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.withColumnRenamed("m", "b")).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
