"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.llm.staging import stage


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the ``larger`` (or else the smaller) neighbours of every node to the smallest node next to it."""
    near = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Rebalanced, so that the join below has plain shuffles on both sides and can split the neighbours of a hub.
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).hint("rebalance")
    met = near.join(least, "a")
    moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``edges`` (a, b) that isn't itself the smallest.

    Nodes are linked to ever smaller neighbours until every component is a
    star; the number of passes grows with the logarithm of its width.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + least(up, 1) * down > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stage(star(star(edges, True), False), "edges")
