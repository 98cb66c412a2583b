"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.session import shared_dir


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them, the node included.

    One way only smaller neighbours count, both ways only larger ones move.
    """
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.join(smallest, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    others = moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(smallest.toDF("a", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges``.

    ``edges`` has two id columns; loops, repeated and reversed edges do no
    harm. Stars are turned around until each node points at the smallest one,
    which takes about as many rounds as the longest chain has binary digits.
    Each round is kept in the shared folder.
    """
    shared_dir(edges.sparkSession)
    first, second = edges.columns
    current = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current, before = current.where("a > b").distinct().checkpoint(), None
    while True:
        current = _toward_smallest(_toward_smallest(current, both_ways=True), both_ways=False).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return current.toDF("id", "component").union(roots)
