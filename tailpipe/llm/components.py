"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.session import write_once


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _pointed(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the least node next to it."""
    near = _both_ways(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = near.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("least"))
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame, job: str) -> DataFrame:
    """The least node that each node of the edges (a, b) can reach, as (node, component).

    Alternates between pointing larger and smaller neighbours at the least one
    until every component is a star.  The number of rounds grows with the
    logarithm of the number of nodes, and no step gathers a node's neighbours.
    """
    before = None
    while True:
        edges = write_once(_pointed(_pointed(edges, larger=True), larger=False), job)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
