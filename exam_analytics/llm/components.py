"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Returns ``node`` and ``root``, one row per linked node. Each
    round lets every node hand its larger neighbours, then its smaller ones, to
    its smallest neighbour, so path lengths halve and no node gathers its
    neighbours in memory. Every round is written to the shared folder.
    """
    edges = store(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _towards_smallest(both, larger=True)
        edges = store(_towards_smallest(edges, larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace each edge of a node by one to the smallest node beside it."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(smallest, "a").withColumn("least", F.least("a", "least"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()
