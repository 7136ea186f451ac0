"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlang.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for all nodes of ``links`` (a, b).

    Each round joins every node to the smallest neighbour of its larger and then of its smaller neighbours,
    until nothing changes; the number of rounds grows with the logarithm of a component's size. A node with
    many neighbours costs one row per task in the aggregates, and its join is split by the adaptive planner.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = None
    while (state := _checksum(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.where("a > b").groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.where("a > b").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        )
        edges = materialize(small.union(least).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
