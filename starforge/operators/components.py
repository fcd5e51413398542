"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.stage import materialize


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and the node itself."""
    if keep_larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if keep_larger:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component``.

    ``links`` has columns a and b, in any direction and number. Rounds of
    linking neighbours to their smallest member turn every component into a
    star; the number of rounds grows with the logarithm of its size. Each round
    is stored, so a lost executor never costs earlier rounds.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    digest = None
    while True:
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == digest:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        digest = now
