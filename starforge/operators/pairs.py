"""Pairs of items that share a group, with large groups split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1024


def pairs_within(df: DataFrame, group: Sequence[str], item: str, chunk: int = DEFAULT_CHUNK,
                 left: str = "item_a", right: str = "item_b") -> DataFrame:
    """Every (group, left, right) with left < right among a group's distinct items.

    A plain self-join on the group key builds all k*k/2 pairs of a k-item group
    in one task. Here a group of k items is cut into s = ceil(k / chunk) slices
    by item hash; slice i's items are joined with all k items, routed by
    (group, slice), so a large group's pairs are built by s tasks of at most
    ``chunk`` x k each. Each pair is still produced exactly once: its smaller
    item sits in exactly one slice. Small groups (s = 1) pass as before.
    """
    group = list(group)
    items = df.select(*group, item).distinct()
    sizes = items.groupBy(*group).agg(F.count(F.lit(1)).alias("_k"))
    sliced = items.join(sizes, group).withColumn(
        "_s", F.ceil(F.col("_k") / F.lit(chunk)).cast("int"))
    lhs = sliced.select(*group, F.col(item).alias(left),
                        F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int").alias("_slice"))
    rhs = sliced.select(*group, F.col(item).alias(right),
                        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slice"))
    return (lhs.join(rhs, group + ["_slice"]).where(F.col(left) < F.col(right))
            .select(*group, left, right))
