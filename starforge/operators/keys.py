"""Dense, repeatable surrogate keys without a single-task global sort.

A global ``row_number()`` sends every row through one task. Instead the rows are
cut into ranges of the leading order column, at its approximate quantiles; each
range is counted (a partial aggregation, so only one row per range and task is
shuffled), a running sum over the small table of range counts gives each range
its offset, and a ``row_number`` inside each range, shuffled by range, adds the
position. The key is ``offset + position``: exactly 1..n in the requested order,
whatever the input partitioning.

Because business ids are unique (or fan out by a small bounded factor), ranges
between quantiles hold nearly equal numbers of rows, also when ids have large
gaps or outliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators import stage

DEFAULT_ROWS_PER_RANGE = 1 << 17
MAX_RANGES = 1 << 14


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def range_cuts(probe: DataFrame, column: str, rows_per_range: int) -> list[float]:
    """Ascending values that cut ``column`` into ranges of about ``rows_per_range`` rows.

    They are approximate quantiles, with an error of a quarter of a range's share.
    No cut means that all rows fit into one range, or share one id.
    """
    ranges = min(MAX_RANGES, math.ceil(probe.count() / rows_per_range))
    if ranges < 2:
        return []
    cuts = probe.agg(F.percentile_approx(
        column, [i / ranges for i in range(1, ranges)], 4 * ranges)).first()[0]
    # Doubles keep the order of all longs, and that is all the ranges need.
    return sorted({float(c) for c in cuts or []})


def id_ranges(df: DataFrame, column: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``_range``: 0 for ids below the first cut and NULL, rising with ``column``."""
    from pyspark.ml.feature import Bucketizer
    ids = df.withColumn("_id", F.coalesce(F.col(column).cast("double"), F.lit(-math.inf)))
    return Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_id",
                      outputCol="_range").transform(ids).drop("_id")


def dense_keys(df: DataFrame, key: str, order: Sequence[str], *, range_column: str | None = None,
               rows_per_range: int | None = None, materialize: bool = False,
               stats_from: DataFrame | None = None) -> DataFrame:
    """Add ``key`` = 1..n following ``order`` (ascending, NULLs first).

    ``range_column`` (default: the first order column) must be a numeric
    column that leads the order. ``materialize`` stages the input as Parquet in the
    shared checkpoint folder first, so an expensive input plan is computed once
    rather than once per pass; use it for facts built from joins.
    ``stats_from`` is a cheaper frame holding every value of ``range_column``
    (typically the source table the rows are built from); the range bounds are
    then read from it instead of from ``df``. Only the ranges depend on them,
    never the keys. A table that fits into one range is numbered by one task.
    """
    range_column = range_column or order[0]
    if materialize:
        df = stage.materialize(df, "keys")
    cuts = range_cuts(df if stats_from is None else stats_from, range_column,
                      rows_per_range or DEFAULT_ROWS_PER_RANGE)
    if not cuts:
        return df.withColumn(key, F.row_number().over(Window.orderBy(*_order(order))).cast("long"))
    tagged = id_ranges(df, range_column, cuts)
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .cast("long").alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*_order(order))
    # At most MAX_RANGES rows of two numbers, whatever the input size, so the
    # offset table is always safe to broadcast.
    keyed = (tagged.join(F.broadcast(offsets), "_range")
             .withColumn(key, (F.col("_offset") + F.row_number().over(within)).cast("long")))
    return keyed.drop("_range", "_offset")


def keep_keys(rows: DataFrame, known: DataFrame, key: str, business: Sequence[str],
              top: int) -> DataFrame:
    """Add ``key`` to ``rows``: the one that ``known`` has for the same ``business`` columns
    (NULL equals NULL), else a new one after ``top``, in their order.

    ``top`` is the highest key ever given, also to rows that are gone, so no key
    comes back with another meaning. The rows are stored with the keys found, so
    they are computed and joined once.
    """
    old = known.select(F.col(key).alias("_known"), *[F.col(c).alias(f"_known_{c}") for c in business])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in business])
    rows = stage.materialize(rows.join(old, same, "left").select(*rows.columns, F.col("_known").alias(key)), "keys")
    new = dense_keys(rows.where(F.col(key).isNull()).drop(key), key, business)
    return rows.where(F.col(key).isNotNull()).unionByName(
        new.withColumn(key, F.col(key) + F.lit(top).cast("long")))


def global_rank(df: DataFrame, out: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``out`` = 1-based position of each row in a total ``order``.

    For orders whose leading column has heavy ties (scores, counts, amounts),
    where id ranges cannot bound the groups. ``orderBy`` range-partitions by
    sampled boundaries, so partitions stay balanced however skewed the values.
    Each row's id within its sorted partition plus the row count of the earlier
    partitions is its rank. The sorted rows, ids included, are staged as
    Parquet first so both passes see the same ids; the offset table has one row per partition,
    a size bounded by the partition count, so it is broadcast.
    """
    ordered = df.orderBy(*_order(order)).withColumn("_mid", F.monotonically_increasing_id())
    ordered = stage.materialize(ordered, "rank")
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .cast("long").alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_p"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranked.withColumn(out, (F.col("_off") + position + 1).cast("long"))
            .drop("_mid", "_p", "_off"))
