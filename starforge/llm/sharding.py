"""Range sharding by sampled splitters, with shards of nearly equal bytes."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 40
# A range with more than this share of a shard is subdivided.
OVERFULL = 0.25


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at or below ``key``: first which block, then where."""
    wide = int(len(splitters) ** 0.5) + 1
    blocks = [splitters[i:i + wide] for i in range(0, len(splitters), wide)]
    block = F.greatest(F.size(F.filter(F.lit([b[0] for b in blocks]), lambda s: s <= key)),
                       F.lit(1))
    return ((block - 1) * wide
            + F.size(F.filter(F.element_at(F.lit(blocks), block), lambda s: s <= key)))


def _of_part(values: list[int]) -> Column:
    return F.element_at(F.lit(values), F.col("_part") + 1)


def _sizes(rows: DataFrame, size: str) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every part."""
    found = rows.groupBy("_part").agg(F.sum(size), F.count(F.lit(1))).collect()
    return {r[0]: (r[1], r[2]) for r in found}


def assign_shards(rows: DataFrame, shards: int, key: str, size: str, row_id: str) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in its shard) to ``rows``.

    Rows are range-partitioned by ``key``, a long such as a digest of what
    should stay together. Splitters are quantiles of a sample that draws rows
    in proportion to ``size`` (positive). Every range is then counted exactly,
    and overfull ones are subdivided: between keys, and where a single key is
    overfull, between its rows. Ranges go to shards largest first, each to the
    emptiest. So the rows of a key share a shard unless that key alone fills
    over a quarter of one.

    Only splitters, range sizes and keys larger than a shard reach the driver, 64
    or so for each shard. ``rows`` is read several times: pass narrow, stored rows.
    A null key is that of 0; an empty table gives no rows. Columns named ``shard``
    and ``slot`` are replaced.
    """
    total = rows.agg(F.sum(size)).first()[0]
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = shards * RANGES_PER_SHARD
    key_of = F.coalesce(F.col(key), F.lit(0))
    # Depends on the row alone, so that a rerun draws the same sample.
    draw = F.pmod(F.xxhash64(row_id, key, F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.where(draw < F.col(size) * (SAMPLES_PER_RANGE * ranges / total))
    splitters = sample.agg(F.percentile_approx(
        key_of, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    heavy = [r[0] for r in rows.groupBy(key_of.alias("key")).agg(F.sum(size).alias("held"))
             .where(F.col("held") > total / shards).sort("key").collect()]  # fewer than shards
    own_range = F.array_position(F.lit(heavy or [None]).cast("array<long>"), key_of)
    is_heavy = F.coalesce(own_range, F.lit(0)) > 0
    placed = rows.withColumn("_part", F.when(is_heavy, ranges + own_range).otherwise(
        _range_of(key_of, sorted(set(splitters or [0])))).cast("int"))

    sizes, most = _sizes(placed, size), OVERFULL * total / shards
    cuts = [-(-4 * sizes.get(p, (0, 0))[0] // int(most + 1)) for p in range(max(sizes) + 1)]
    cuts = [c if c > 4 else 1 for c in cuts]
    if max(cuts) > 1:
        within = F.when(is_heavy, F.xxhash64(row_id, F.lit("cut"))).otherwise(F.xxhash64(key_of, F.lit("cut")))
        placed = placed.withColumn("_part", _of_part([0, *accumulate(cuts)])
                                   + F.pmod(within, _of_part(cuts)).cast("int"))
        sizes = _sizes(placed, size)

    held, rows_in = [(0, s) for s in range(shards)], [0] * shards
    shard_of, first_slot = [0] * (max(sizes) + 1), [0] * (max(sizes) + 1)
    for part in sorted(sizes, key=lambda p: (-sizes[p][0], p)):
        filled, shard = held[0]
        heapq.heapreplace(held, (filled + sizes[part][0], shard))
        shard_of[part], first_slot[part] = shard, rows_in[shard]
        rows_in[shard] += sizes[part][1]
    place = F.row_number().over(Window.partitionBy("_part").orderBy(row_id, key, size))
    return placed.withColumns({
        "shard": _of_part(shard_of), "slot": _of_part(first_slot).cast("long") + place - 1,
    }).drop("_part")
