"""Exact Jaccard similarity join of texts, by regions around pivot shingles.

The distance of two shingle sets is the size of their symmetric difference.
All shingles are put into one order, rare ones first. Each shingle is a pivot,
and a pair of documents belongs to the region of the first pivot that both
hold. A document with p shingles before a pivot is at least p away from any
document whose shared part starts there, so the triangle inequality bounds the
regions that it has to be copied to: only about its first 15% of shingles at a
similarity of 0.85. Most regions hold one document and vanish.

Over the whole table, documents would make poor pivots: unrelated texts are all
equally far apart, and no region could be left out. Within a large region texts
lie close together, so there documents are the pivots (see ``regions``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.llm.ids import stored_ids
from starforge.llm.regions import cut_regions
from starforge.llm.runtime import map_batches, prepare, release_memory
from starforge.llm.shingles import shingle_sets
from starforge.operators.stage import materialize

# Shingles in this many documents or more come last in the order.
COMMON = 64
MOST_COMMON = 1 << 20
# Regions up to this size list their pairs; larger ones are cut and compared as matrices.
SMALL_REGION = 64
COLUMNS = 2048
CLASSES = 256


def _window(size: int, percent: int) -> int:
    """How many first shingles of a set must include one of any similar set."""
    return size - -(-percent * size // 100) + 1


def _longs(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _rows(columns: dict, lists: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        **columns, **{name: pa.array(v, pa.list_(pa.int64())) for name, v in lists.items()}})


def _summaries(words: int, percent: int):
    """Size, digest, first shingles and the number of shingles in each of 256 classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"].to_pylist(), words)
            counts = [np.bincount((s & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
                      .clip(max=255).astype("u1").tobytes() for s in sets]
            sums = [((s * (s >> np.uint64(7) | np.uint64(1))).sum(), s.sum()) for s in sets]
            yield _rows({"doc_id": batch["doc_id"], "size": pa.array(map(len, sets), pa.int64()),
                         "digest": [f"{a:x}-{b:x}" for a, b in sums], "classes": counts},
                        {"first": [_longs(s[:3 * _window(len(s), percent) // 2]) for s in sets]})
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"].to_pylist(), words)
            yield _rows({"doc_id": batch["doc_id"]}, {"first": [_longs(s) for s in sets]})
    return run


def _half(shingle: str) -> Column:
    """The low 32 bits: enough to order shingles by, where a clash does no harm."""
    return F.shiftright(F.shiftleft(shingle, 32), 32).cast("int")


def _windows(common, percent: int, short_ones: bool):
    """Place of each shingle in its document's window, in the common order.

    The stored first shingles may hold too few rare ones; ``short_ones`` lists
    those documents instead, and they come again with their full sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = common.value
        for batch in batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["size"].to_numpy()
            lengths = pc.list_value_length(batch["first"]).to_numpy()
            values = batch["first"].flatten().to_numpy()
            half = values.astype(np.int32)
            at = np.searchsorted(often, half)
            last = (often[np.minimum(at, len(often) - 1)] == half if len(often)
                    else np.zeros(len(values), bool))
            windows = sizes + (-percent * sizes) // 100 + 1  # as _window, for all rows
            starts = np.cumsum(lengths) - lengths
            rare = lengths - np.add.reduceat(np.append(last, False), starts) * (lengths > 0) \
                if len(lengths) else lengths
            short = (rare < windows) & (lengths < sizes)
            if short_ones:
                yield pa.RecordBatch.from_pydict({"doc_id": ids[short]})
                continue
            doc = np.repeat(np.arange(len(ids)), lengths)
            order = np.lexsort((values.view(np.uint64), last, doc))
            place = np.arange(len(values)) - starts[doc]
            keep = (place < windows[doc]) & ~short[doc]
            yield pa.RecordBatch.from_pydict({
                "shingle": values[order][keep], "doc_id": ids[doc[keep]],
                "size": sizes[doc[keep]].astype(np.int32), "place": place[keep].astype(np.int32)})
    return run


MEMBER = "a long, b long, region long"


def _pairs(percent: int):
    """Rows come by region. Pairs that may be similar; members with -size where a region is large."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = np.zeros((4, 0), np.int64), None
        for batch in batches:
            now = np.stack([batch[c].to_numpy().astype(np.int64)
                            for c in ("shingle", "doc_id", "size", "place")])
            if passing is not None:  # a large region goes on as it comes
                more = now[0] == passing
                yield large(now[:, more])
                now = now[:, ~more]
            now = np.concatenate((held, now), axis=1)
            if not now.shape[1]:
                continue
            starts = np.flatnonzero(np.concatenate(([True], now[0, 1:] != now[0, :-1])))
            held, passing = now[:, starts[-1]:], None
            yield from found(now[:, :starts[-1]], starts[:-1])
            if held.shape[1] > SMALL_REGION:
                yield large(held)
                held, passing = held[:, :0], held[0, 0]
        if held.shape[1]:
            yield from found(held, np.zeros(1, np.int64))

    def large(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": rows[1], "b": -rows[2], "region": rows[0]})

    def found(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(starts):
            return
        lengths = np.diff(np.append(starts, rows.shape[1]))
        a, b, region = [], [], []
        for length in np.unique(lengths[lengths > 1]).tolist():  # regions of one size at once
            at = starts[lengths == length]
            if length > SMALL_REGION:
                own = (at[:, None] + np.arange(length)).ravel()
                a.append(rows[1, own])
                b.append(-rows[2, own])
                region.append(rows[0, own])
                continue
            i, j = np.triu_indices(length, 1)
            i, j = (at[:, None] + i).ravel(), (at[:, None] + j).ravel()
            size = rows[2, i] + rows[2, j]
            # Shingles before the pivot aren't shared.
            shared = np.minimum(rows[2, i] - rows[3, i], rows[2, j] - rows[3, j])
            near = 100 * shared >= percent * (size - shared)
            i, j = i[near], j[near]
            a.append(np.minimum(rows[1, i], rows[1, j]))
            b.append(np.maximum(rows[1, i], rows[1, j]))
            region.append(np.zeros(len(i), np.int64))
        if a:
            yield pa.RecordBatch.from_pydict({
                "a": np.concatenate(a), "b": pa.array(np.concatenate(b)),
                "region": np.concatenate(region)})
    return run


def _may_link(percent: int):
    """Pairs whose sizes and class counts allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[f"classes_{s}"].to_pylist()), "u1")
                        .reshape(-1, CLASSES).astype(np.int16) for s in "ab")
            size = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            shared = (size - np.abs(one - two).sum(axis=1)) // 2  # at most
            near = 100 * shared >= percent * (size - shared)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["one"], batch["two"]):
                one, two = one.values.to_numpy(), two.values.to_numpy()
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links within one block of a large region, as few as connect the same documents."""
    ids, sets = block["doc_id"].to_numpy(), block["first"].combine_chunks()
    sizes, flat = pc.list_value_length(sets).to_numpy(), sets.flatten().to_numpy()
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    often = count > 1  # all others are shared by none
    used = often[column]
    row, column = np.repeat(np.arange(len(ids)), sizes)[used], (np.cumsum(often) - 1)[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        part = np.zeros((len(ids), COLUMNS), np.float32)
        part[row[own], column[own] - start] = 1
        shared += part @ part.T
    # Whole numbers below 2 ** 24, so single precision is exact.
    linked = (100 + percent) * shared >= percent * (sizes[:, None] + sizes).astype(np.float32)
    a, b, left = [], [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            i = reached.pop()
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            a += [ids[i]] * len(new)
            b += ids[new].tolist()
            reached += new.tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare_block(percent: int):
    def run(block: pa.Table) -> pa.Table:
        links = _block_links(block, percent)
        release_memory()
        return links
    return run


def similar_groups(docs: DataFrame, percent: int = 85, words: int = 4) -> DataFrame:
    """Group texts that are linked by similarity: doc_id, ``n_shingles``, ``component_id``.

    Two documents link when their sets of ``words``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest doc_id that
    links reach. A text with fewer words is one shingle; one without words, or
    null, links with nothing. Rows of one doc_id are taken for one document each
    and share a component if their texts do. ``docs`` has doc_id (long) and text.

    Equal sets are joined first and one document stands for all. No text is cut,
    no region is capped: regions with over 64 documents are cut into cells around
    pivot documents, and cells are compared in blocks of some 1,000 documents or
    500,000 shingles, each by itself.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select("doc_id", "text")
    summaries = materialize(map_batches(
        docs, _summaries(words, percent),
        "doc_id long, size long, digest string, classes binary, first array<long>"), "shingles")
    groups = materialize(summaries.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.count("size").alias("copies")), "groups")
    copies = summaries.where("size > 0").select("doc_id", "digest").join(
        groups.where("copies > 1"), "digest").where("doc_id != leader").select("doc_id")
    leaders = summaries.where("size > 0").join(stored_ids(copies), "doc_id", "left_anti")

    common = (leaders.select(F.explode("first").alias("shingle"))
              .select(_half("shingle").alias("shingle")).groupBy("shingle").count()
              .where(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle")
              .limit(MOST_COMMON).toPandas()["shingle"].to_numpy(np.int32))
    common = spark.sparkContext.broadcast(np.sort(common))

    def full_sets(ids: DataFrame) -> DataFrame:
        return map_batches(docs.join(stored_ids(ids), "doc_id", "left_semi"),
                           _full_sets(words), "doc_id long, first array<long>")

    short = map_batches(leaders, _windows(common, percent, True), "doc_id long")
    longer = full_sets(short).withColumn("size", F.size("first").cast("long"))
    window = "shingle long, doc_id long, size int, place int"
    columns = ["doc_id", "size", "first"]
    members = map_batches(leaders.select(columns).unionByName(longer.select(columns)),
                          _windows(common, percent, False), window)
    found = materialize(map_batches(
        members.repartition("shingle").sortWithinPartitions("shingle"), _pairs(percent), MEMBER),
        "regions")

    # The difference of two sets is at least the sum of differences over the classes.
    classes = leaders.select("doc_id", "size", "classes")
    pairs = found.where("b >= 0").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"),
                                          F.col("classes").alias(f"classes_{side}")), side)
    pairs = materialize(map_batches(pairs, _may_link(percent), "a long, b long"), "pairs")
    sets = materialize(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "sets")
    links = map_batches(
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("first").alias("one")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("first").alias("two")), "b"),
        _similar(percent), "a long, b long")

    large = found.where("b < 0").select("region", F.col("a").alias("doc_id"),
                                        (-F.col("b")).alias("size"), F.lit(True).alias("far"))
    large_sets = materialize(full_sets(large.select("doc_id")), "sets")
    pivot_links, cells = cut_regions(large, large_sets, percent)
    # Far documents are compared with all of their cell: their slices come first, and
    # each is paired with every other slice.
    far, slices = F.col("far_slices"), F.col("far_slices") + F.col("near_slices")
    own = F.when(F.col("far"), F.pmod(F.xxhash64("doc_id"), far)).otherwise(
        far + F.pmod(F.xxhash64("doc_id"), F.col("near_slices"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("far"), slices).otherwise(far) - 1))
    blocks = (cells.withColumn("own", own).withColumn("slices", slices).withColumn("other", other)
              .where("slices = 1 or own != other")
              .select("doc_id", "region", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    large_links = (blocks.join(large_sets, "doc_id")
                   .groupBy("region", "i", "j").applyInArrow(_compare_block(percent), "a long, b long")
                   .unionByName(pivot_links))

    components = connected_components(links.unionByName(large_links))
    ids = groups.join(components, F.col("leader") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "leader").alias("component"))
    return (summaries.select("doc_id", F.col("size").alias("n_shingles"),
                             F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(ids, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
