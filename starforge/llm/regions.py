"""Jaccard join of the documents of large regions, by pivot documents.

The Jaccard distance, one minus the similarity, is a metric. Every region picks
some of its documents as pivots, and each document belongs to the cell of its
nearest pivot. By the triangle inequality, a document that links with a member
of another cell is at most two link distances further from that cell's pivot
than from its own, so it is copied there if it lies in this window. Each linked
pair thus meets in some cell, and cells are cut again in the same way.

Documents that link with a pivot are connected through it and needn't be
compared with each other, only with those further out. So a group of near
copies takes one comparison for each, not one for each pair.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.runtime import release_memory
from starforge.operators.stage import materialize

PIVOTS = 16
# Two slices of a cell are compared in one task: some 1,000 documents or 500,000 shingles.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 19
ROUNDING = 1e-9

_FOUND = "region long, pivot long, doc_id long, size long, distance double, far boolean"


def _to_pivots(percent: int):
    """Which pivots' cells each document of a slice belongs to, and how far it is from them."""
    def run(rows: pa.Table) -> pa.Table:
        ids, chosen = rows["doc_id"].to_numpy(), rows["chosen"].to_numpy()
        sets = rows["first"].combine_chunks()
        sizes, flat = pc.list_value_length(sets).to_numpy().astype(np.int64), sets.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        pivots, distances, nears = [], [], []
        # All slices of a region must come to the same pivots, so their order is fixed.
        for i in sorted(np.flatnonzero(chosen), key=lambda i: (ids[i], sets[i].values.to_numpy().tobytes())):
            if ids[i] in pivots or any(near[i] for near in nears):
                continue  # an earlier pivot stands for this one
            own = np.sort(flat[starts[i]:starts[i] + sizes[i]])
            hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
            shared = np.add.reduceat(hit, starts, dtype=np.int64)
            union = sizes + sizes[i] - shared
            pivots.append(ids[i])
            distances.append(1 - shared / union)
            nears.append(100 * shared >= percent * union)
        distance, near = np.array(distances), np.array(nears)
        window = distance.min(axis=0) + 2 * (1 - percent / 100) + ROUNDING
        pivot, doc = np.nonzero((distance <= window) & ~chosen)
        found = pa.table({
            "region": np.full(len(doc), rows["region"][0].as_py()),
            "pivot": np.array(pivots, np.int64)[pivot], "doc_id": ids[doc], "size": sizes[doc],
            "distance": distance[pivot, doc], "far": ~near[pivot, doc]})
        release_memory()
        return found
    return run


def _costs(cells: DataFrame) -> DataFrame:
    """Slices of far and of other documents in every cell, and the pairs to compare there."""
    def slices(far: bool):
        own = F.col("far") == far
        return F.ceil(2 * F.greatest(F.count_if(own) / BLOCK, F.coalesce(
            F.sum(F.when(own, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES)).cast("int")
    far, rows = F.count_if("far").cast("double"), F.count("far").cast("double")
    return cells.groupBy("region").agg(slices(True).alias("far_slices"), slices(False).alias("near_slices"),
                                       (far * (rows - far / 2)).alias("pairs"))


def cut_regions(cells: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links with pivots (a, b), and the cells in which the other links are found.

    ``cells`` has region, doc_id, size and far; ``sets`` has the shingles of each
    doc_id as ``first``. In the returned cells, with the slices of ``_costs``,
    documents that aren't far are connected already. A region is cut as long as
    that leaves at most half of its pairs; where its documents are all equally
    far apart, it stays as it is.
    """
    reach = 1 - percent / 100 + ROUNDING
    links, done = [], []
    while True:
        costs = materialize(_costs(cells), "costs")
        cells = cells.join(costs, "region")
        more_blocks = F.col("far_slices") + F.col("near_slices") > 2
        done.append(cells.where(~more_blocks))
        large = costs.where(more_blocks)
        if large.isEmpty():
            break
        cells = cells.where(more_blocks)
        slices = F.col("far_slices") + F.col("near_slices")
        # One pivot from each of 16 parts, by preference a document with open pairs.
        pivots = cells.groupBy("region", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS))).agg(
            F.min_by("doc_id", F.struct(~F.col("far"), F.xxhash64("doc_id", "region"))).alias("doc_id"))
        rows = cells.select("region", "doc_id", F.lit(False).alias("chosen"), F.pmod(
            F.xxhash64("doc_id", F.lit(1)), slices).cast("int").alias("slice")).unionByName(
            pivots.join(large, "region").select("region", "doc_id", F.lit(True).alias("chosen"), F.explode(
                F.sequence(F.lit(0), slices - 1)).alias("slice")))
        found = materialize(rows.join(sets, "doc_id").groupBy("region", "slice")
                            .applyInArrow(_to_pivots(percent), _FOUND), "cells")
        links.append(found.where("not far").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))

        # Of the connected documents, only those within reach of a far one are still needed.
        edges = found.where("far").groupBy("region", "pivot").agg(F.min("distance").alias("edge"))
        inner = (found.groupBy("region", "pivot", "doc_id")
                 .agg(F.max("size").alias("size"), F.max("distance").alias("distance"), F.max("far").alias("far"))
                 .join(edges, ["region", "pivot"]).where(F.col("far") | (F.col("distance") >= F.col("edge") - reach))
                 .select(F.col("region").alias("parent"), F.xxhash64("region", "pivot").alias("region"),
                         "doc_id", "size", "far"))
        inner = materialize(inner, "cells")
        left = (inner.groupBy("parent", "region").agg(F.count_if("far").alias("f"), F.count("far").alias("n"))
                .groupBy("parent").agg(F.sum(F.col("f") * (F.col("n") - F.col("f") / 2)).alias("left")))
        kept = materialize(large.join(left, F.col("region") == F.col("parent"), "left")
                           .where(2 * F.col("left") > F.col("pairs")).select("region"), "kept")
        done.append(cells.join(kept, "region", "left_semi"))
        cells = inner.join(kept.withColumnRenamed("region", "parent"), "parent", "left_anti").drop("parent")
    none = cells.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    return reduce(DataFrame.unionByName, links, none), reduce(DataFrame.unionByName, done)
