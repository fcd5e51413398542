"""Exact maximum-inner-product search with a ball tree in every shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare

SHARD_ROWS = 1 << 16
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Nodes are balls around their vectors; leaves hold the integer vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple] = []  # centre, radius, children or None, rows or None
        self._build(np.arange(len(ids)), self.vectors.astype(np.float64))

    def _build(self, rows: np.ndarray, points: np.ndarray) -> int:
        own = points[rows]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        at = len(self.nodes)
        self.nodes.append(())
        if len(rows) <= LEAF_ROWS or not (own != own[0]).any():
            self.nodes[at] = (centre, radius, None, np.sort(rows))
            return at
        # Split halfway between two vectors that are far apart.
        one = own[((own - centre) ** 2).sum(axis=1).argmax()]
        two = own[((own - one) ** 2).sum(axis=1).argmax()]
        half = np.argsort(own @ (two - one), kind="stable")
        middle = len(rows) // 2
        children = (self._build(rows[half[:middle]], points),
                    self._build(rows[half[middle:]], points))
        self.nodes[at] = (centre, radius, children, None)
        return at

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int | None) -> list:
        """The k best (score, -id); scores below ``floor`` may be left out."""
        best: list[tuple[int, int]] = []
        point, tie = query.astype(np.float64), count()
        norm = float(np.sqrt(point @ point))

        def bound(node: int) -> float:
            centre, radius, *_ = self.nodes[node]
            most = float(point @ centre) + norm * radius
            return most + 1e-9 * (abs(most) + norm * radius) + 1e-6  # for rounding

        heap = [(-bound(0), next(tie), 0)]
        while heap:
            most, _, node = heapq.heappop(heap)
            least = best[0][0] if len(best) == k else floor
            if least is not None and -most < least:
                break  # no ball left can reach the kth score
            _, _, children, rows = self.nodes[node]
            if children:
                for child in children:
                    heapq.heappush(heap, (-bound(child), next(tie), child))
                continue
            if len(rows) > LEAF_ROWS:  # equal vectors: their smallest ids decide
                rows = rows[:k + 1]
            scores = self.vectors[rows] @ query
            near = np.arange(len(rows)) if least is None else np.flatnonzero(scores >= least)
            for i in near:
                item = (int(scores[i]), -int(self.ids[rows[i]]))
                if -item[1] == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
        return best


def _search(k: int):
    """Rows come by shard, its vectors before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("shard", "query", "vec_id", "floor")]
            values = batch["vector"].flatten().to_numpy()
            starts = batch["vector"].offsets.to_numpy()
            starts = starts - starts[0]
            for i, (at, query, vec_id, floor) in enumerate(zip(*columns)):
                vector = values[starts[i]:starts[i + 1]]
                if at != shard:
                    shard, tree, ids, vectors = at, None, [], []
                if not query:
                    ids.append(vec_id)
                    vectors.append(vector.copy())
                    continue
                if tree is None and ids:
                    own, once = np.unique(ids, return_index=True)
                    tree = BallTree(own, np.stack(vectors)[once])
                if tree:
                    found += [(vec_id, -other, score) for score, other in
                              tree.search(vector, vec_id, k, floor)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["query_id", "vec_id", "score"])
    return run


def _round(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    both = vectors.select("shard", F.lit(False).alias("query"), "vec_id",
                          F.lit(None).cast("long").alias("floor"), "vector").unionByName(
        queries.select("shard", F.lit(True).alias("query"), "vec_id", "floor", "vector"))
    return map_batches(both.repartition("shard").sortWithinPartitions("shard", "query"),
                       _search(k), FOUND)


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k highest inner products: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and ``vector`` (array<long>, no nulls inside, all of
    one length); a query never finds its own vec_id, and ties go to the smaller
    vec_id. Fewer than k candidates give fewer rows, an empty table none. Rows
    that repeat a vec_id count once, as candidates and as queries.

    Vectors are spread over shards of some 65,000 rows. Every query first
    searches one shard; its kth score there is shared with all other shards,
    which skip each ball that can't reach it. A shard's task holds that shard's
    vectors and reads its queries as a stream.
    """
    spark = vectors.sparkSession
    prepare(spark)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    vectors = vectors.select(home.alias("shard"), "vec_id", "vector")
    queries = queries.dropDuplicates(["vec_id"]).select(home.alias("home"), "vec_id", "vector")
    first = _round(vectors, queries.select(
        F.col("home").alias("shard"), "vec_id", "vector", F.lit(None).cast("long").alias("floor")), k)
    if shards > 1:
        from starforge.operators.stage import materialize
        first = materialize(first, "neighbours")
        floors = first.groupBy("query_id").agg(
            F.when(F.count("score") >= k, F.min("score")).alias("floor"))
        others = (queries.join(floors, F.col("vec_id") == F.col("query_id"), "left")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .where("shard != home"))
        first = first.unionByName(_round(vectors, others, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
