"""Token-id files: concatenated document ids with Elias-Fano document boundaries.

A token file is a folder of Parquet files that Spark's writer commits, so any
store works and a lost task is simply written again. Its records are segments:

    part         the writing partition; partitions follow ascending doc_id
    first_token  ids of the partition before this segment
    n_tokens     ids in this segment
    first_doc    its smallest doc_id
    last_doc     its greatest doc_id
    doc_ids      Elias-Fano coded distance of each doc_id from ``first_doc``, ascending
    ends         Elias-Fano coded end offset of each document in ``ids``
    ids          all ids, little-endian, 2 bytes each if the vocabulary allows, else 4

Readers select the boundaries they need from the coded ones, so no table of
64-bit offsets exists on disk, and in memory only for one block of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.elias_fano import EliasFano, encode
from starforge.llm.runtime import map_batches, prepare
from starforge.llm.tokens import tokenizer_file, word_tokenizer

SEGMENT_TOKENS = 1 << 18
BLOCK_DOCUMENTS = 4096
SEGMENTS = ("part int, first_token long, n_tokens long, first_doc long, last_doc long, "
            "doc_ids binary, ends binary, ids binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _segments(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        docs, lengths, blobs, first, size = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(blobs), "<u4").astype(f"<u{tokenizer.id_bytes}")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_token": [first],
                "n_tokens": [len(ids)], "first_doc": [docs[0]], "last_doc": [docs[-1]],
                "doc_ids": [encode(np.array(docs, np.int64) - docs[0])],
                "ends": [encode(np.cumsum(lengths))], "ids": [ids.tobytes()]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                blob = tokenizer.encode(text.as_py() or "") + end
                docs.append(doc_id)
                lengths.append(len(blob) // 4)
                blobs.append(blob)
                size += lengths[-1]
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    first += size
                    docs, lengths, blobs, size = [], [], [], 0
        if docs:
            yield segment()
    return write


def write_token_file(docs: DataFrame, path: str, end_id: int = 0,
                     tokenizer: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``end_id`` closes every document; a null text is an empty one, and rows
    that repeat a doc_id are all written, ordered by text. An empty table gives
    a file without segments. ``docs`` is range-partitioned once; each task
    streams its range and holds one segment at a time.
    """
    prepare(docs.sparkSession)
    rows = (docs.select("doc_id", "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text"))
    map_batches(rows, _segments(tokenizer_file(tokenizer), end_id), SEGMENTS).write.parquet(path)


def _places(doc_ids: EliasFano, first_doc: int, last_doc: int,
            wanted: list[int] | None) -> Iterator[tuple[int, int]]:
    """Ranges of places in a segment to read: all in blocks, or those of the wanted documents."""
    if wanted is None:
        for start in range(0, len(doc_ids), BLOCK_DOCUMENTS):
            yield start, min(start + BLOCK_DOCUMENTS, len(doc_ids))
        return
    for doc_id in wanted[bisect_left(wanted, first_doc):bisect_right(wanted, last_doc)]:
        start = bisect_left(doc_ids, doc_id - first_doc)
        stop = bisect_right(doc_ids, doc_id - first_doc, start)
        if start < stop:
            yield start, stop


def _documents(wanted: list[int] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = {name: batch[name][row].as_py() for name in batch.schema.names}
                doc_ids, ends = EliasFano(segment["doc_ids"]), EliasFano(segment["ends"])
                ids = np.frombuffer(segment["ids"],
                                    f"<u{len(segment['ids']) // segment['n_tokens']}")
                first_doc = segment["first_doc"]
                for start, stop in _places(doc_ids, first_doc, segment["last_doc"], wanted):
                    edges = ends.between(max(start - 1, 0), stop)
                    if not start:
                        edges = np.concatenate(([0], edges))
                    offsets = pa.array((edges - edges[0]) * 4, pa.int32())
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids.between(start, stop) + first_doc,
                        "start": edges[:-1] + segment["before"], "n_tokens": np.diff(edges),
                        "ids": pa.Array.from_buffers(pa.binary(), stop - start, [
                            None, offsets.buffers()[1],
                            pa.py_buffer(ids[edges[0]:edges[-1]].astype("<u4"))])})
    return read


def read_token_file(spark: SparkSession, path: str,
                    doc_ids: Iterable[int] | None = None) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    With ``doc_ids``, a list that fits every task, only those documents are
    looked up, each by a binary search of its segment; unknown ones give no row.
    """
    prepare(spark)
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition, so the running sum over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("parts")))
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    if wanted is not None:
        segments = segments.where(F.lit(False) if not wanted else (
            (F.col("last_doc") >= wanted[0]) & (F.col("first_doc") <= wanted[-1])))
    rows = segments.join(F.broadcast(parts), "part").select(
        "n_tokens", "first_doc", "last_doc", "doc_ids", "ends", "ids",
        (F.col("parts") + F.col("first_token")).alias("before"))
    return map_batches(rows, _documents(wanted), DOCUMENTS)
