"""Fill-in-the-middle training texts: lines are found by arithmetic on 8 bytes at a time.

The UTF-8 text of a whole column is viewed as 64-bit words. Each word's bytes
are tested together, the marked ones are counted by word, and a running sum
over the words leads to the n-th line end of any document without reading the
text byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare

EACH_BYTE = 0x0101010101010101
TOP_BITS = np.uint64(0x80 * EACH_BYTE)
OTHER_BITS = np.uint64(0x7F * EACH_BYTE)
LINE_ENDS = np.uint64(ord("\n") * EACH_BYTE)


class Markers(NamedTuple):
    """What stands in front of each part. None may overlap itself or another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class MarkedBytes:
    """Counts and finds marked bytes; ``marks`` has the top bit of each of them set."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before byte ``at``."""
        word = at >> 3
        lower = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte that is marked as number ``n``, from 0."""
        word = np.searchsorted(self.before, n, "right") - 1
        left, rest = self.marks[word], n - self.before[word]
        for passed in range(7):
            left = np.where(rest > passed, left & (left - np.uint64(1)), left)
        return 8 * word + np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1)) // 8


def line_ends(words: np.ndarray) -> MarkedBytes:
    other = words ^ LINE_ENDS  # zero where a line ends
    return MarkedBytes(~(((other & OTHER_BITS) + OTHER_BITS) | other | OTHER_BITS))


def inner_bytes(words: np.ndarray) -> MarkedBytes:
    """Bytes that continue a character."""
    return MarkedBytes(words & (~words << np.uint64(1)) & TOP_BITS)


def _transform(markers: Markers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch["text"], "")
            ends = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, 4 * text.offset).astype(np.int64)
            size = int(ends[-1] - ends[0])
            raw = np.zeros(-(-size // 8) * 8, np.uint8)
            if size:
                raw[:size] = np.frombuffer(text.buffers()[2], np.uint8, size, int(ends[0]))
            start, end = ends[:-1] - ends[0], ends[1:] - ends[0]
            lines, inner = line_ends(raw.view("<u8")), inner_bytes(raw.view("<u8"))
            first = lines.rank(start)
            closed = lines.rank(end) - first
            open_line = (end > start) & (raw[np.maximum(end - 1, 0)] != ord("\n")) if size else end > start
            n = closed + open_line

            def cut(units):
                wanted = np.clip(first + units - 1, 0, max(0, int(lines.before[-1]) - 1))
                return np.where(units == 0, start, np.where(units > closed, end, lines.select(wanted) + 1))

            def chars(a, b):
                return b - a - (inner.rank(b) - inner.rank(a))
            draws = [batch[f"draw_{i}"].to_numpy() % (n + 1) for i in (1, 2)]
            one, two = cut(np.minimum(*draws)), cut(np.maximum(*draws))
            plain = ~batch["wanted"].to_numpy(zero_copy_only=False) | (end == start)
            for marker in markers:
                plain |= pc.match_substring(text, marker).to_numpy(zero_copy_only=False)
            form = np.where(plain, "plain", np.where(
                batch["suffix_first"].to_numpy(zero_copy_only=False), "spm", "psm")).tolist()
            p, s, m = (marker.encode() for marker in markers)
            data, outputs = raw.tobytes(), []
            for kind, a, b, c, d in zip(form, *(x.tolist() for x in (start, one, two, end))):
                if kind == "plain":
                    outputs.append(data[a:d])
                elif kind == "psm":
                    outputs.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
                else:
                    outputs.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(outputs, pa.string()), pa.array(form, pa.string()),
                 pa.array(n, pa.int64()), pa.array(chars(start, one), pa.int64(), mask=plain),
                 pa.array(chars(one, two), pa.int64(), mask=plain)],
                names=["doc_id", "text", "form", "n", "prefix_chars", "middle_chars"])
    return run


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7,
                   markers: Markers = Markers()) -> DataFrame:
    """Reorder ``percent`` of the texts of ``docs`` (doc_id, text) around a middle of whole lines.

    Returns doc_id, the new ``text``, its ``form`` (psm: prefix, suffix, middle;
    spm: suffix, prefix, middle; plain: unchanged), ``n`` lines and the
    characters of prefix and middle (null if plain). The cuts depend on ``seed``
    and doc_id alone, so a rerun gives the same texts. Empty and null texts, and
    those that hold a marker, stay plain, null as empty. A null doc_id is drawn
    for like an empty one. Rows are independent, so nothing is shuffled.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("long")
    rows = docs.select("doc_id", "text", draw(1).alias("draw_1"), draw(2).alias("draw_2"),
                       (draw(3) % 100 < percent).alias("wanted"),
                       (draw(4) % 100 < suffix_first_percent).alias("suffix_first"))
    return map_batches(rows, _transform(markers), f"doc_id {kind}, text string, form string, n long, "
                                                  "prefix_chars long, middle_chars long")


def original_text(text: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` was given, from its output."""
    parts = F.split(text, "|".join(rf"\Q{m}\E" for m in markers))
    prefix, suffix = (F.when(form == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(form == "plain", text).otherwise(F.concat(prefix, parts[3], suffix))
