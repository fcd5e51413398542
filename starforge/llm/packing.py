"""Hierarchical packing of documents into training windows of several lengths."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starforge.llm.runtime import map_batches, prepare
from starforge.llm.tokens import tokenizer_file, word_tokenizer

TIERS = (256, 512, 1024, 2048)
BLOCK_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, window_tokens int, step_group long, ids binary")


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list]]:
    """Windows ``(size, [(document, start, length), ...])`` that hold all tokens, unpadded.

    A document goes to the shortest tier that holds it whole; one beyond the
    longest tier is first cut into full windows, and only its rest is routed.
    Tiers are packed from the longest down: a window takes the longest piece
    that fits its gap, from its own tier or a shorter one, and only when none
    fits is a piece cut to close the gap. The last tokens, too few for a
    window, close in windows of smaller powers of two.
    """
    longest, windows = tiers[-1], []
    pieces: dict[int, list] = defaultdict(list)  # length -> (document, start)
    held = 0  # bit n is set while a piece of length n waits
    for doc, n in enumerate(lengths):
        full = n - n % longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, full, longest)]
        if n > full:
            pieces[n - full].append((doc, full))
            held |= 1 << (n - full)

    def take(n: int) -> tuple[int, int]:
        nonlocal held
        piece = pieces[n].pop()
        if not pieces[n]:
            held &= ~(1 << n)
        return piece

    while held:
        size = next(t for t in tiers if t >= held.bit_length() - 1)
        window, gap = [], size
        while gap and held:
            fits = held & ((2 << gap) - 1)
            if fits:
                n = fits.bit_length() - 1
                window.append((*take(n), n))
                gap -= n
            else:  # cut the shortest piece that is left
                n = (held & -held).bit_length() - 1
                doc, start = take(n)
                window.append((doc, start, gap))
                pieces[n - gap].append((doc, start + gap))
                held |= 1 << (n - gap)
                gap = 0
        if not gap:
            windows.append((size, window))
            continue
        left = size - gap
        while left:  # nothing waits any more
            size = 1 << (left.bit_length() - 1)
            own, room = [], size
            while room:
                doc, start, n = window.pop(0)
                own.append((doc, start, min(n, room)))
                if n > room:
                    window.insert(0, (doc, start + room, n - room))
                room -= min(n, room)
            windows.append((size, own))
            left -= size
    return windows


def balance(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window, so that all groups hold nearly the same tokens.

    Longest windows first, each to the group with the fewest tokens so far.
    """
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    found = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        held, found[i] = groups[0]
        heapq.heapreplace(groups, (held + sizes[i], found[i]))
    return found


def _packed(path: str, end_id: int, tiers: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = group = TaskContext.get().partitionId() << 40

        def block(docs: list[tuple[int, bytes]]) -> pa.RecordBatch:
            nonlocal sequence, group
            windows = pack([len(ids) // 4 for _, ids in docs], tiers)
            steps, rows = balance([size for size, _ in windows]), []
            for (size, window), step in zip(windows, steps):
                offset = 0
                for doc, start, n in window:
                    doc_id, ids = docs[doc]
                    rows.append((doc_id, start, n, len(ids) // 4, sequence, offset, size,
                                 group + step, ids[4 * start:4 * (start + n)]))
                    offset += n
                sequence += 1
            group += max(steps) + 1
            columns = list(zip(*rows))
            types = [*[pa.int64()] * 6, pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=[c.split()[0] for c in PIECES.split(", ")])

        docs, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode(text.as_py() or "") + end
                docs.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield block(docs)
                    docs, size = [], 0
        if docs:
            yield block(docs)
    return run


def pack_documents(docs: DataFrame, end_id: int = 1, tokenizer: str | None = None,
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into windows; one row per piece of a document.

    Columns: doc_id, start and length of the piece in its document's ids,
    doc_tokens, sequence_id, offset in the sequence, window_tokens (its size),
    step_group (windows to train on in one step; groups hold nearly the same
    number of tokens) and ids (little-endian unsigned 32-bit integers).

    ``end_id`` closes every document, so a null or empty text still has one id.
    ``tiers`` are ascending powers of two. Each task packs its own documents in
    blocks of about a million ids: nothing is shuffled, and a lost task is
    packed again alone. Equal rows are packed once each.
    """
    prepare(docs.sparkSession)
    return map_batches(docs.select("doc_id", "text"),
                       _packed(tokenizer_file(tokenizer), end_id, tuple(tiers)), PIECES)
