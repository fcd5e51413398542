"""Benchmark passages in training text, found with a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare
from starforge.operators.stage import materialize

WINDOW = 13
COVERAGE_PERCENT = 5
# Words of one automaton, which takes 1 to 2 KB a word, and of one piece of a long item.
PART_WORDS = 1 << 18
PIECE_WORDS = 1 << 12
# Words are digits, letters and everything beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
SPANS = "array<struct<start:int,end:int,words:int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Merge a span into ``spans``, none of which ends after it."""
    while spans and start <= spans[-1][1]:
        start = min(spans.pop()[0], start)
    spans.append((start, end))


class PassageAutomaton:
    """All passages of the test items: one state for each set of places where words can end.

    ``window`` consecutive words of an item count as a passage; an item with
    fewer words counts as a whole.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        texts = []
        for name, text in items:
            if text:
                coded = [self.ids.setdefault(w, len(self.ids)) for w in text]
                texts.append((name, coded))
                self.shortest = min(self.shortest, len(coded))
                last = 0
                for word in coded:
                    last = self._extend(last, word)
        # Items with the last ``window`` words of each state, and whole short items that end there.
        seen: list[set[str]] = [set() for _ in self.next]
        whole: dict[int, set[tuple[int, str]]] = {}
        for name, coded in texts:
            state = 0
            for word in coded:
                state = at = self.next[state][word]
                while at > 0 and name not in seen[at]:
                    seen[at].add(name)
                    at = self.link[at]
            if len(coded) < window:
                whole.setdefault(state, set()).add((len(coded), name))
        self.passage: list[frozenset[str]] = [frozenset()] * len(self.next)
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            parent = self.link[state]
            if self.length[state] >= window:
                self.passage[state] = (self.passage[parent] if self.length[parent] >= window
                                       else frozenset(seen[state]))
            self.short[state] = self.short[parent] + tuple(sorted(whole.get(state, ())))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, for the longest words of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, text: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Word spans ``(start, end)`` that repeat passages, merged, and the items they are from."""
        ids = self.ids
        coded = np.array([-1, *[ids.get(w, -1) for w in text], -1])
        edges = np.flatnonzero((coded[1:] < 0) != (coded[:-1] < 0))  # runs of items' words
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < self.shortest:
                continue
            state = matched = 0
            for i, word in enumerate(coded[start + 1:end + 1].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word not in self.next[state]:
                    continue
                state, matched = self.next[state][word], matched + 1
                longest = 0
                if matched >= self.window:
                    items |= self.passage[state]
                    longest = self.window
                for length, name in self.short[state]:
                    if length <= matched:
                        items.add(name)
                        longest = max(longest, length)
                if longest:
                    add_span(spans, i - longest, i)
        return spans, sorted(items)


def places(text: str, spans: list[tuple[int, int]]) -> list[dict]:
    """Word spans of ``text`` in code points, ``end`` exclusive, with their numbers of words."""
    if not spans:
        return []
    raw = text.encode()
    at = [m.span() for m in WORD.finditer(raw.translate(WORD_BYTES))]
    found, done, chars = [], 0, 0
    for first, last in spans:
        start, end = at[first][0], at[last - 1][1]
        begin = chars + len(raw[done:start].decode())
        done, chars = end, begin + len(raw[start:end].decode())
        found.append({"start": begin, "end": chars, "words": last - first})
    return found


def _pieces(window: int):
    """Items cut into pieces of bounded length, which overlap so that every passage is whole in one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                own = words(text)
                pieces = [own[i:i + PIECE_WORDS + window - 1]
                          for i in range(0, max(len(own) - window + 1, min(len(own), 1)), PIECE_WORDS)]
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([str(name)] * len(pieces), pa.string()),
                    "text": pa.array([b" ".join(p).decode() for p in pieces], pa.string()),
                    "size": pa.array(map(len, pieces), pa.int64())})
    return run


def _part_hits(shared):
    """Word spans and items of the texts that repeat passages of one part of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            hits = [automaton.match(words(text)) for text in batch["text"].to_pylist()]
            hit = pa.array([bool(spans) for spans, _ in hits], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["_key"], pa.array([[list(s) for s in spans] for spans, _ in hits],
                                         pa.list_(pa.list_(pa.int64()))),
                 pa.array([items for _, items in hits], pa.list_(pa.string()))],
                names=["_key", "_spans", "_items"]).filter(hit)
    return run


def _merged(spans: list[list[int]] | None, items: list[str] | None) -> tuple[list, list[str]]:
    """What ``PassageAutomaton.match`` would find with all parts in one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or (), key=lambda s: s[1]):
        add_span(merged, start, end)
    return merged, sorted(set(items or ()))


def _measure(shared=None):
    """Words and hits of each text, by one automaton or from the hits of all parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            split = [words(text) for text in texts]
            if shared is None:
                hits = list(map(_merged, batch["_spans"].to_pylist(), batch["_items"].to_pylist()))
                batch = batch.select([n for n in batch.schema.names if n not in ("_spans", "_items")])
            else:
                hits = list(map(shared.value.match, split))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(map(len, split), pa.int64()),
                 pa.array([sum(end - start for start, end in spans) for spans, _ in hits], pa.int64()),
                 pa.array([items for _, items in hits], pa.list_(pa.string())),
                 pa.array([places(text, spans) for text, (spans, _) in zip(texts, hits)], SPAN_TYPE)],
                names=[*batch.schema.names, "n_words", "n_hit", "items", "spans"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (with ``text``) and n_words, n_hit, ``items``, ``spans``, contaminated.

    A document word is hit when it lies in a passage of ``items`` (item_id,
    text): ``window`` consecutive words, or a whole shorter item. ``items`` lists
    the ids with such passages, sorted as strings, and ``spans`` the hit places in
    code points (start, end, words), touching ones merged. A document is contaminated
    when at least 5% of its words are hit. Null and empty texts have no words.
    Columns of ``docs`` with the names of results give way to these.

    Items of up to 262,144 words in all are sent to every executor as one
    automaton; documents stream past it and aren't shuffled. More items are cut
    into parts of about half that size. All documents stream past each part, and
    the hits of all parts are joined to them by a digest of the text.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.drop("n_words", "n_hit", "items", "spans", "contaminated")
    pieces = materialize(map_batches(items.select(F.col("item_id").cast("string"), "text"), _pieces(window),
                                     "item_id string, text string, size long").distinct(), "passages")
    size = pieces.agg(F.sum("size")).first()[0] or 0
    parts = 1 if size <= PART_WORDS else -(-2 * size // PART_WORDS)

    def automaton(rows: DataFrame):
        own = ((r["item_id"], words(r["text"])) for r in rows.select("item_id", "text").collect())
        return spark.sparkContext.broadcast(PassageAutomaton(own, window))
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema],
                        f"n_words long, n_hit long, items array<string>, spans {SPANS}"])
    if parts == 1:
        found = map_batches(docs, _measure(automaton(pieces)), schema)
    else:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part")
        # Sorted, so that reading one part skips the others.
        pieces = materialize(pieces.select("*", part).repartitionByRange("part")
                             .sortWithinPartitions("part"), "parts")
        key = F.sha2("text", 256).alias("_key")
        hits = []
        for i in range(parts):
            shared = automaton(pieces.where(F.col("part") == i))
            hits.append(materialize(map_batches(
                docs.select(key, "text"), _part_hits(shared),
                "_key string, _spans array<array<long>>, _items array<string>")
                .dropDuplicates(["_key"]), "hits"))
            shared.destroy()
        merged = reduce(DataFrame.unionByName, hits).groupBy("_key").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("_spans", "_items")])
        found = map_batches(docs.select("*", key).join(merged, "_key", "left").drop("_key"),
                            _measure(), schema)
    enough = 100 * F.col("n_hit") >= COVERAGE_PERCENT * F.col("n_words")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & enough)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with names that don't clash with those of a result; only ``text`` keeps its own."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names).withColumnRenamed(names[docs.columns.index("text")], "text")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all others stay as they are."""
    plain = _numbered(docs)
    kept = find_contamination(plain, items).where(~F.col("contaminated"))
    return kept.select(*[F.col(old).alias(new) for old, new in zip(plain.columns, docs.columns)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            for span in reversed(spans):
                text = text[:span["start"]] + text[span["end"]:]
            texts.append(text)
        at = batch.schema.names.index("text")
        yield (batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
               .select(batch.schema.names[:-1]))


def remove_passages(docs: DataFrame, items: DataFrame, most_words: int = 2 * WINDOW,
                    percent: int = COVERAGE_PERCENT) -> DataFrame:
    """All ``docs``, less the benchmark passages that exceed a limit; ``n_chars`` is counted anew.

    A passage goes when it has more than ``most_words`` words, and all passages
    of a document go when they make up ``percent`` of its words or more.
    """
    plain = _numbered(docs)
    covered = 100 * F.col("n_hit") >= percent * F.col("n_words")
    gone = F.filter("spans", lambda s: covered | (s["words"] > most_words))
    clean = map_batches(find_contamination(plain, items).select(*plain.columns, gone.alias("spans")),
                        _cut, plain.schema).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean
