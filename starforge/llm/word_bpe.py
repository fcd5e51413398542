"""Byte-pair encoding and decoding by an index from pairs of symbols to their positions.

New words of many texts are encoded together. The index maps the rank of each
pair that a merge rule joins to all positions where it stands; the lowest rank
is applied everywhere at once, and only the pairs around a new symbol change
their lists. So the work grows with the number of merges, also in a word of a
million characters.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.runtime import map_batches, prepare

# A text is cut between words after this many characters, and each part is encoded alone.
PART_CHARS = 1 << 20
# What a worker keeps of words and their ids; longer words are encoded anew each time.
CACHE_BYTES = 100 << 20
CACHED_CHARS = 100
# In these, case and classes of characters are the same for Python and the tokenizer, whatever
# their versions of Unicode, and all letters are composed.
PLAIN = "\0-\u024f"


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer to use: ``path``, or the 49k word BPE of ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _plain_class(kinds: str) -> str:
    """Plain characters of some Unicode categories, for use within brackets."""
    chars = map(chr, range(ord(PLAIN[-1]) + 1))
    return "".join(re.escape(c) for c in chars if unicodedata.category(c)[0] in kinds)


def _byte_names() -> list[str]:
    """The character that stands for each byte in byte-level files: itself if it prints."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class PairEncoder:
    """Encodes as the tokenizer of ``path`` does, for byte-level BPE files that drop white space."""

    EDGE = 512  # stands between words; 0 to 255 are bytes, 256 to 511 those that end a word

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.byte_of = {name: b for b, name in enumerate(_byte_names())}
        self.first_ids = np.array([ids[c + e] for e in ("", end) for c in self.byte_of] + [-2])
        self.wide = max(ids.values()) + 3  # leaves room for the edge, which is -2
        self.ranks: dict[int, int] = {}
        self.rules: list[tuple[int, int, int]] = []
        lowest: dict[int, int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            rule = ids[a], ids[b], ids[a + b]
            self.rules.append(rule)
            self.ranks[rule[0] * self.wide + rule[1]] = rank
            for symbol in rule[:2]:
                lowest.setdefault(symbol, rank)
        if any(lowest.get(new, rank + 1) <= rank for rank, (_, _, new) in enumerate(self.rules)):
            raise ValueError(f"{path}: a merge rule comes before the one that makes its symbol")
        pairs = self.first_ids[:, None] * self.wide + self.first_ids
        self.first_ranks = np.array([self.ranks.get(k, -1) for k in pairs.ravel().tolist()],
                                    np.int32).reshape(pairs.shape)
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, added or ["(?!)"])) + ")")
        self.unusual = re.compile(f"[^{PLAIN}]" + "".join("|" + re.escape(t) for t in added))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, chars in (("\\p{L}", _plain_class("L")), ("\\p{N}", _plain_class("N")),
                            ("\\s", "\t-\r \x85\xa0")):
            pattern = pattern.replace(name, chars)
        self.plain_words = re.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, list[str]] = {}
        self.room = CACHE_BYTES

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of every word, by applying the rules to all words in ascending rank."""
        raw = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
        codes, edge = raw.astype(np.int64), raw == ord(" ")
        codes[:-1][edge[1:]] += 256
        codes[edge] = self.EDGE
        symbols = self.first_ids[codes].tolist()
        first = self.first_ranks[codes[:-1], codes[1:]]
        at = np.flatnonzero(first >= 0)
        at = at[np.argsort(first[at], kind="stable")]
        active, starts = np.unique(first[at], return_index=True)
        places = {rank: found.tolist() for rank, found in zip(active.tolist(), np.split(at, starts[1:]))}
        active = list(places)  # ascending, so it is a heap
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks, wide = self.ranks.get, self.wide
        while active:
            rank = heapq.heappop(active)
            left, right, new = self.rules[rank]
            for at in sorted(places.pop(rank)):
                second = after[at]
                if symbols[at] != left or symbols[second] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[second] = new, -1
                previous, following = before[at], after[second]
                after[at], before[following] = following, at
                for start, key in ((previous, symbols[previous] * wide + new),
                                   (at, new * wide + symbols[following])):
                    found = ranks(key)
                    if found is None:
                        continue
                    if found in places:
                        places[found].append(start)
                    else:
                        places[found] = [start]
                        heapq.heappush(active, found)
        left = np.array(symbols)
        left = left[left != -1]
        edges = np.flatnonzero(left == -2) - np.arange(len(words) + 1)
        flat, ends = left[left >= 0].astype("<u4").tobytes(), (4 * edges).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def _unusual_words(self, piece: str) -> list[str]:
        """Words, and added tokens, of a piece without white space, by the tokenizer's own rules."""
        found = []
        for part in self.split_added.split(piece):
            if part in self.added:
                found.append(part)
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                found += [bytes(map(self.byte_of.__getitem__, w)).decode()
                          for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return found

    def words(self, text: str) -> list[str]:
        if not self.unusual.search(text):
            return self.plain_words(text.lower())
        found = []
        for piece in re.split("[ \t\n\r]+", text):
            if not self.unusual.search(piece):
                found += self.plain_words(piece.lower())
                continue
            words = self.pieces.get(piece)
            if words is None:
                words = self._unusual_words(piece)
                cost = 300 + 100 * len(words)
                if len(piece) <= CACHED_CHARS and cost <= self.room:
                    self.pieces[piece] = words
                    self.room -= cost
            found += words
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [self.words(t) for t in texts]
        used = set().union(*split) - self.added.keys()
        new = [w for w in used if w not in self.known]
        found = dict(zip(new, self.merge(new))) if new else {}
        cost = sum([200 + 5 * len(w) for w in new])
        if cost > self.room:  # start again with the words of these texts
            found |= {w: self.known[w] for w in used if w in self.known}
            self.known, self.pieces, self.room = {}, {}, CACHE_BYTES
        self.room -= cost
        self.known |= found
        self.known |= self.added
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]
        return ids


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    """The encoder of this Python worker, kept for its later tasks."""
    return PairEncoder(path)


class TokenNames:
    """Decodes as the tokenizer of ``path`` does: tokens joined by spaces, if it names no decoder."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        names = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, numbers))


@lru_cache(maxsize=2)
def token_names(path: str) -> TokenNames:
    return TokenNames(path)


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS:
        end = text.find(" ", start + PART_CHARS)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            if any(len(t) > PART_CHARS for t in texts):
                ids = [b"".join(encoder.encode([p])[0] for p in _parts(t)) for t in texts]
            else:
                ids = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])
    return run


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    Reads doc_id and text; other columns play no part. A null or empty text has
    no ids, repeated rows stay, an empty table gives no rows. Rows are
    independent, so nothing is shuffled.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), _encode(tokenizer_file(tokenizer)),
                       f"doc_id {kind}, ids binary")


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_names(path)
        for batch in batches:
            texts = [tokens.decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])
    return run


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the tokenizer reads from the ids.

    Null ids give an empty text.
    """
    prepare(encoded.sparkSession)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), _decode(tokenizer_file(tokenizer)),
                       f"doc_id {kind}, ids binary, text string")
