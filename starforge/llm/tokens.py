"""Fast exact encoding with byte-level BPE tokenizers, through a cache of words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# What is encoded alone: letters and digits up to a sign or the next word, or else all up to the next
# word. An apostrophe is no such sign, as it may belong to the word before it.
PIECE = re.compile(r" ?[A-Za-z0-9À-ÖØ-öø-ÿ]++(?=[!-&(-/:-@\[-`{-~]| \S|\Z)"
                   r"| ?\S++(?= \S|\Z)|.+?(?:(?<=\S)(?= \S)|\Z)", re.DOTALL)
CACHE_BYTES = 100 << 20


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer to use: ``path``, or the 50k byte-level BPE of ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encodes whole texts; equal to the tokenizer's own ``encode`` on every text.

    A byte-level BPE tokenizer first splits a text into words, and a single
    space between two other characters always starts a word, and a sign after
    letters ends one. Texts are cut there, so each distinct word is encoded once
    and then looked up, whatever sign follows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = 2 if len(vocabulary) <= 1 << 16 else 4
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # written with one character for each byte
            self.token_bytes[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.room = CACHE_BYTES

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(found[0].ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``: those that start with a word's space in one go, as each ends where the next starts."""
        spaced = [p for p in pieces if p[0] == " " and p[1:] and p[1:].strip() == p[1:]]
        if len(spaced) < len(pieces):
            others = [*set(pieces).difference(spaced)]
            coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            self.known.update((p, np.asarray(c.ids, "<u4").tobytes()) for p, c in zip(others, coded))
        if not spaced:
            return
        text = "".join(spaced)
        ids = self._ids(text)
        sizes = [len(p) for p in spaced] if text.isascii() else [len(p.encode()) for p in spaced]
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)) + 1
        flat, start = ids.tobytes(), 0
        for piece, end in zip(spaced, (4 * ends).tolist()):
            self.known[piece] = flat[start:end]
            start = end

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        pieces = PIECE.findall(text)
        found = [*map(self.known.get, pieces)]
        if None in found:
            missing = [*{p: None for p, ids in zip(pieces, found) if ids is None}]
            cost = 2 * sum(map(len, missing)) + 200 * len(missing)
            if cost > self.room:
                self.known, self.room, missing = {}, CACHE_BYTES, [*dict.fromkeys(pieces)]
                cost = 2 * sum(map(len, missing)) + 200 * len(missing)
                if cost > CACHE_BYTES:  # one text with more words than the cache holds
                    return self._ids(text).tobytes()
            self.room -= cost
            self._learn(missing)
            found = map(self.known.get, pieces)
        return b"".join(found)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept for its later tasks."""
    return WordTokenizer(path)
