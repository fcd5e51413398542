"""Sets of word shingles as 64-bit digests, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 4
_random = np.random.default_rng(20240229)
BYTE_KEYS = _random.integers(0, 1 << 64, 256, np.uint64)
BYTE_KEYS[65:91] = BYTE_KEYS[97:123]  # A-Z count as a-z
PLACE_KEYS = _random.integers(0, 1 << 64, 16, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_WORDS = 100_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole digest."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One digest for each word, some 100,000 words at a time to bound the memory."""
    found = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), SLICE_WORDS):
        own = slice(at, at + SLICE_WORDS)
        sizes = ends[own] - starts[own]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        letters = data[place + np.repeat(starts[own], sizes)]
        powers = np.multiply.accumulate(np.full(int(sizes.max()), STEP, np.uint64))
        found[own] = np.add.reduceat(BYTE_KEYS[letters] * powers[place], first)
    return _mix(found)


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """The ascending distinct shingle digests of every text.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle has one digest for all of them, and one without
    words an empty set.
    """
    blobs = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(blobs) + b" ", np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    word = _word_digests(data, starts, ends)
    # Words of text i lie between bounds i and i + 1.
    text_ends = np.cumsum([len(b) + 1 for b in blobs])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends, "right")))
    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words if len(run) else 0):
        run += word[i:i + len(run)] * PLACE_KEYS[i]
    run = _mix(run)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            found.append(np.unique(run[a:b - words + 1]))
        else:
            keys = PLACE_KEYS[:b - a] * np.uint64(2 * (b - a) + 1)
            found.append(_mix((word[a:b] * keys).sum(keepdims=True)) if b > a
                         else np.zeros(0, np.uint64))
    return found
