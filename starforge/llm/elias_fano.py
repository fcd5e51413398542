"""Elias-Fano coding of non-decreasing integers, with constant-time selection.

n values up to u take about ``n * (2 + log2(u / n))`` bits: the low bits are
packed side by side, the high bits are a bit vector in which value i sets bit
``high(i) + i``. The position of every 256th set bit is stored, so one value is
read without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")  # values, largest value, low bits
EVERY = 256


def encode(values: np.ndarray) -> bytes:
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low = max(0, (top // n).bit_length() - 1) if n else 0
    shifts = np.arange(low, dtype=np.uint64)
    low_bits = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    at = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high_bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
    high_bits[at] = 1
    return b"".join((HEADER.pack(n, top, low), at[::EVERY].astype("<u8").tobytes(),
                     np.packbits(low_bits.ravel(), bitorder="little").tobytes(),
                     np.packbits(high_bits, bitorder="little").tobytes()))


class EliasFano:
    """Reads what ``encode`` wrote."""

    def __init__(self, data: bytes):
        self.n, self.top, self.low = HEADER.unpack_from(data)
        samples = -(-self.n // EVERY)
        start = HEADER.size
        self.samples = np.frombuffer(data, "<u8", samples, start)
        start += 8 * samples
        low_bytes = -(-self.n * self.low // 8)
        self.low_bits = np.frombuffer(data, np.uint8, low_bytes, start)
        self.high_bits = np.frombuffer(data, np.uint8, -1, start + low_bytes)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """Value i, from its own bits and those after the last sample before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        sample = int(self.samples[i // EVERY])
        need = i % EVERY  # set bits to pass after the sampled one
        byte = sample // 8
        first = int(self.high_bits[byte]) & (0xFF << (sample % 8)) & 0xFF
        while need >= bin(first).count("1"):
            need -= bin(first).count("1")
            byte += 1
            first = int(self.high_bits[byte])
        for _ in range(need):
            first &= first - 1
        high = byte * 8 + (first & -first).bit_length() - 1 - i
        bits = range(i * self.low, (i + 1) * self.low)
        low = sum((int(self.low_bits[b // 8]) >> (b % 8) & 1) << k for k, b in enumerate(bits))
        return high << self.low | low

    def between(self, start: int, stop: int) -> np.ndarray:
        """Values start to stop - 1, from their own bits and those after the last sample."""
        if start >= stop:
            return np.zeros(0, np.int64)
        sample, after = start // EVERY, -(-stop // EVERY)
        bit = int(self.samples[sample])
        end = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else None
        bits = np.unpackbits(self.high_bits[bit // 8:end], bitorder="little")
        bits[:bit % 8] = 0  # of values before the sample
        skip = start - sample * EVERY
        at = np.flatnonzero(bits)[skip:skip + stop - start] + bit // 8 * 8
        first, last = start * self.low, stop * self.low
        low = np.unpackbits(self.low_bits[first // 8:-(-last // 8)], bitorder="little")
        low = low[first % 8:first % 8 + last - first].reshape(stop - start, self.low)
        weights = np.left_shift(1, np.arange(self.low, dtype=np.int64))
        return (at - np.arange(start, stop) << self.low) + low.astype(np.int64) @ weights

    def to_array(self) -> np.ndarray:
        """All values."""
        return self.between(0, self.n)
