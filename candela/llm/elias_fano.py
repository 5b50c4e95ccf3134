"""Elias-Fano coding of rising sequences, with direct access to any element.

Each value is split: its low bits are stored as they are, its high part as the
position of a set bit in a bit array, which takes about two bits per value. The
counts of set bits before each block lead to the block that holds the i-th one.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BYTES = 512
_HEAD = struct.Struct("<QQBQ")


class EliasFano:
    """A non-decreasing sequence of integers from 0 up to 2**63 - 1."""

    def __init__(self, count: int, last: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.last, self.low_bits, self.low, self.high = count, last, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BYTES)))]) if len(high) else np.zeros(1, dtype=np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // count).bit_length() - 1) if count else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        marks = np.zeros(count + (last >> low_bits) + 1 if count else 0, dtype=np.uint8)
        marks[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)] = 1
        return cls(count, last, low_bits, low, np.packbits(marks, bitorder="little"))

    def _lows(self, start: int, stop: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(stop - start, dtype=np.int64)
        first, end = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : -(-end // 8)], bitorder="little")[first % 8 :][: end - first]
        return (bits.reshape(-1, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The i-th value, from one block of the high bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        marks = np.unpackbits(self.high[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES], bitorder="little")
        place = int(np.flatnonzero(marks)[i - self.before[block]]) + block * BLOCK_BYTES * 8
        return (place - i << self.low_bits) | int(self._lows(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        return (places << self.low_bits) | self._lows(0, self.count)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.last, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at a position, and the position after it."""
        count, last, low_bits, high = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        low = -(-count * low_bits // 8)
        array = np.frombuffer(data, dtype=np.uint8, count=low + high, offset=at)
        return cls(count, last, low_bits, array[:low], array[low:]), at + low + high
