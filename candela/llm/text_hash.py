"""Vectorized hashing of the words and word shingles of whole Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as a to z. A word's hash is a sum of per-byte values weighted with
powers of an odd base, taken from running sums, so its cost does not depend on
Python objects; a shingle's hash combines its words' hashes in order. All
hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_draw = np.random.Generator(np.random.PCG64(20250101))
_BYTE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _draw.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offset into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _segments(data: np.ndarray, offsets: np.ndarray):
    """Ranges of about SEGMENT_BYTES that end between words or between rows."""
    at = 0
    while at < len(data):
        end = at + SEGMENT_BYTES
        while end < len(data):
            row = offsets[np.searchsorted(offsets, end)]
            blank = np.flatnonzero(_BLANK[data[end : end + 4096]])
            stop = min(row, end + blank[0] if len(blank) else end + 4096)
            if len(blank) or row <= end + 4096:
                end = stop
                break
            end += 4096
        yield at, min(int(end), len(data))
        at = min(int(end), len(data))


def words(data: np.ndarray, offsets: np.ndarray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row where its words start among them.

    With ``first_bytes``, only so many bytes from the start of each word count.
    """
    hashes, starts = [], []
    for a, b in _segments(data, offsets):
        part = data[a:b]
        solid = ~_BLANK[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, "right")] - a] = True
        edge[0] = edge[-1] = True
        first, last = solid.copy(), solid.copy()
        first[1:] &= edge[1:-1] | ~solid[:-1]
        last[:-1] &= edge[1:-1] | ~solid[1:]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        if first_bytes:
            e = np.minimum(e, s + first_bytes)
        up, down = _powers(1 << max(20, (len(part) - 1).bit_length()))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + a)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's k-word shingles in order, and where each row's start.

    A row with fewer than k words has one shingle, its whole sequence; a row
    without words has none.
    """
    counts = np.diff(rows)
    n = np.maximum(counts - k + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    total = np.zeros(max(len(hashes), 1), dtype=np.uint64)
    for j in range(min(k, len(hashes))):
        total[: len(hashes) - j] += hashes[j:] * _PLACE[j]
    keep = np.zeros(len(total), dtype=bool)
    whole = counts >= k
    steps = np.zeros(len(total) + 1, dtype=np.int64)
    np.add.at(steps, rows[:-1][whole], 1)
    np.add.at(steps, rows[1:][whole] - k + 1, -1)
    keep = np.cumsum(steps[:-1]) > 0
    out = np.empty(at[-1], dtype=np.uint64)
    long_rows = np.repeat(whole, n)
    out[long_rows] = total[keep]
    for i in np.flatnonzero((counts > 0) & ~whole):
        own = hashes[rows[i] : rows[i + 1]]
        out[at[i]] = np.append(own * _PLACE[: len(own)], _PLACE[32 + len(own)]).sum(dtype=np.uint64)
    return mix(out), at


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
