"""Vectorised reading of text columns inside Arrow tasks.

Tasks see a text column as one array of UTF-8 bytes with row offsets. Words, lines, characters
and their n-grams are arrays over it, so no Python loop runs per word and memory is bounded by
the slices that ``text_slices`` cuts. A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows, at most ``limit`` bytes or one
    row each. A null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at row offsets."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    first[full] = inside[full]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    starts, ends = runs(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered, disjoint byte spans; equal bytes have equal hashes."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        part = data[starts[i]:ends[j - 1]]
        up = np.cumprod(np.full(len(part), _BASE, np.uint64))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[part] * up)))
        down = np.cumprod(np.full(int(starts[j - 1] - starts[i]) + 1, pow(_BASE, -1, 2**64), np.uint64))
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = mixed((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First index and hash of every run of ``size`` consecutive words of one row."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return at, mixed(total[at])


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character (its UTF-8 bytes, low byte first), and row offsets into them."""
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    codes = data[at].astype(np.uint32)
    if len(at) < len(data):
        more = np.ones(len(at), bool)
        padded = np.concatenate((data, np.zeros(3, np.uint8)))
        for k in (1, 2, 3):
            following = padded[at + k]
            more &= (following & 0xC0) == 0x80
            codes += np.where(more, following, 0).astype(np.uint32) << np.uint32(8 * k)
        offsets = np.concatenate(([0], np.cumsum(lead)))[offsets]
    return codes, offsets


def gram_buckets(codes: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every ``size``-character n-gram, hashed to ``bits`` bits, and row offsets into them.
    A row with fewer characters has none."""
    n = max(0, len(codes) - size + 1)
    total = np.zeros(n, np.uint32)
    for k in range(size):
        total = (total + codes[k:k + n]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
    counts = np.maximum(np.diff(offsets) - (size - 1), 0)
    keep = np.ones(n, bool)
    for k in range(1, size):
        crossing = offsets[1:-1] - k
        keep[crossing[(crossing >= 0) & (crossing < n)]] = False
    return (total >> np.uint32(32 - bits))[keep].astype(np.int64), np.concatenate(([0], np.cumsum(counts)))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of every row; an empty row has 0."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
