"""Words, windows and shingles of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D. All functions
work on slices of half a megabyte, so memory stays flat however long the column is;
one text is never split.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; positions and hashes of its words take tens of times as much.
SLICE_BYTES = 500_000
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def gives_back_memory(step: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Return freed memory to the system at the end of every task.

    Python workers outlive their tasks, and both Arrow and the C library hold on to what
    was freed; without this an executor would carry the peaks of all earlier stages.
    """
    @wraps(step)
    def run(*args):
        try:
            yield from step(*args)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim:
                trim(0)
    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n (an odd base has an inverse)."""
    known = _POWERS.get(int(base))
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        up, down = np.full(size, base), np.full(size, inverse)
        up[0] = down[0] = 1
        known = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 2 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[0][:n], known[1][:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 base: np.uint64) -> np.ndarray:
    """A hash of values[start:end] for every span, equal for equal contents."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * _BASE)


class Texts:
    """The words of consecutive texts: byte spans, hashes and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = data, offsets
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate(([False], solid))
        after = np.concatenate((solid, [False]))
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        letters = _LOWER[data] if lower else data
        self.hashes = _span_hashes(letters.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BASE)
        #: words of text i are first[i]:first[i + 1]
        self.first = np.searchsorted(self.starts, offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows of this many words inside one text, and their hashes."""
        starts = window_starts(self.first, length)
        return starts, _span_hashes(self.hashes, starts, starts + length, _STEP)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indexes i such that i .. i + length - 1 lie in one text."""
    n = int(first[-1])
    fits = np.zeros(n + 1, dtype=np.int64)
    counts = np.diff(first) - length + 1
    some = counts > 0
    np.add.at(fits, first[:-1][some], 1)
    np.add.at(fits, first[:-1][some] + counts[some], -1)
    return np.flatnonzero(np.cumsum(fits)[:n] > 0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def slices(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges of about SLICE_BYTES (one row at least) with their words."""
    if not len(column):
        return
    data, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        low = offsets[start]
        yield start, end, Texts(data[low:offsets[end]], offsets[start:end + 1] - low, lower)
        start = end


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and their offsets.

    A text with fewer words than a shingle has its whole word sequence as the only
    one; a text without words has none.
    """
    counts = np.diff(texts.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate((window_starts(texts.first, size), texts.first[short]))
    ends = np.concatenate((starts[:len(starts) - len(short)] + size, texts.first[short + 1]))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    hashes = _span_hashes(texts.hashes, starts, ends, _STEP)
    offsets = np.searchsorted(starts, texts.first)
    for low, high in zip(offsets[:-1], offsets[1:]):
        hashes[low:high].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[fresh], np.concatenate(([0], np.cumsum(fresh)))[offsets]


def ragged(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and row offsets."""
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values, kind)).cast(pa.list_(kind))
