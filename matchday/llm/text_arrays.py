"""Vectorised views of text columns: bytes, words and hashes of whole Arrow batches.

Word-level operators run inside ``mapInArrow``.  They look at the UTF-8 bytes of many
documents at once instead of looping over words in Python, and take the batch in slices
of a megabyte, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Which bytes belong to words: everything but space and the controls tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Lower-case letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's bounds in them; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _usual_powers(base: int) -> np.ndarray:
    return _powers(base, SLICE_BYTES + 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return _usual_powers(int(base))[:n] if n <= SLICE_BYTES + 1 else _powers(int(base), n)


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from a single running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        spans = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(spans + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` bytes, in order."""
        spans = self.sums[size:] - self.sums[:-size]
        return mix(spans * self.inverse[: len(spans)] + np.uint64(size))


@dataclass
class Words:
    """Words of a slice in text order; word ``i`` of row ``r`` lies at ``first[r] + i``."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    """Longest runs of ``letters`` within each row."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    heads, tails = bounds[filled], bounds[filled + 1] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    return Words(start, end, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set within each row's bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any span [start, end)."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
