"""Whole texts of an Arrow batch as NumPy arrays, and hashes of their words.

Operators that need more than built-in column functions read texts in slabs of
half a megabyte, so a task's memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 19
# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# A-Z to a-z; every other byte, parts of longer characters included, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def slabs(batches: Iterable[pa.RecordBatch], text: int, limit: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that column ``text`` holds about ``limit`` bytes in each; one text is never cut."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each begins; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (with the total last)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th; kept for the next call."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < count:
        kept = np.full(max(count, SLAB_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = _powers[int(base)] = np.multiply.accumulate(kept)
    return kept[:count]


class RangeHashes:
    """64-bit hashes of any ranges of a sequence of 64-bit values: equal ranges, equal hash."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.shifts = powers(_BASE_INVERSE, len(values) + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHashes:
        return cls(_BYTE_VALUES[data])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shifts[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` values from every position that has as many."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.shifts[: len(self.sums) - length])
