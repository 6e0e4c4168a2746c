"""Array kernels over the UTF-8 bytes of a column of texts.

Texts arrive in Arrow batches. The kernels treat a slice of a batch as one byte array with document
offsets and find words, hash them and hash runs of words without a Python loop over characters.
A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; the kernels need some thirty times as much memory.
SLICE_BYTES = 2 << 20

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z reading as a-z.
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the table is kept and grows by doubling."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(int(base), len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs hash equally wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding at most ``limit`` bytes each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and the offsets of its rows; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of a slice of texts: ``starts`` and ``ends`` in bytes, ``hashes``, and ``first``,
    where row ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``."""

    def __init__(self, column: pa.Array, caseless: bool = False):
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = IS_WORD[self.data]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[edges] |= inside[1:-1][edges]
        ends[edges - 1] |= inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = run_hashes((CASELESS_VALUES if caseless else BYTE_VALUES)[self.data], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of ``size`` words inside one text, and the run's hash."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        at = np.flatnonzero(left >= size)
        return at, run_hashes(self.hashes, at, at + size)
