"""Words of whole text columns as NumPy arrays.

Tasks that read every word of a corpus work on Arrow string columns through
this module: the column's bytes are classed with one lookup, and words are
hashed from running sums, so no Python object is made for a word. Both word
rules used here separate words by ASCII characters only, so UTF-8 bytes can be
classed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# True for bytes that separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> U64(32))) * U64(_STEP)
    h = (h ^ (h >> U64(29))) * U64(_BASE)
    return h ^ (h >> U64(32))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)])) for b in (self.base, self.inverse)
            )
        return self.up, self.down


_powers = _Powers(_BASE)


class SpanHash:
    """64-bit hashes of any byte spans of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_BYTES[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def runs(self, length: int) -> np.ndarray:
        """Unmixed hashes of the ``length`` bytes from every byte on."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` bytes of text each (one row at least),
    which bounds the working memory of a task by its longest text."""
    _, offsets = string_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


@dataclass
class Words:
    """Words of all rows in order: byte spans, hashes, and ``first``, where
    word ``first[i]`` up to ``first[i + 1]`` belong to row ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def words(column: pa.Array, separators: np.ndarray) -> Words:
    """Words of a text column with A-Z in lower case."""
    raw, offsets = string_buffers(column)
    data = LOWER[raw]
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # texts that are not empty
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), SpanHash(data)(starts, ends))


def sequences(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and where each row's begin.

    A row with fewer words, but not none, has its whole text as one run; its
    hash then also covers the number of words.
    """
    counts = w.counts
    n = len(w.hashes)
    factors = [U64(pow(_STEP, k + 1, 2**64)) for k in range(length)]
    padded = np.concatenate([w.hashes, np.zeros(length - 1, U64)])
    total = np.zeros(n, U64)
    for k, factor in enumerate(factors):
        total += padded[k : k + n] * factor
    per_row = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    left = np.repeat(w.first[1:], counts) - np.arange(n)  # words from here to the end of the row
    keep = left >= length
    for row in np.flatnonzero((counts > 0) & (counts < length)):
        at, end = w.first[row], w.first[row + 1]
        total[at] = sum((int(h) * int(f) for h, f in zip(w.hashes[at:end], factors)), int(end - at)) % 2**64
        keep[at] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(per_row)])
