"""Word positions and word hashes of whole Arrow batches of texts, in numpy.

A word is a run of bytes other than ASCII white space (space and ``\\t`` to
``\\r``).  Hashes have 64 bits and depend on the word alone, so they agree
between tasks and machines.  Texts are handled in pieces of PIECE_BYTES, as the
arrays over a piece take many times its size; only a single longer text makes a
larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_NEWLINE = np.zeros(256, bool)
IS_NEWLINE[10] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 7)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES)
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of `values`, which depends on the values alone and not on their place."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts of a batch: their bytes and where each one begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every run of bytes that are no gap."""
        inside = ~is_gap[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """A 64-bit hash of each byte range, with A-Z read as a-z if `lower`."""
        return range_hashes(_BYTE_VALUE[LOWER[self.data] if lower else self.data], starts, ends)


def pieces(column: pa.Array) -> Iterator[Texts]:
    """Cut a string column into groups of texts of about PIECE_BYTES; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        data = np.zeros(0, np.uint8)
    else:
        data = np.frombuffer(column.buffers()[2], np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def strings(column: pa.Array) -> Iterator[list[str | None]]:
    """The column's texts as Python strings, about PIECE_BYTES at a time: they take several times the memory of a batch."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield column.slice(at, to - at).to_pylist()
        at = to


def sequence_hashes(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of `width` words that lies in one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = mix(h ^ words[i:n + i], i + 1)
    first = np.flatnonzero(owner[:n] == owner[width - 1:])
    return h[first], first
