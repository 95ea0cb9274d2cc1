"""Words and runs of words as numpy arrays of 64-bit hashes.

Operators on word shingles and windows read text inside Arrow batches. Doing
that one Python string at a time costs more than all the rest of the work, so
the functions here split and hash the UTF-8 bytes of many documents at once.
Words are ``[^\\x20\\x09-\\x0D]+``. Two different words or windows share a hash
with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# All ASCII characters but digits and letters, for words without their punctuation.
MARKS = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of an odd number modulo 2^64, extended as longer texts come."""

    def __init__(self, base: int):
        self._base, self._known = base, np.ones(1, dtype=np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = np.uint64(pow(self._base, len(self._known), 1 << 64))
            self._known = np.concatenate([self._known, self._known * step])
        return self._known[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class TextSlice:
    """Neighbouring documents of a batch: rows ``first`` to ``first + len(self)``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's UTF-8 bytes in slices of about ``slice_bytes``; null texts are empty.

    A longer document is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first: last + 1]
        yield TextSlice(first, data[own[0]: own[-1]], own - own[0])
        first = last


def word_spans(text: TextSlice, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start byte of each word, end byte, index of each document's first word plus the total)."""
    inside = ~separators[text.data]
    edge = np.empty(len(inside) + 1, dtype=bool)
    edge[0], edge[-1] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[text.offsets] = True
    edges = np.flatnonzero(edge)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(text) + 1, np.int64)
    runs = inside[edges[:-1]]
    starts, ends = edges[:-1][runs], edges[1:][runs]
    return starts, ends, np.searchsorted(starts, text.offsets)


def word_hashes(text: TextSlice, lower: bool = False, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, index of each document's first word plus the total).

    ``lower`` turns A-Z into a-z first and leaves all other letters alone.
    """
    starts, ends, bounds = word_spans(text, separators)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    data = _LOWER[text.data] if lower else text.data
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _POWERS.first(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES.first(len(data))[starts]), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _POWERS.first(len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _INVERSES.first(n) + np.uint64(size))
