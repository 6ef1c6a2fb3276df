"""Numpy views of Arrow text columns: words, lines and n-gram fingerprints of many texts at once.

A text is its UTF-8 bytes.  Words are maximal runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return, which no multi-byte character
contains, so splitting bytes equals splitting characters.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text handled at once; a few arrays of eight bytes per byte of text fit in the cache.
CHUNK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


class Fingerprints:
    """64-bit fingerprints of any span of a sequence of codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers_of(_STEP, len(codes)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _powers_of(_STEP_INVERSE, len(self.sums))
        return scramble((self.sums[end] - self.sums[start]) * shift[start])


def texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, end to end, and where each text begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_large_binary(column.type) and not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes; a longer text has a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = last


class Words(NamedTuple):
    """Words of some texts: byte spans, and ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = ~IS_SPACE[data]
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    finishes[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(finishes) + 1, np.searchsorted(start, offsets))


def word_codes(data: np.ndarray, found: Words) -> np.ndarray:
    """A fingerprint of each word."""
    return Fingerprints(BYTE_CODES[data]).of(found.start, found.end)


def windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """First items of all runs of ``length`` neighbouring items that stay within one text."""
    n = int(bounds[-1]) if len(bounds) else 0
    if n < length:
        return np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(n) + length <= ends)


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n items lie in a run that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def pieces(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept bytes of each text, as a binary column."""
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=ends[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), pa.py_buffer(np.ascontiguousarray(data[keep]))])
