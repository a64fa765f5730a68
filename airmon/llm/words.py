"""Words and hashes of Arrow text columns, computed on the raw UTF-8 bytes.

A column is walked in chunks of whole texts, small enough that the working
arrays stay in the processor's cache.  A polynomial prefix hash over a chunk
gives the hash of any byte or word range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 17
LONG_WORD = 64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Chunk(NamedTuple):
    """Consecutive texts of a column: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    bounds: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a chunk in text order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Walk a string column; null texts are empty.  A text is never split."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


class RangeHash:
    """Hashes of ranges of a sequence of values, each in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(self._powers):
            n = max(2 * len(values), CHUNK_BYTES * 2)
            for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(RangeHash, name, np.cumprod(steps))
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:len(values)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[end] - self.prefix[start]) * self._inverses[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from each position where so many follow."""
        n = max(len(self.prefix) - size, 0)
        return mixed((self.prefix[size:] - self.prefix[:n]) * self._inverses[:n])


def byte_values(lower_case: bool = False) -> np.ndarray:
    """A random-looking 64-bit value for every byte; A-Z may share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower_case:
        values[65:91] = values[97:123]
    return values


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """For every byte whether it separates words: those of the ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACES = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def split_words(chunk: Chunk, separator: np.ndarray, values: np.ndarray) -> Words:
    """The words between ``separator`` bytes, with hashes by the ``values`` of their bytes."""
    inside = ~separator[chunk.data]
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = RangeHash(values[chunk.data])(start, end)
    # Prefix hashes of some long words of two repeated letters are equal, so long words get a digest.
    same_case = values[ord("A")] == values[ord("a")]
    for i in np.flatnonzero(end - start > LONG_WORD).tolist():
        word = chunk.data[start[i]:end[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if same_case else word, digest_size=8).digest(), "little")
    return Words(start, end, hashes, np.searchsorted(start, chunk.bounds))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``length`` places whether a range ``starts[i]:ends[i]`` holds it."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0
