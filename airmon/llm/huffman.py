"""Canonical Huffman codes of limited length for arrays of token ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Ids between two checkpoints of a coded block.
STEP = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol that give the shortest text with codes of at most ``limit`` bits.

    Package-merge: ``limit`` times, neighbours of the sorted list are paired and merged with
    the symbols again; a symbol gets one bit for each time it is among the cheapest entries.
    Symbols without occurrence get no code (0 bits).
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Code(NamedTuple):
    """The code word and its bits for every symbol, and ``symbol << 5 | bits`` for every next ``limit`` bits."""

    words: np.ndarray
    bits: np.ndarray
    table: np.ndarray
    limit: int


def canonical_code(lengths: np.ndarray) -> Code:
    """Code words in order of length, then symbol, so the lengths alone state the code."""
    limit = max(int(lengths.max(initial=1)), 1)
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
    spans = np.uint64(1) << (limit - lengths[symbols]).astype(np.uint64)
    words = np.zeros(len(lengths), np.uint64)
    first = np.cumsum(spans) - spans
    words[symbols] = first >> (limit - lengths[symbols]).astype(np.uint64)
    table = np.zeros(1 << limit, np.uint32)
    filled = np.repeat(symbols.astype(np.uint32) << 5 | lengths[symbols], spans.astype(np.int64))
    table[:len(filled)] = filled
    return Code(words, lengths.astype(np.int64), table, limit)


def encode(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The code words of ``ids`` as bytes, and the bit at which every ``STEP``-th id begins."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    bits = code.bits[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    shifted = code.words[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
    # A code word begins in every 32-bit word, as none is longer than that.
    begins = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 32))
    words = np.zeros(len(begins) + 1, np.uint64)
    words[:-1] = np.add.reduceat(shifted >> np.uint64(32), begins)
    words[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), begins)
    return words.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::STEP]


def decode(data: bytes, checkpoints: np.ndarray, size: int, code: Code) -> np.ndarray:
    """The ``size`` ids of a block, read from all checkpoints side by side."""
    padding = STEP * code.limit // 8 + 12
    words = np.frombuffer(data + bytes(padding + -len(data) % 4), ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = np.array(checkpoints, np.int64)
    ids = np.empty((STEP, len(at)), np.uint32)
    last = np.uint64(64 - code.limit)
    for row in ids:
        found = code.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> last]
        np.right_shift(found, 5, out=row)
        at += found & 31
    return ids.T.reshape(-1)[:size]
