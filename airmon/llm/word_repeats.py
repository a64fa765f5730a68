"""Removal of word sequences that earlier documents hold, by recompression."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmon.llm.repeats import Elements, part_keys, repeated_windows
from airmon.llm.words import SPACES, Chunk, RangeHash, Words, byte_values, covered, mixed, split_words

#: Rounds of pairing: more would leave short windows without a symbol of their own.
PAIRINGS = 2


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recompress the texts of a chunk: the name of each symbol and the words that decide it.

    Runs of one word are named first, then neighbours whose names mark them as left and
    right partner, twice.  A name is a hash of what it stands for, so all executors give
    equal parts equal names.  Whether a symbol arises depends on few words around it,
    ``low:high``; any text with these words has it.
    """
    far = 1 << 40
    edge = np.zeros(len(words.hash) + 1, bool)
    edge[words.bounds] = True
    begins = edge[:-1].copy()
    begins[1:] |= words.hash[1:] != words.hash[:-1]
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(words.hash))[:len(start)]
    name = mixed(words.hash[start] + (end - start).astype(np.uint64))
    low, high = np.where(edge[start], -far, start - 1), np.where(edge[end], far, end + 1)
    first, last, length = edge[start], edge[end], end - start
    for turn in range(PAIRINGS):
        right = (name >> np.uint64(turn) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(name), bool)
        joins[:-1] = ~right[:-1] & right[1:] & ~last[:-1]
        joined = np.zeros(len(name), bool)
        joined[1:] = joins[:-1]
        # A left partner left alone depends on its successor, a right one on its predecessor.
        after, before = np.append(high[1:], far)[:len(high)], np.append(-far, low[:-1])[:len(low)]
        new_high = np.where(joins | ~right, np.where(last, far, after), high)
        new_low = np.where(right & ~joined, np.where(first, -far, before), low)
        pair = mixed(name * np.uint64(3) + np.append(name[1:], np.uint64(0))[:len(name)])
        name, last = np.where(joins, pair, name), np.where(joins, np.append(last[1:], True)[:len(last)], last)
        name, low, high, first, last = (x[~joined] for x in (name, new_low, new_high, first, last))
        length = np.where(joins, length + np.append(length[1:], 0)[:len(length)], length)[~joined]
    # Symbols of many words come first: few texts share them by chance.
    return name >> np.uint64(3) | (7 - np.minimum(length, 7)).astype(np.uint64) << np.uint64(61), low, high


def window_symbols(words: Words, hashes: RangeHash, window: int) -> np.ndarray:
    """The first symbol by name that the words of each window decide, or else a hash of the window."""
    key = hashes.windows(window)
    name, low, high = symbols(words)
    inside = (high - low <= window) & (low >= 0) & (high <= len(words.hash))
    order = np.flatnonzero(inside)[np.argsort(name[inside])[::-1]]
    name, first = name[order], np.maximum(high[order] - window, 0)
    count = np.minimum(low[order], len(key) - 1) - first + 1
    count = np.maximum(count, 0)
    owner = np.repeat(np.arange(len(order)), count)
    place = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    key[place] = name[owner]  # of several, the last and so the smallest stays
    return key


def drop_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that an earlier document holds.

    Earlier is a smaller ``doc_id``; repetitions inside one document stay.  Windows are
    judged on the input, not on what is left.  Words are parted by blanks and compared
    unchanged.  Recompression gives equal passages equal symbols but for their ends; shared
    symbols propose the repeats, and hashes over all words concerned confirm them.

    Returns ``doc_id, n_words, n_removed`` and ``kept``, the remaining words with one space
    between.  A null text has no words.  Rows without ``doc_id`` are left out; repeated rows
    get equal results.
    """
    def parsed(chunk: Chunk) -> Words:
        return split_words(chunk, SPACES, byte_values())

    def words_of(chunk: Chunk) -> Elements:
        words = parsed(chunk)
        hashes = RangeHash(words.hash)

        def by_symbol() -> tuple[np.ndarray, np.ndarray]:
            key = window_symbols(words, hashes, window)
            return key, np.zeros(len(key), bool)

        return Elements(words.bounds, hashes, [by_symbol, partial(part_keys, hashes, window - window // 4, window),
                                               partial(part_keys, hashes, window, window)])

    texts, repeated = repeated_windows(docs.where("doc_id IS NOT NULL"), words_of, window, 3, within=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, parts, (low, high, _, _) in repeated(batch):
                words = parsed(chunk)
                gone = covered(len(words.hash), low, high - 1 + window)
                total = np.concatenate(([0], np.cumsum(gone)))
                keep = np.flatnonzero(~gone)
                place = np.searchsorted(keep, words.bounds)
                kept = []
                for i in range(len(chunk.bounds) - 1):
                    own = keep[place[i]:place[i + 1]]
                    raw = chunk.data[chunk.bounds[i]:chunk.bounds[i + 1]].tobytes()
                    at = chunk.bounds[i]
                    kept.append(b" ".join([raw[a:b] for a, b in zip((words.start[own] - at).tolist(),
                                                                    (words.end[own] - at).tolist())]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(kept)), pa.array(np.diff(words.bounds)),
                     pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]]), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
