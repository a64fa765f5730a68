"""Search for windows of a text that an earlier document holds too.

A corpus has a window (some consecutive bytes or words) at almost every place, far too
many to compare one by one.  Each window therefore gets a key that depends on nothing
but its content and that neighbouring windows mostly share.  A *unit* is a run of
windows with one key.  Equal windows have equal keys, so a unit can only repeat, whole
or in part, in units with its key:

* a unit that an earlier document holds as well is repeated throughout;
* a unit whose key occurs with other content is contested: it is cut into smaller units
  by a finer key, in the last round into single windows.

Units are known by two 64-bit hashes, the key and the hash of all they cover, and only
units with the same key are ever compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmon.llm.words import Chunk, RangeHash, mixed, text_chunks


class Elements(NamedTuple):
    """The bytes or words of a chunk: text i has ``bounds[i]:bounds[i + 1]``.

    ``keys[r]()`` gives, for round r, the key of the window from each element and whether
    the place that the key comes from is out of reach for the next window.  Units end there,
    so that a text which repeats itself falls into several units.
    """

    bounds: np.ndarray
    hashes: RangeHash
    keys: list[Callable[[], tuple[np.ndarray, np.ndarray]]]


class Units(NamedTuple):
    """Runs of windows: the first start, the end of the starts, text, key and hash."""

    low: np.ndarray
    high: np.ndarray
    text: np.ndarray
    key: np.ndarray
    hash: np.ndarray

    def only(self, which: np.ndarray) -> Units:
        return Units(*(x[which] for x in self))


def cut(elements: Elements, window: int, step: int, low: np.ndarray, high: np.ndarray) -> Units:
    """Cut ranges of window starts into units of the round ``step``."""
    if not len(low):
        return Units(*np.zeros((3, 0), np.int64), *np.zeros((2, 0), np.uint64))
    key, ends = elements.keys[step]()
    depth = np.zeros(len(key) + 1, np.int32)
    np.add.at(depth, low, 1)
    np.add.at(depth, high, -1)
    edge = depth != 0
    edge[low] = edge[high] = True
    edge[1:-1] |= (key[1:] != key[:-1]) | ends[:-1]
    start = np.flatnonzero(edge)
    start, end = start[:-1], start[1:]
    inside = np.cumsum(depth)[start] > 0
    start, end = start[inside], end[inside]
    content = elements.hashes(start, end - 1 + window)
    text = np.searchsorted(elements.bounds, start, "right") - 1
    return Units(start, end, text, key[start], mixed(content + (end - start).astype(np.uint64) * np.uint64(8) + np.uint64(step)))


def marked(units: Units, marks: list[np.ndarray]) -> np.ndarray:
    """Which units are among the marked hashes of their text."""
    salt = mixed(np.arange(len(marks), dtype=np.uint64) + np.uint64(1))
    wanted = [m.view(np.uint64) ^ s for m, s in zip(marks, salt) if len(m)]
    return np.isin(units.hash ^ salt[units.text], np.concatenate(wanted)) if wanted else np.zeros(len(units.low), bool)


def narrowed(elements: Elements, window: int, steps: int, later: list[np.ndarray], contested: list[np.ndarray],
             within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of repeated windows after ``steps`` rounds, and those still contested.

    ``within`` also counts what the same text holds at an earlier place.
    """
    low = elements.bounds[:-1]
    high = elements.bounds[1:] - window + 1
    low, high = low[high > low], high[high > low]
    found_low, found_high = [], []
    for step in range(steps):
        units = cut(elements, window, step, low, high)
        again = marked(units, later)
        if within and len(units.low):
            salt = mixed(units.text.astype(np.uint64) + np.uint64(1))
            again |= ~np.isin(np.arange(len(again)), np.unique(units.hash ^ salt, return_index=True)[1])
        found_low.append(units.low[again])
        found_high.append(units.high[again])
        rest = units.only(~again & marked(units, contested))
        low, high = rest.low, rest.high
    none = [np.zeros(0, np.int64)]
    return np.concatenate(found_low or none), np.concatenate(found_high or none), low, high


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``key, unit, doc_id`` in this order, those of later documents and contested ones.

    Only the first row of the last unit waits for the next batch, so a key may have any
    number of rows.
    """
    names = ("key", "unit", "doc_id")
    waiting, before = [np.empty(0, np.int64)] * 3, False

    def rows(doc: np.ndarray, unit: np.ndarray, later: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(unit), pa.array(np.full(len(doc), later))],
                                          names=["doc_id", "unit", "later"])

    for batch in batches:
        key, unit, doc = (np.concatenate([w, batch[c].to_numpy()]) for w, c in zip(waiting, names))
        if not len(key):
            continue
        begins = np.ones(len(key), bool)
        begins[1:] = (key[1:] != key[:-1]) | (unit[1:] != unit[:-1])
        first = np.flatnonzero(begins)
        later = doc > doc[first][np.cumsum(begins) - 1]
        same = key[first[1:]] == key[first[:-1]]
        contested = np.concatenate(([before], same))
        contested[:-1] |= same
        yield rows(doc[later], unit[later], True)
        done = first[:-1][contested[:-1]]
        yield rows(doc[done], unit[done], False)
        waiting, before = [x[first[-1:]] for x in (key, unit, doc)], bool(contested[-1])
    if before:
        yield rows(waiting[2], waiting[1], False)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:]) if step < width else values


def part_keys(hashes: RangeHash, part: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of each window: the smallest hash of ``part`` elements in it."""
    parts = hashes.windows(part)
    key = lowest(parts, window - part + 1)
    return key, parts[:len(key)] == key


def repeated_windows(docs: DataFrame, elements: Callable[[Chunk], Elements], window: int, rounds: int,
                     within: bool) -> tuple[DataFrame, Callable]:
    """Mark the repeated windows of every text.

    Returns ``doc_id, text`` with the marks of all rounds, and a function that turns the
    batches of that table into chunks with their repeated ranges of elements.  The texts are
    dealt by ``doc_id`` once; every round reads them from that exchange.
    """
    texts = docs.select("doc_id", "text").repartition("doc_id")

    def ranges(batch: pa.RecordBatch, steps: int) -> Iterator[tuple]:
        names = [c for c in batch.schema.names if c.startswith("later")]
        lists = {kind: [[batch[kind + c[5:]][i].values for c in names] for i in range(batch.num_rows)] if names else None
                 for kind in ("later", "contested")}

        def marks(kind: str, i: int) -> np.ndarray:
            parts = [v.to_numpy() for v in lists[kind][i] if v is not None and len(v)] if lists[kind] else []
            return np.concatenate(parts) if parts else np.empty(0, np.int64)

        for chunk in text_chunks(batch["text"]):
            own = range(chunk.first, chunk.first + len(chunk.bounds) - 1)
            parts = elements(chunk)
            yield chunk, parts, narrowed(parts, window, steps, [marks("later", i) for i in own],
                                         [marks("contested", i) for i in own], within)

    def emit(step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                for chunk, parts, (_, _, low, high) in ranges(batch, step):
                    units = cut(parts, window, step, low, high)
                    salt = mixed(units.text.astype(np.uint64) + np.uint64(1))
                    units = units.only(np.unique(units.hash ^ salt, return_index=True)[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(units.key.view(np.int64)), pa.array(units.hash.view(np.int64)),
                         pa.array(ids[chunk.first + units.text])], names=["key", "unit", "doc_id"])

        return run

    marked_texts = texts
    for step in range(rounds):
        # Later rounds read only the texts with something left to cut.
        open_texts = marked_texts.where(F.size(f"contested{step - 1}") > 0) if step else texts
        units = open_texts.mapInArrow(emit(step), "key long, unit long, doc_id long")
        marks = (units.repartition("key").sortWithinPartitions("key", "unit", "doc_id")
                 .mapInArrow(compared, "doc_id long, unit long, later boolean").groupBy("doc_id")
                 .agg(F.collect_list(F.when(F.col("later"), F.col("unit"))).alias(f"later{step}"),
                      F.collect_list(F.when(~F.col("later"), F.col("unit"))).alias(f"contested{step}")))
        marked_texts = marked_texts.join(marks, "doc_id", "left")
    return marked_texts, lambda batch: ranges(batch, rounds)
