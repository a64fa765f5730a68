"""Groups of words that differ by one letter, found by letter counts in k-d trees."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.tables import shared_dir

#: Letters share this many counters, by code point; one edit changes two of them at most.
COUNTERS = 32
#: Words of one length in one task; a length with more is split by the first levels of its tree.
BOX_WORDS = 40_000
LEAF_WORDS = 64
#: Pairs compared at once; for more, the matrix product would start threads of its own.
PAIRS = 8192
#: Words counted in a task before they are passed on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, pattern: str, change: Callable[[int, list[str]], list[str]] | None = None,
                min_length: int = 1) -> DataFrame:
    """How often each word occurs in all texts: ``word, n``.

    Words are the matches of ``pattern``, with A-Z in lower case; ``change`` may replace
    those of a document, given its ``doc_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if text.is_valid:
                    words = find(text.as_buffer().to_pybytes().lower().decode())
                    total.update(words if change is None else change(doc_id, words))
                if len(total) > HELD_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str], length: int, halves: bool) -> tuple[np.ndarray, np.ndarray]:
    """The code points of words of one length, and their letter counts, over all or for each half apart."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    place = points % COUNTERS
    if halves:
        place = points % (COUNTERS // 2) + np.where(np.arange(length) < length // 2, 0, COUNTERS // 2).astype(np.uint32)
    rows = np.repeat(np.arange(len(words)) * COUNTERS, length)
    counts = np.bincount(rows + place.ravel(), minlength=len(words) * COUNTERS)
    # Squares of longer words would not be exact in 32 bits.
    return points, counts.reshape(-1, COUNTERS).astype(np.float32 if length < 4000 else np.float64)


def tree_pairs(counts: np.ndarray, wanted: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``wanted`` and ``counts`` that one edit may lead from and to.

    A k-d tree over ``counts`` halves the rows by the counter that varies most.  All wanted
    rows go down together, each only into boxes within ``reach``, for which every split adds
    the distance along its counter.  An edit changes a counter by one, an inserted letter one
    of them and a replaced one two at most, so squared distances equal L1 distances where
    they matter, and a matrix product finds them.
    """
    columns = np.ascontiguousarray(wanted.T)
    todo = [(np.arange(len(counts)), np.arange(len(wanted)), np.zeros(len(wanted), np.float32))]
    while todo:
        rows, queries, away = todo.pop()
        if not len(queries):
            continue
        own = counts[rows]
        spread = own.var(axis=0)
        axis = int(spread.argmax())
        if len(rows) > LEAF_WORDS and spread[axis]:
            values, asked = own[:, axis], columns[axis][queries]
            middle = np.median(values)
            lower = values <= middle if middle < values.max() else values < middle
            for part, gap in ((lower, asked - values[lower].max()), (~lower, values[~lower].min() - asked)):
                # A second split along one counter adds at least four, more than any reach.
                further = away + np.maximum(gap, 0) ** 2
                near = further <= reach
                todo.append((rows[part], queries[near], further[near]))
            continue
        asked = wanted[queries]
        outside = asked - np.clip(asked, own.min(axis=0), own.max(axis=0))
        near = np.einsum("ij,ij->i", outside, outside) <= reach
        queries, asked = queries[near], asked[near]
        squares = np.einsum("ij,ij->i", own, own)
        step = max(PAIRS // len(rows), 1)
        for first in range(0, len(queries), step):
            part = asked[first:first + step]
            distance = np.einsum("ij,ij->i", part, part)[:, None] + squares - 2 * (part @ own.T)
            found = np.nonzero(distance <= reach)
            yield queries[first + found[0]], rows[found[1]]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of code points becomes the other by replacing or inserting exactly one."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    before = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def letter_mask(word: Column) -> Column:
    """A bit for every counter, set if the word has one of its letters."""
    return F.reduce(F.filter(F.split(word, ""), lambda c: c != ""), F.lit(0).cast("long"),
                    lambda mask, c: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                                   F.pmod(F.ascii(c), F.lit(COUNTERS)))))


def split_counters(words: DataFrame) -> DataFrame:
    """For each length the counters by which its words are split into boxes: ``length, axes``.

    Every level of a length's tree asks whether a word has letters of one counter.  The
    counters that halve the words best come first, and as many are taken as bring the
    largest box to about ``BOX_WORDS``.
    """
    total = F.count("*")
    larger = F.array(*(F.struct(F.greatest(held := F.sum(F.getbit("mask", F.lit(i)).cast("long")), total - held)
                                .alias("larger"), F.lit(i).alias("counter")) for i in range(COUNTERS)))
    none = F.struct(F.array().cast("array<int>").alias("axes"), F.col("total").cast("double").alias("size"))
    taken = F.reduce(F.sort_array("larger"), none, lambda box, c: F.when(
        box["size"] > BOX_WORDS,
        F.struct(F.concat(box["axes"], F.array(c["counter"])).alias("axes"),
                 (box["size"] * c["larger"] / F.col("total")).alias("size"))).otherwise(box))
    return words.groupBy("length").agg(larger.alias("larger"), total.alias("total")).select(
        "length", taken["axes"].alias("axes"))


def with_held(words: DataFrame, axes: DataFrame) -> DataFrame:
    """Add ``held``: for each of the length's counters 1 if the word has one of its letters, else 0.

    ``axes`` has one short row for each length; words of so many lengths hold half the square
    of that number of letters, so even a billion letters have fewer than 45,000 lengths.
    """
    held = F.transform("axes", lambda i: F.getbit("mask", i).cast("int"))
    return words.join(F.broadcast(axes), "length").withColumn("held", held).drop("axes", "mask")


def searched_boxes(words: DataFrame, longer: int) -> DataFrame:
    """Each word with every box that words one edit away may be in, among words with ``longer`` letters more.

    An edit may add letters of one counter that the word lacks and, between equal lengths,
    take away those of another.  Of the two directions between such boxes one is enough,
    and ``moved`` is set; within its own box a word meets the others in both.
    """
    places = F.sequence(F.lit(-1), F.size("held") - 1)
    added = F.filter(places, lambda i: (i < 0) | (F.get("held", i) == 0))
    removed = F.filter(places, lambda i: (i < 0) | ((F.get("held", i) == 1) & (i > F.col("added"))))
    found = words.withColumn("added", F.explode(added)).withColumn(
        "removed", F.lit(-1) if longer else F.explode(F.when(F.col("added") < 0, F.array(F.lit(-1))).otherwise(removed)))
    flipped = F.transform("held", lambda h, i: F.when((i == F.col("added")) | (i == F.col("removed")), 1 - h).otherwise(h))
    return found.select("length", F.array_join(flipped, "").alias("box"), "word", "n", F.lit(longer).alias("longer"),
                        (F.col("added") >= 0).alias("moved"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, with their counts: ``a, a_n, b, b_n``, each pair once."""
    words = words.select("word", "n", F.char_length("word").alias("length"), letter_mask(F.col("word")).alias("mask"))
    axes = split_counters(words)
    same = with_held(words, axes)
    longer = with_held(words.withColumn("length", F.col("length") + 1), axes)
    stored = same.select("length", F.array_join("held", "").alias("box"), "word", "n", F.lit(None), F.lit(False))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "a_n": [], "b": [], "b_n": []})]
        own = rows[rows["longer"].isna()]
        if len(own):
            length = int(key[0])
            for more, part in rows.groupby("longer"):
                # A replaced letter stays in its half; an inserted one would move others.
                points, counts = letter_counts(own["word"].tolist(), length, not more)
                others, needed = letter_counts(part["word"].tolist(), length - int(more), not more)
                pairs = [np.empty((2, 0), np.int64)]
                for i, j in tree_pairs(counts, needed, 2 - int(more)):
                    right = one_edit(others[i], points[j])
                    pairs.append(np.stack([i[right], j[right]]))
                i, j = np.concatenate(pairs, axis=1)
                a, b = part.iloc[i].reset_index(drop=True), own.iloc[j].reset_index(drop=True)
                once = (a["word"] < b["word"]) | a["moved"] | bool(more)
                found.append(pd.DataFrame({"a": a["word"], "a_n": a["n"], "b": b["word"], "b_n": b["n"]})[once])
        return pd.concat(found).astype({"a": object, "b": object})

    rows = searched_boxes(same, 0).union(searched_boxes(longer, 1)).union(stored)
    return rows.groupBy("length", "box").applyInPandas(run, "a string, a_n long, b string, b_n long")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Lead every word to the commoner word that it is probably a misspelling of.

    ``words`` has distinct words and their counts, ``word, n``.  Two words are near if one
    inserted, deleted or replaced code point turns one into the other.  ``form`` is the near word
    of largest ``n``, of equal ones the smallest, if it occurs at least ``ratio`` times as often;
    ``root`` follows the forms to the last, and is the word itself without one.

    Returns ``word, form, root, n, n_near, form_n``, a row for each word; none for an empty table.
    Words of one length are searched in boxes of a k-d tree over their letter counts, the
    first levels of which split them over tasks.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").where("word IS NOT NULL").checkpoint()
    pairs = near_pairs(words)
    sides = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n"))
    near = sides.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    often = -F.col("best.order") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.order")).alias("form_n")).checkpoint()
    # Every round doubles the forms followed; counts at least double with each, so few rounds are needed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
