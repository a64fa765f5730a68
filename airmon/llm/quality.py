"""Quality grades of documents by ordinal regression on hashed text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airmon.llm.words import (NOT_ALPHANUMERIC, SPACES, Chunk, RangeHash, byte_values,
                              split_words, text_chunks)

#: Hashed words share this many weights.
BUCKETS = 1 << 18
#: Labelled documents to fit on, about.
SAMPLE_DOCS = 10_000
#: A word must occur in so many documents of the sample to get a weight.
MIN_DOCS = 20
#: Lengths in bytes of word beginnings that are features of their own.
BEGINNINGS = (4, 5)
#: Signs that running text has little use for.
UNUSUAL = NOT_ALPHANUMERIC & ~SPACES
UNUSUAL[list(b".,;:'\"!?()-")] = False
#: Kinds of words by the characters in them: see :func:`text_features`.
SHAPES = 32


class Model(NamedTuple):
    """Weights of hashed words and of word shapes, and ascending thresholds between grades."""

    words: np.ndarray
    shapes: np.ndarray
    thresholds: np.ndarray


def text_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and bucket of every word and word beginning; the weight of each shape by document.

    Beginnings catch the inflected and compound forms of a word.  Bits of a shape: several
    capitals and no small letter, a digit, an unusual sign, no letter or digit at all, the
    same word as before.  A shape weighs by the logarithm of its share of the words.
    """
    texts = np.arange(len(chunk.bounds) - 1)
    values = byte_values(lower_case=True)
    words = split_words(chunk, NOT_ALPHANUMERIC, values)
    doc = np.repeat(texts, np.diff(words.bounds))
    hashes = [words.hash]
    docs = [doc]
    part = RangeHash(values[chunk.data])
    for length in BEGINNINGS:
        longer = words.end - words.start > length
        start = words.start[longer]
        hashes.append(part(start, start + length) + np.uint64(length))
        docs.append(doc[longer])
    buckets = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)

    tokens = split_words(chunk, SPACES, values)
    byte = chunk.data

    def count(which: np.ndarray) -> np.ndarray:
        total = np.zeros(len(byte) + 1, np.int32)
        np.cumsum(which, out=total[1:])
        return total[tokens.end] - total[tokens.start]

    capitals = count((byte >= 65) & (byte <= 90))
    small = count((byte >= 97) & (byte <= 122))
    digits = count((byte >= 48) & (byte <= 57))
    letters = count(~NOT_ALPHANUMERIC[byte])
    unusual = count(UNUSUAL[byte])
    shape = (((capitals > 1) & (small == 0)) + 2 * (digits > 0) + 4 * (unusual > 0) + 8 * (letters == 0))
    shape[1:] += 16 * (tokens.hash[1:] == tokens.hash[:-1])
    owner = np.repeat(texts, np.diff(tokens.bounds))
    shares = np.bincount(owner * SHAPES + shape, minlength=len(texts) * SHAPES).reshape(-1, SHAPES)
    return np.concatenate(docs), buckets, np.log1p(50 * shares / np.maximum(np.diff(tokens.bounds), 1)[:, None])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(doc: np.ndarray, bucket: np.ndarray, shares: np.ndarray, grades: np.ndarray,
        steps: int = 200, rate: float = 0.2, shrink: float = 5e-4) -> Model:
    """Fit a cumulative-link model: P(grade > k) = sigmoid(score - threshold k).

    ``doc`` and ``bucket`` pair each document with its distinct words.  Adam minimises
    the negative log-likelihood; ``shrink`` pulls word weights to zero, so that the many
    words of a long text that say little add nothing.
    """
    levels = int(grades.max(initial=1))
    often = np.bincount(bucket, minlength=BUCKETS) >= MIN_DOCS
    doc, bucket = doc[often[bucket]], bucket[often[bucket]]
    used, bucket = np.unique(bucket, return_inverse=True)
    at_least = np.stack([np.bincount(grades, minlength=levels + 1)[k + 1:].sum() for k in range(levels)])
    start = -np.log(np.clip(at_least / max(len(grades), 1), 1e-3, 1 - 1e-3) ** -1 - 1)
    # The first threshold is free, the gaps above it stay positive.
    gaps = np.log(np.maximum(np.diff(-start), 1e-2))
    x = np.concatenate([np.zeros(len(used) + SHAPES), [-start[0]], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n = max(len(grades), 1)
    for step in range(1, steps + 1):
        words, shapes, free = np.split(x, [len(used), len(used) + SHAPES])
        steps_up = np.exp(free[1:])
        threshold = np.concatenate([[-np.inf], free[0] + np.concatenate([[0], np.cumsum(steps_up)]), [np.inf]])
        score = np.bincount(doc, words[bucket], minlength=len(grades)) + shares @ shapes
        above, beyond = sigmoid(score - threshold[grades]), sigmoid(score - threshold[grades + 1])
        slope = (above + beyond - 1) / n
        share = np.maximum(above - beyond, 1e-12)
        by_threshold = np.bincount(grades, above * (1 - above) / share, minlength=levels + 2)[:levels + 2] \
            - np.bincount(grades + 1, beyond * (1 - beyond) / share, minlength=levels + 2)[:levels + 2]
        inner = by_threshold[1:levels + 1] / n
        tail = np.cumsum(inner[::-1])[::-1]
        gradient = np.concatenate([np.bincount(bucket, slope[doc], minlength=len(used)),
                                   slope @ shares, tail[:1], tail[1:] * steps_up])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        pull = rate * shrink / (np.sqrt(square[:len(used)] / (1 - 0.999 ** step)) + 1e-8)
        x[:len(used)] = np.sign(x[:len(used)]) * np.maximum(np.abs(x[:len(used)]) - pull, 0)
    words, shapes, free = np.split(x, [len(used), len(used) + SHAPES])
    weights = np.zeros(BUCKETS)
    weights[used] = words
    return Model(weights, shapes, free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))]))


def distinct_words(doc: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(doc * BUCKETS + bucket), BUCKETS)


def fit_quality_model(docs: DataFrame, ratings: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on about ``sample_docs`` documents with a ``grade`` (0 is worst) in ``ratings``.

    The sample is drawn by a hash of ``doc_id``.  Rows without id or grade are not
    used, nor are null texts; without any rating, every document gets one score.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
    share = sample_docs / max(rated.count(), 1)
    sample = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(share, 1.0) * (1 << 20))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch["grade"].to_numpy()
            for chunk in text_chunks(batch["text"]):
                n = len(chunk.bounds) - 1
                doc, bucket, shares = text_features(chunk)
                doc, bucket = distinct_words(doc, bucket)
                parts = np.split(bucket.astype(np.int32), np.searchsorted(doc, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grades[chunk.first:chunk.first + n], pa.int32()),
                     pa.array([p.tobytes() for p in parts[:n]], pa.binary()),
                     pa.array([s.tobytes() for s in shares], pa.binary())], names=["grade", "words", "shares"])

    rows = texts.select("grade", "text").mapInArrow(run, "grade int, words binary, shares binary").toArrow()
    words = [np.frombuffer(w, np.int32) for w in rows["words"].to_pylist()]
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float64).reshape(-1, SHAPES)
    doc = np.repeat(np.arange(len(words)), [len(w) for w in words])
    bucket = np.concatenate(words or [np.empty(0, np.int32)]).astype(np.int64)
    return fit(doc, bucket, shares, rows["grade"].to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add or replace ``expected_grade`` and ``p_top``, the chance of the highest grade.

    Null and empty texts are graded like a text without known words.  Repeated rows get
    equal grades.
    """
    added = ("expected_grade", "p_top")
    docs = docs.select(*(c for c in docs.columns if c.lower() not in added))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shapes, thresholds = shared.value
        for batch in batches:
            scores = [np.empty(0)]
            for chunk in text_chunks(batch["text"]):
                doc, bucket, shares = text_features(chunk)
                known = words[bucket] != 0
                doc, bucket = distinct_words(doc[known], bucket[known])
                scores.append(np.bincount(doc, words[bucket], minlength=len(shares)) + shares @ shapes)
            chances = sigmoid(np.concatenate(scores)[:, None] - thresholds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])],
                                             names=[*batch.schema.names, *added])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *(StructField(c, DoubleType()) for c in added)]))


def rated(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 toxic, 1 harmless but poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("toxic") == 0) & (F.col("quality") == 1), 2).alias("grade"))


def select_good(docs: DataFrame, labels: DataFrame, min_chance: float = 0.5) -> DataFrame:
    """The documents whose chance of the top grade is at least ``min_chance``, with their grades."""
    model = fit_quality_model(docs, rated(labels))
    return grade_documents(docs, model).where(F.col("p_top") >= min_chance)
