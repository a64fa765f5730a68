"""Removal of byte strings that occur earlier in the corpus, by hashes of windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmon.llm.repeats import Elements, part_keys, repeated_windows
from airmon.llm.words import Chunk, RangeHash, byte_values, covered


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id``, or an earlier start in the same text.  Strings may
    overlap; they are judged on the input, not on what is left.

    Strings are keyed by the smallest hash of their parts of half the length, then of about
    seven eighths, then of all of it; runs of strings with equal keys are compared by a hash
    of their content.  Two hashes must agree at each step, one of them over all bytes concerned.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes.  A null text is empty.  Rows without ``doc_id`` are left out; repeated
    rows get equal results.
    """
    def bytes_of(chunk: Chunk) -> Elements:
        hashes = RangeHash(byte_values()[chunk.data])

        sizes = (length // 2, length - length // 8, length)
        return Elements(chunk.bounds, hashes, [partial(part_keys, hashes, size, length) for size in sizes])

    texts, repeated = repeated_windows(docs.where("doc_id IS NOT NULL"), bytes_of, length, 3, within=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, _, (low, high, _, _) in repeated(batch):
                gone = covered(len(chunk.data), low, high - 1 + length)
                total = np.concatenate(([0], np.cumsum(gone)))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] |= gone[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]]
                spans = np.concatenate(([0], np.cumsum(begins)))
                kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(kept)), pa.array(np.diff(chunk.bounds)),
                     *(pa.array(x[chunk.bounds[1:]] - x[chunk.bounds[:-1]]) for x in (total, spans)),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
