"""Exact nearest vectors by inner product, selected through histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors scored against each other at once.
BLOCK_ROWS = 1024
#: Bits of the score that one round of histograms settles.
BITS = 8
BLOCK = "ids binary, vectors binary, n int, low binary, above binary"


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and the components as whole numbers, without unusable vectors."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``vec_id, vector[, low, above]`` packed into matrices of up to ``BLOCK_ROWS`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                matrix = np.zeros((batch.num_rows, size))
                lengths = batch["vector"].value_lengths().to_numpy()
                matrix[np.arange(size) < lengths[:, None]] = batch["vector"].flatten().to_numpy()
                packed = [batch["vec_id"].to_numpy().astype(np.int64), matrix]
                state = [batch[c].to_numpy() if c in batch.schema.names else np.zeros(0, np.int64)
                         for c in ("low", "above")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([packed[0].tobytes()], pa.binary()), pa.array([packed[1].tobytes()], pa.binary()),
                     pa.array([batch.num_rows], pa.int32()), *(pa.array([s.tobytes()], pa.binary()) for s in state)],
                    names=["ids", "vectors", "n", "low", "above"])

    return rows.mapInArrow(run, BLOCK)


def pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every query block beside every candidate block."""
    return queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns)).crossJoin(candidates)


def scored(batches: Iterator[pa.RecordBatch], size: int, exact: type) -> Iterator[tuple]:
    """Scores of each pair of blocks; a vector's score with itself is below all others."""
    for batch in batches:
        for row in batch.to_pylist():
            query = np.frombuffer(row["q_vectors"]).reshape(-1, size).astype(exact)
            other = np.frombuffer(row["vectors"]).reshape(-1, size).astype(exact)
            query_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
            scores = (query @ other.T).astype(np.int64)
            scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
            yield (query_ids, ids, scores, np.frombuffer(row["q_low"], np.int64),
                   np.frombuffer(row["q_above"], np.int64))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``embedding``.  Components are scaled and rounded
    down, so scores are whole numbers.  A first round counts every query's scores in
    coarse bins over all vectors; the bin that holds the k-th highest is cut again until
    it is one score wide.  A last pass keeps what reaches that score, of equal scores the
    smaller ids.  The queries are a stated set; they are scored against all vectors in blocks.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``.  A row never matches its own
    id.  Vectors that are null, or hold a null, NaN or infinite component, take no part; a
    shorter vector counts as filled up with zeros.  With fewer than ``k`` others, all are
    returned.  A repeated row is a match of its own.
    """
    candidates, wanted = usable(vectors, scale), usable(queries, scale).distinct()
    norm = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    most = candidates.union(wanted).agg(F.max(norm).alias("norm"), F.max(F.size("vector")).alias("size")).first()
    # No score is beyond the largest squared length.
    size, bound = max(most["size"] or 0, 1), int(most["norm"] or 0) + 1
    exact = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    bits = (2 * bound).bit_length()
    packed = blocks(candidates, size)
    # Full query blocks: a round's tasks are query partitions times candidate partitions.
    full = max(1, -(-wanted.count() // BLOCK_ROWS))

    def counted(shift: int, width: int):
        """Counts in ``width`` bins of ``1 << shift`` scores from each query's ``low``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query_ids, _, scores, low, above in scored(batches, size, exact):
                bins = np.clip((scores - low[:, None]) >> shift, -1, width) + 1
                flat = bins + np.arange(len(bins))[:, None] * (width + 2)
                counts = np.bincount(flat.ravel(), minlength=len(bins) * (width + 2)).reshape(len(bins), -1)[:, 1:-1]
                # A bin below this block's own k-th highest score cannot hold the overall one.
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                row, bin_ = np.nonzero((counts > 0) & (higher + above[:, None] < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(low[row] + (bin_ << shift)), pa.array(counts[row, bin_])],
                    names=["vec_id", "low", "rows"])

        return run

    state = wanted.withColumns({"low": F.lit(-bound).cast("long"), "above": F.lit(0).cast("long")})
    while bits:
        step = min(BITS, bits)
        bits -= step
        bins = (pairs(blocks(state.repartition(full), size), packed).mapInArrow(counted(bits, 1 << step), "vec_id long, low long, rows long")
                .groupBy("vec_id", "low").agg(F.sum("rows").alias("rows")))
        higher = F.sum("rows").over(Window.partitionBy("vec_id").orderBy(F.desc("low"))) - F.col("rows")
        # The lowest bin with fewer than k scores above it holds the k-th highest.
        found = (bins.select("vec_id", "low", higher.alias("higher"))
                 .join(state.select("vec_id", "above"), "vec_id")
                 .where(F.col("higher") + F.col("above") < k)
                 .groupBy("vec_id").agg(F.min_by(F.struct("low", (F.col("higher") + F.col("above")).alias("above")), "low")
                                        .alias("bin")))
        state = (state.select("vec_id", "vector").join(found, "vec_id")
                 .select("vec_id", "vector", "bin.low", "bin.above"))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, ids, scores, low, above in scored(batches, size, exact):
            row, column = np.nonzero(scores >= low[:, None])
            order = np.lexsort((ids[column], row))
            row, column = row[order], column[order]
            score = scores[row, column]
            tie = score == low[row]
            before = np.concatenate(([0], np.cumsum(tie)))[:-1]
            first = np.searchsorted(row, row)
            keep = ~tie | (before - before[first] < k - above[row])
            row, column, score = row[keep], column[keep], score[keep]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score)],
                                             names=["query_id", "vec_id", "score"])

    final = pairs(blocks(state.repartition(full), size), packed).mapInArrow(reached, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return final.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
