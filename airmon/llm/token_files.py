"""Files of token ids in document order, packed by one Huffman code for the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmon.llm import huffman
from airmon.llm.tokenizer_pieces import PieceEncoder
from airmon.llm.words import text_chunks
from airmon.tables import new_work_dir

#: Ids of a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Longest code word; its table has 65,536 entries.  Larger vocabularies get longer ones.
CODE_BITS = 16
TEXT_BYTES = 1 << 22

PLAIN_BLOCKS = "part int, start long, doc_ids array<long>, sizes array<long>, ids binary"
PACKED_BLOCKS = ("part int, start long, doc_ids array<long>, sizes array<long>, "
                 "checkpoints array<long>, bits binary")


def blocks_of_ids(docs: DataFrame, tokenizer: str, end_id: int | None, bits: int) -> DataFrame:
    """Blocks of token ids in ascending order of ``doc_id``; ``start`` counts the ids before it in its part."""
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast value, and in it the pieces that earlier tasks encoded.
        encoder = shared.value.get("encoder") or PieceEncoder(shared.value["tokenizer"])
        shared.value["encoder"] = encoder
        end = np.array([] if end_id is None else [end_id], np.uint32)
        part, start, held = 0, 0, 0
        doc_ids, sizes, ids = [], [], []

        def block() -> pa.RecordBatch:
            data = np.concatenate(ids).astype(f"<u{bits // 8}").tobytes()
            columns = [[part], [start], [np.concatenate(doc_ids)], [np.concatenate(sizes)], [data]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["part", "start", "doc_ids", "sizes", "ids"])

        for batch in batches:
            own_ids = np.array(batch["doc_id"].to_pylist(), object)
            for chunk in text_chunks(batch["text"], TEXT_BYTES):
                part = batch["part"][0].as_py()
                found, own = encoder(chunk)
                if len(end):
                    found = np.insert(found, np.cumsum(own), end_id)
                    own = own + 1
                doc_ids.append(own_ids[chunk.first:chunk.first + len(own)])
                sizes.append(own)
                ids.append(found)
                held += len(found)
                if held >= BLOCK_IDS:
                    yield block()
                    start, held = start + held, 0
                    doc_ids, sizes, ids = [], [], []
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, PLAIN_BLOCKS)


def id_counts(blocks: DataFrame, bits: int) -> np.ndarray:
    """How often each id occurs in all blocks; as long as the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                own = np.bincount(np.frombuffer(data.as_buffer(), f"<u{bits // 8}"), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    found = blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None) -> None:
    """Write the token ids of all texts to the new folder ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the JSON description of a byte-level BPE tokenizer; ``end_id`` is appended
    to every document.  The ids are counted over all documents and packed by one canonical
    Huffman code.  ``path/code`` holds the bits of each id's code word, ``path/blocks/part=N``
    the blocks of the N-th range of documents.  A block can be read by itself: it names
    its documents with their numbers of ids, the position of its first id in the corpus, and
    for every 256th id the bit at which it begins.

    Null and empty texts have only the end id.  Repeated rows are written each time, rows
    without ``doc_id`` first.  An empty table gives files without any block.  A text is held in one task with
    about ten times its size.
    """
    spark = docs.sparkSession
    vocabulary = PieceEncoder(tokenizer).tokenizer.get_vocab_size()
    bits = 16 if max(vocabulary, end_id or 0) < 1 << 16 else 32
    plain = f"{new_work_dir(spark, 'token-ids')}/blocks"
    blocks_of_ids(docs, tokenizer, end_id, bits).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.schema(PLAIN_BLOCKS).parquet(plain)
    counts = id_counts(blocks, bits)
    lengths = huffman.code_lengths(counts, max(CODE_BITS, len(counts).bit_length()))
    used = np.flatnonzero(lengths)
    rows = [(int(i), int(lengths[i])) for i in used]
    spark.createDataFrame(rows, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical_code(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.slice(i, 1)
                data, checkpoints = huffman.encode(
                    np.frombuffer(own["ids"][0].as_buffer(), f"<u{bits // 8}"), code)
                yield pa.RecordBatch.from_arrays(
                    [*(own[name] for name in ("part", "start", "doc_ids", "sizes")),
                     pa.array([checkpoints], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                    names=["part", "start", "doc_ids", "sizes", "checkpoints", "bits"])

    # One row for each part, of which there are no more than shuffle partitions.
    own_size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("part").agg(F.sum(own_size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    packed = blocks.mapInArrow(run, PACKED_BLOCKS).join(F.broadcast(before), "part")
    (packed.withColumn("start", F.col("start") + F.col("before")).drop("before")
     .sortWithinPartitions("part", "start").write.option("compression", "none")
     .partitionBy("part").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_token_files`: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    found = spark.read.schema("id int, bits int").parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.uint8)
    lengths[found["id"]] = found["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical_code(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch["sizes"][i].values
                ends = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
                ids = huffman.decode(batch["bits"][i].as_py(), batch["checkpoints"][i].values.to_numpy(),
                                     int(ends[-1]), code)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes),
                    [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(ends[:-1] + batch["start"][i].as_py()), data],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(PACKED_BLOCKS).parquet(f"{path}/blocks")
    return blocks.drop("part").mapInArrow(run, "doc_id long, start long, ids binary")
