"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with the
columns of ``docs``; the last returns token ids.  :func:`run` writes every stage's result as
Parquet to the session's shared folder and hands the stored table to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.llm import byte_bpe, decontaminate, line_dedup, near_duplicates, quality
from airmon.tables import new_work_dir, table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, gives the top grade."""
    return quality.select_good(docs, table(spark, root, "labels")).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Of rows with the same id and text one is kept.  Rows without an id belong to no group
    and are all kept.
    """
    groups = near_duplicates.near_duplicates(docs)
    first = docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi").select(docs.columns)
    return first.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage."""
    found = decontaminate.benchmark_matches(docs, table(spark, root, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, vocabulary, decoded="decoded").select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``; returns the stored last result."""
    docs = table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
