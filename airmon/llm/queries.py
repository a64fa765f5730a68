"""The corpus operators bound to a folder of tables, with digests of what they return."""

from __future__ import annotations

import os
from pathlib import Path
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.llm import byte_bpe, byte_repeats, decontaminate, license_scan, line_dedup, manifest
from airmon.llm import personal_data, quality, spelling, token_files, vector_search, word_repeats
from airmon.tables import new_work_dir, table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents").select("doc_id", "text")


def sha256(text: Column) -> Column:
    """Lower-case hex digest of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped as common, and the digest of the rest."""
    kept = line_dedup.drop_common_lines(documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its line and similarity."""
    return license_scan.license_notices(documents(spark, root))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages, the items, and the verdict at 5%."""
    found = decontaminate.benchmark_matches(documents(spark, root), table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; the default is TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(documents(spark, root), vocabulary).select("doc_id", "ids")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(byte_bpe.id_writer(vocabulary)("ids"), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoder(vocabulary)("ids"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: plain identifiers by kind and their digest, and all spans as text."""
    spans = personal_data.personal_data(documents(spark, root)).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def written(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, personal_data.KINDS), sha256(written(plain)).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents selected by the quality model, with expected grade and chance of the top one."""
    good = quality.select_good(documents(spark, root), table(spark, root, "labels"))
    return good.select("doc_id", "expected_grade", "p_top")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.top_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those inside repeats of 100 bytes, and the digest of the rest."""
    kept = byte_repeats.drop_repeated_bytes(documents(spark, root))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside repeats of 13 words, and the digest of the rest."""
    kept = word_repeats.drop_repeated_words(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def packed_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document as read back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the default is TOKENIZER_DIR.
    """
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, root), tokenizer, path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mistyped(doc_id: int, words: list[str]) -> list[str]:
    """The words with one letter missing in about one of 97, chosen by a checksum of document and word."""
    begin = crc32(f"{doc_id}:".encode())
    sums = {word: crc32(word.encode(), begin) for word in set(words)}
    lost = {word: word[:(i := h % len(word))] + word[i + 1:] for word, h in sums.items() if h % 97 == 0}
    return [lost.get(word, word) for word in words] if lost else words


def word_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of five letters or more with the commoner spelling that it leads to."""
    words = spelling.word_counts(documents(spark, root), "[a-z\u00C0-\u00FF]+", mistyped, min_length=5)
    return spelling.spelling_variants(words.where("n >= 3"))


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the manifest's root, half of them after their line breaks were lost."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, root, "documents").select(columns)
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text"))
    docs = docs.withColumn("found", manifest.record_digest([*columns[:-1], changed]))
    proofs = manifest.manifest(docs, columns, "source", "doc_id", ["doc_id", "found"], new_work_dir(spark, "manifest"))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings().cast("binary"), 256).alias("proof_sha256"),
                         manifest.folded(F.col("found")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
