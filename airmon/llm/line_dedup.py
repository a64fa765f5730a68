"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.llm.columns import free_name

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def line_keys(text: Column) -> Column:
    """The lines of a text without outer blanks and in lower case, by position."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)))


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, but for the last document.

    Lines are compared without outer blanks and A-Z case; lines of fewer than
    ``min_chars`` characters always stay.  A shared line stays in the document with
    the largest ``doc_id`` only.  Returns the rows of ``docs`` with ``text`` replaced
    and the longs ``n_lines`` (before dropping) and ``n_dropped`` added or replaced.

    A null text counts as one empty line and stays null.  Rows without a ``doc_id``
    are left as they are.  Repeated rows count as one document and get the same
    result.  An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("key")
    # Two independent hashes stand for a line.
    places = (docs.where(F.col("doc_id").isNotNull())
              .select("doc_id", F.posexplode(line_keys(text)).alias("position", "key"))
              .where(F.char_length(key) >= min_chars)
              .select("doc_id", "position", F.xxhash64(key).alias("h1"),
                      F.xxhash64(F.lit(1), key).alias("h2")))
    common = (places.groupBy("h1", "h2")
              .agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("last"))
              .where(F.col("holders") >= min_docs))
    marks = free_name(docs, "dropped")
    dropped = (places.join(common, ["h1", "h2"]).where(F.col("doc_id") < F.col("last"))
               .groupBy("doc_id").agg(F.collect_set("position").alias(marks)))

    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), marks)
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return docs.join(dropped, "doc_id", "left").withColumns({
        "text": F.when(F.col(marks).isNull(), F.col("text")).otherwise(rest),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size(marks), F.lit(0)).cast("long")}).drop(marks)
