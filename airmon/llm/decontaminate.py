"""Search for benchmark passages in training documents through positional postings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.llm.words import (NOT_ALPHANUMERIC, Chunk, byte_values, covered, split_words,
                              text_chunks)
from airmon.tables import shared_dir

#: Benchmark items searched for in one pass over the documents.
BLOCK_ITEMS = 20_000


class Phrases:
    """Phrases to search for: their words and the items they come from."""

    def __init__(self, texts: pa.Array, window: int):
        values = byte_values(lower_case=True)
        found: dict[tuple[int, ...], set[int]] = {}
        for chunk in text_chunks(texts):
            words = split_words(chunk, NOT_ALPHANUMERIC, values)
            for i in range(len(chunk.bounds) - 1):
                own = words.hash[words.bounds[i]:words.bounds[i + 1]].tolist()
                for j in range(max(len(own) - window, 0) + 1 if own else 0):
                    found.setdefault(tuple(own[j:j + window]), set()).add(chunk.first + i)
        self.items = list(found.values())
        self.size = np.array([len(p) for p in found], np.int64)
        self.words = np.zeros((len(found), window), np.uint64)
        for row, phrase in zip(self.words, found):
            row[:len(phrase)] = phrase
        self.used = np.arange(window) < self.size[:, None]
        self.terms, which = np.unique(self.words[self.used], return_inverse=True)
        self.term = np.zeros(self.words.shape, np.int64)
        self.term[self.used] = which


class Postings:
    """For each search term, the places where the texts of a chunk hold it, ascending."""

    def __init__(self, hashes: np.ndarray, terms: np.ndarray):
        known = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        places = np.flatnonzero(terms[known] == hashes) if len(terms) else np.empty(0, np.int64)
        known = known[places]
        self.places = places[np.argsort(known, kind="stable")]
        self.count = np.bincount(known, minlength=len(terms))
        self.begin = np.cumsum(self.count) - self.count
        self.term_at = np.full(len(hashes) + 1, -1, np.int64)
        self.term_at[places] = known

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each term, with the index into ``terms`` they belong to."""
        count = self.count[terms]
        owner = np.repeat(np.arange(len(terms)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return self.places[self.begin[terms][owner] + within], owner


def matches(postings: Postings, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Start place and phrase of every occurrence.

    The list of a phrase's rarest term, moved back by the term's offset, gives the
    possible starts; the other terms, rarest first, each keep the starts at which
    they have a posting at their own offset, give or take ``slack``.
    """
    most = np.iinfo(np.int64).max
    count = np.where(phrases.used, postings.count[phrases.term], most) if len(phrases.terms) else phrases.term
    order = np.argsort(count, axis=1, kind="stable")
    live = np.flatnonzero(count.min(axis=1, initial=most) > 0)
    places, owner = postings.of(phrases.term[live, order[live, 0]])
    owner = live[owner]
    starts = places - order[owner, 0]
    for k in range(1, phrases.term.shape[1]):
        offset = order[owner, k]
        there = k >= phrases.size[owner]
        for move in range(-slack, slack + 1):
            place = starts + offset + move
            place[(place < 0) | (place >= len(postings.term_at))] = -1
            there |= postings.term_at[place] == phrases.term[owner, offset]
        starts, owner = starts[there], owner[there]
    return starts, owner


def search_chunk(chunk: Chunk, phrases: Phrases, slack: int) -> Iterator[tuple[int, np.ndarray, set[int]]]:
    """Word count, places of matched words and matched items of every text."""
    words = split_words(chunk, NOT_ALPHANUMERIC, byte_values(lower_case=True))
    starts, owner = matches(Postings(words.hash, phrases.terms), phrases, slack)
    # A match belongs to the text that holds its middle, and must lie in it but for the slack.
    text = np.searchsorted(words.bounds, starts + phrases.size[owner] // 2, "right") - 1
    low, high = words.bounds[text], words.bounds[np.minimum(text + 1, len(words.bounds) - 1)]
    inside = (starts >= low - slack) & (starts + phrases.size[owner] <= high + slack)
    starts, ends = np.maximum(starts - slack, low)[inside], np.minimum(starts + phrases.size[owner] + slack, high)[inside]
    hit = covered(len(words.hash), starts, ends)
    items: dict[int, set[int]] = {}
    for t, p in zip(text[inside].tolist(), owner[inside].tolist()):
        items.setdefault(t, set()).update(phrases.items[p])
    for i in range(len(chunk.bounds) - 1):
        low, high = words.bounds[i], words.bounds[i + 1]
        yield int(high - low), np.flatnonzero(hit[low:high]), items.get(i, set())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 0,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Mark the words of each document that repeat a passage of a benchmark.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Each
    ``window`` consecutive words of an item are a phrase; a shorter item is one phrase.
    Every executor keeps postings (term, place) of the texts it reads and intersects the
    lists of a phrase from its rarest term on.  With ``slack`` above 0, terms may stand up
    to that many words from their place in the phrase.

    Returns the rows of ``docs`` with the columns ``n_words`` (long), ``hit_words`` (places
    of the words inside a match) and ``items`` (ids of the matched items as strings,
    sorted) added or replaced.
    A null text has no words, a null or empty item no phrases; an item without an id
    still marks words.  Repeated rows get equal results.  The benchmark is the query
    set: it is searched for in blocks of ``block_items`` items, each block in a pass of
    its own, so its size is not limited by memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    blocks = max(1, -(-items.count() // block_items))
    result = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"),
                               "items": F.array().cast("array<string>")})

    def searched(rows: DataFrame, queries: pa.Table) -> DataFrame:
        ids = queries["item_id"].to_pylist()
        shared = spark.sparkContext.broadcast(Phrases(queries["text"].combine_chunks(), window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                found = [x for chunk in text_chunks(batch["text"])
                         for x in search_chunk(chunk, shared.value, slack)]
                before = zip(table["hit_words"].to_pylist(), table["items"].to_pylist())
                merged = [(np.union1d(hits, old) if old else hits,
                           sorted({ids[i] for i in own}.union(names) - {None}))
                          for (_, hits, own), (old, names) in zip(found, before)]
                for name, values in (("n_words", [n for n, _, _ in found]),
                                     ("hit_words", [h for h, _ in merged]), ("items", [i for _, i in merged])):
                    at = table.schema.get_field_index(name)
                    table = table.set_column(at, name, pa.array(values, table.schema.field(at).type))
                yield from table.to_batches()

        return rows.mapInArrow(run, rows.schema)

    for number in range(blocks):
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number
        result = searched(result, items.where(block).toArrow())
        if number < blocks - 1:
            shared_dir(spark)
            result = result.checkpoint()
    return result


def is_contaminated(share: int = 20) -> Column:
    """Whether one word in ``share`` or more lies in a benchmark passage."""
    n_hit = F.size("hit_words")
    return (n_hit > 0) & (share * n_hit >= F.col("n_words"))
