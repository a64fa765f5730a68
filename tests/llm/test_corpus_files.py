"""Token files, word spellings and the manifest against brute-force versions, over small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airmon.llm import huffman, manifest, queries, spelling, token_files
from airmon.llm.tokenizer_pieces import PieceEncoder
from airmon.llm.words import text_chunks
import pyarrow as pa

#: Made-up texts around every place where a tokenizer may or may not split.
ODD_TEXTS = ["", None, " ", "\n", "it's 'fine', isn't it? 'sure's", "a  b   c\n\n d \n e\tf", "x1y2 3,4.5!?(a)'b'c",
             "été œuvre naïve × ÷ 漢字 かな z 　 w", "<|endoftext|> <|x", "tail \n", "  head", "don't'll 're,'s ,'s",
             "a\x00b\x7fc \x1c d\x85e", "🙂🙂 ok", "word " * 3000, "\r\n\r\n a\r b"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_are_encoded_like_whole_texts(tokenizer_json):
    rng = random.Random(5)
    parts = ["'", "s", " ", " ", "\n", ",", "a", "T", "7", "é", "×", "漢", " ", "'ll", "."]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    whole = Tokenizer.from_str(tokenizer_json)
    whole.encode_special_tokens = True
    encoder = PieceEncoder(tokenizer_json)
    for chunk in text_chunks(pa.array(texts), 1000):
        ids, sizes = encoder(chunk)
        for i, own in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
            text = texts[chunk.first + i] or ""
            assert own.tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_huffman_codes():
    rng = np.random.default_rng(3)
    for size, limit in ((1, 16), (2, 16), (3, 2), (300, 9), (5000, 16)):
        counts = np.floor(rng.pareto(0.5, size).clip(0, 1e12)).astype(np.int64) + 1
        lengths = huffman.code_lengths(np.append(counts, 0), limit)
        assert lengths[-1] == 0 and lengths.max() <= limit and (0.5 ** lengths[:-1].astype(float)).sum() <= 1
        code = huffman.canonical_code(lengths)
        for n in (0, 1, 255, 256, 257, 9000):
            ids = rng.integers(0, size, n)
            data, checkpoints = huffman.encode(ids, code)
            assert len(data) == (lengths[ids].sum() + 7) // 8
            assert huffman.decode(data, checkpoints, n, code).tolist() == ids.tolist()
    # The textbook code of 1, 1, 2, 4 occurrences.
    assert huffman.code_lengths(np.array([4, 1, 2, 1]), 16).tolist() == [1, 3, 2, 3]
    assert huffman.code_lengths(np.array([4, 1, 2, 1]), 2).tolist() == [2, 2, 2, 2]


def test_token_files(spark, tokenizer_json, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 40)
    monkeypatch.setattr(token_files, "TEXT_BYTES", 30)
    rows = [(i * 7 % 101, text, "x") for i, text in enumerate(ODD_TEXTS * 2)] + [(None, "no id", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    token_files.write_token_files(docs, tokenizer_json, f"{workdir}/files", end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{workdir}/files").collect(), key=lambda r: r.start)
    whole = Tokenizer.from_str(tokenizer_json)
    whole.encode_special_tokens = True
    encoded = lambda text: [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids in [encoded(text) for i, text, _ in rows if i == r.doc_id]
        start += len(ids)
    empty = docs.where("doc_id = -1")
    token_files.write_token_files(empty, tokenizer_json, f"{workdir}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("box_words", [50_000, 20])
def test_spelling_variants(spark, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", k=rng.randrange(1, 8))): rng.choice([1, 2, 4, 4, 8, 30]) for _ in range(500)}
    words |= {"a" * 5000: 3, "a" * 4999 + "b": 9, "lonely": 1}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    forms, neighbours = {}, {}
    for word in words:
        neighbours[word] = sorted((o for o in words if near(word, o)), key=lambda o: (-words[o], o))
        best = neighbours[word][:1]
        forms[word] = best[0] if best and words[best[0]] >= 2 * words[word] else None
    assert len(got) == len(words)
    for r in got:
        root = r.word
        while forms[root]:
            root = forms[root]
        form = forms[r.word]
        assert tuple(r) == (r.word, form, root, words[r.word], len(neighbours[r.word]), words.get(form)), r
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts_with_lost_letters(spark, workdir):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices(["Straße", "strasse", "ÉCOLE", "école", "word", "mit7zahl", "longer"], k=60)), "de")
             for i in range(60)] + [(90, None, None), (91, "", "x")]
    spark.createDataFrame(texts, "doc_id long, text string, word string").write.parquet(f"{workdir}/documents.parquet")
    want = Counter()
    for i, text, _ in texts:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                h = crc32(f"{i}:{run}".encode())
                want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
                run = ""
    got = queries.word_spellings(spark, workdir).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes: list[str], target: int) -> tuple[str, str, list[tuple[str, str]]]:
    """The root over ``nodes``, the siblings of node ``target``, and its way up."""
    beside, way = "", []
    while len(nodes) > 1:
        first = target - target % 3
        left, right = "".join(nodes[first:target]), "".join(nodes[target + 1:first + 3])
        beside += left + right
        way.append((left, right))
        nodes = [hashed(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        target //= 3
    return nodes[0], beside, way


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest(spark, workdir, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(6)
    sources = [None] * 1 + ["a"] * 40 + ["Z"] * 9 + ["é"] * 10 + ["b"] * 2 + [""] * 3
    rows = [(i, s, rng.choice(["de", None]), i % 5 or None, rng.choice(["one\ntwo", "three", "", None, "é\n"]))
            for i, s in enumerate(rng.sample(sources, len(sources)))]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(4) \
        .write.parquet(f"{workdir}/documents.parquet")
    leaf = lambda r: hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    order = lambda s: b"" if s is None else b"1" + s.encode()
    groups = {s: [r for r in rows if r[1] == s] for s in sorted(set(sources), key=order)}
    subroots = [brute_tree(list(map(leaf, own)), 0)[0] for own in groups.values()]
    got = {r.doc_id: r for r in queries.verified_documents(spark, workdir).collect()}
    assert len(got) == len(rows)
    for number, (source, own) in enumerate(groups.items()):
        for i, row in enumerate(own):
            subroot, beside, way = brute_tree(list(map(leaf, own)), i)
            root, more, up = brute_tree(subroots, number)
            text = row[4] and row[4].replace("\n", "") if crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            node = leaf((*row[:4], text))
            for left, right in way + up:
                node = hashed(left, node, right)
            assert tuple(got[row[0]]) == (row[0], leaf(row), subroot, root, hashed(beside + more), node, node == root)
    assert {r.verified for r in got.values()} == {True, False}


def test_manifest_of_one_record_and_of_none(spark, workdir):
    docs = spark.createDataFrame([(1, "s", "text")], "doc_id long, source string, text string")
    run = lambda df, name: manifest.manifest(df, ["text"], "source", "doc_id", ["doc_id"], f"{workdir}/{name}").collect()
    (one,) = run(docs, "one")
    assert one.leaf == one.subroot == one.root == hashed("4:text") and one.left == one.right == []
    assert run(docs.where(F.lit(False)), "none") == []
    twice = run(docs.union(docs), "twice")
    assert len(twice) == 2 and twice[0].root == hashed(one.leaf, one.leaf)
