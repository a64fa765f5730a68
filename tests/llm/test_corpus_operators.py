"""Corpus operators against brute-force versions, over small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from airmon.llm import (byte_bpe, byte_repeats, decontaminate, license_scan, license_texts, line_dedup,
                        personal_data, quality, queries, vector_search, word_repeats)

PASSAGE = " ".join(f"w{i}" for i in range(40))
LINE = "A line that many of these documents share"


def made_up_texts() -> list[tuple[int | None, str | None, str]]:
    """Invented documents: shared passages and lines, near copies, periodic, empty and null texts."""
    rng = random.Random(7)
    word = lambda: rng.choice(["Alpha", "beta", "gämma", "delta,", "e", "zeta", "eta"]) + str(rng.randrange(60))
    texts = [" ".join(word() for _ in range(rng.randrange(5, 90))) for _ in range(25)]
    texts += [f"{t}\n  {LINE.upper() if i % 2 else LINE} \n{PASSAGE} {t[:20]}" for i, t in enumerate(texts[:8])]
    texts += [t.replace(t.split()[3], "changed", 1) for t in texts[:10] if len(t.split()) > 3]
    texts += ["ha " * 80, "ha " * 120, "x" * 250, "x" * 300, "", " \n ", None, texts[0], texts[0], "one two"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return rows + rows[3:4] + [(None, PASSAGE, "no id")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts beside columns named like those that the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string, dropped string").repartition(3)


def by_id(rows):
    return {i: t or "" for i, t, _ in rows if i is not None}


def test_repeated_bytes(docs, rows):
    seen, want = set(), {}
    for i, text in sorted(by_id(rows).items()):
        data = text.encode()
        gone = set()
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone.update(range(j, j + 100))
            seen.add(data[j:j + 100])
        want[i] = (len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone))
    got = byte_repeats.drop_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_repeated_words(docs, rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in sorted(by_id(rows).items())}
    first, want = {}, {}
    for i, own in words.items():
        for j in range(len(own) - 12):
            first.setdefault(tuple(own[j:j + 13]), i)
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j:j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    got = word_repeats.drop_repeated_words(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_one_document_of_each_group(spark):
    rows = [(None, PASSAGE, "a"), (None, "no id", "b"), (1, PASSAGE, "c"), (1, PASSAGE, "c"), (2, PASSAGE + " end", "d"),
            (3, None, "e"), (3, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[2]) == [rows[0], rows[1], rows[2], rows[5]]


def test_common_lines(docs, rows):
    holders = {}
    for i, text in by_id(rows).items():
        for line in text.split("\n"):
            holders.setdefault(line.strip(" \t\n\v\f\r").lower(), set()).add(i)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    for i, text in by_id(rows).items():
        kept = [x for x in text.split("\n") for k in [x.strip(" \t\n\v\f\r").lower()]
                if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert ((got[i].text or ""), got[i].n_dropped) == ("\n".join(kept), text.count("\n") + 1 - len(kept))
    assert got[None].text == PASSAGE and got[None].dropped == "no id"


@pytest.mark.parametrize("block_items", [100, 1])
def test_benchmark_passages(spark, docs, block_items):
    items = [(1, PASSAGE.upper()), (2, "changed"), (3, None), (4, ""), (None, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_matches(docs, benchmark, block_items=block_items).collect()}
    assert got[None]["items"] == ["1"] and len(got[None].hit_words) == 40
    for i, text in by_id([(r.doc_id, r.text, "") for r in got.values()]).items():
        assert ("1" in got[i]["items"]) == (PASSAGE in text) and ("2" in got[i]["items"]) == ("changed" in text)


def test_benchmark_proximity(spark):
    docs = spark.createDataFrame([(1, "one two and three four"), (2, "four three two one")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    found = {s: [r.doc_id for r in decontaminate.benchmark_matches(docs, benchmark, slack=s).collect() if r["items"]]
             for s in (0, 1)}
    assert found == {0: [], 1: [1]}


def test_licences(spark):
    docs = spark.createDataFrame([(1, "The first line says something else.\nreleased under the MIT license"), (2, None), (3, "license")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in license_scan.license_notices(docs).collect()] == [(1, 1, "MIT", 1.0)]


def test_padded_licence_line(spark):
    docs = spark.createDataFrame([(1, " " * 60 + "Released under  the MIT License." + " " * 30 + "*")], "doc_id long, text string")
    assert [tuple(r) for r in license_scan.license_notices(docs).collect()] == [(1, 0, "MIT", 1.0)]


def test_licence_texts_and_headers(spark):
    mit = f"{license_texts.MIT_GRANT}\n\n{license_texts.MIT_REST}"
    header = ("/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
              "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
              " * (at your option) any later version.\n */\nint main() {}")
    clause = ("Neither the name of Example nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
    gpl = license_texts.license_texts()["GPL-2.0"][-1]
    texts = ["Licensed under the MIT License.", f"MIT License\n\nCopyright (c) 2020 Example\n\n{mit}", header, clause, gpl,
             "Permission is granted by the mayor to sell bread under the bridge."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line, r.license) for r in license_scan.license_notices(docs).collect()}
    assert {(0, 0, "MIT"), (1, 0, "MIT"), (1, 4, "MIT"), (1, None, "MIT"), (2, 1, "GPL-3.0"), (3, 0, "BSD-3-Clause"),
            (4, None, "GPL-2.0")} <= found
    assert not any(doc == 5 for doc, _, _ in found)


def test_byte_bpe_round_trip(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.read_vocabulary(path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in enumerate(vocabulary)})
    got = byte_bpe.encode(docs, vocabulary).withColumn("back", byte_bpe.decoder(vocabulary)("ids")).collect()
    for r in got:
        assert r.ids == reference.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")


def test_tokenize_takes_one_python_process_for_each_task(spark, docs, capsys):
    """Every further process would hold the vocabulary and its own buffers."""
    got = corpus_pipeline.tokenize(spark, docs.selectExpr("*", "'en' AS lang", "'web' AS source"), "")
    got.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in got.collect())


def test_personal_data():
    # Made-up identifiers, some of them disguised.
    text = "a@b.cd 1.2.3.4, 4111 1111 1111 1111, +1 (555) 010-0000 joe [at] example [dot] com １.2.3.4 1.2.3.999"
    found = [(personal_data.KINDS[s.kind], text[s.start:s.end], s.disguised) for s in personal_data.find_spans(text)]
    assert found == [("email", "a@b.cd", False), ("ip", "1.2.3.4", False), ("card", "4111 1111 1111 1111", False),
                     ("phone", "+1 (555) 010-0000", False), ("email", "joe [at] example [dot] com", True),
                     ("ip", "１.2.3.4", True)]


def test_plain_identifiers_against_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+",
                r"\+[0-9][ ().0-9-]+[0-9]"]
    rng = random.Random(11)
    found = 0
    for _ in range(20_000):
        signs = rng.choice(["a@.-1", "12.3", "+1 ()", "0123456789 -", "+19 .-@a"])
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
        want = []
        for kind, pattern in enumerate(patterns):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split("."))
                        or kind == 2 and 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == 3 and 9 <= len(digits) <= 15):
                    want.append((*match.span(), kind, False))
        assert sorted(personal_data.plain_spans(text)) == sorted(want)
        found += len(want)
    assert found


@pytest.mark.parametrize("part", ["1", "@", "1.", "+1 ", "one ", "a@b.c ", "x at y dot com "])
def test_long_monotonous_texts(part):
    """Time must grow with the length of a text, not with its square."""
    personal_data.find_spans(part * 200_000)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "by", "old", "mills"]) for _ in range(30))
    texts = [(i, good() + (" horrid" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, bad) for i, _, bad in texts if i < 300] + [(None, 1, 0), (5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_good(docs, labels).collect()}
    assert {i for i, _, bad in texts if i >= 300 and not bad} <= kept
    assert not kept & {i for i, _, bad in texts if bad}


def test_exact_top_matches(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.7]) for _ in range(3)]) for i in range(60)]
    odd = [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan")] * 3)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {i: [int(64 * x // 1) for x in v] for i, v in
             ((r.vec_id, r.embedding) for r in vectors.where("vec_id < 100").collect())}
    want = {}
    for q in range(0, 60, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want[q] = [(i, -s) for s, i in scores]
    got = vector_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    assert {q: [(r.vec_id, r.score) for r in got if r.query_id == q] for q in want} == want


def test_license_header_of_a_source_file(spark):
    """The two-clause notice as C files carry it, with blank comment lines between its parts."""
    parts = [license_texts.BSD_GRANT, license_texts.BSD_SOURCE, license_texts.BSD_BINARY, license_texts.BSD_REST]
    lines = ["/*", " * Copyright (c) 2020, A Name"]
    for part in parts:
        lines += [" *", *(f" * {line}" for line in part.split("\n"))]
    source = "\n".join([*lines, " */", "#include <stdio.h>", "int main(void) { return puts(\"text\"); }"])
    found = license_scan.license_notices(spark.createDataFrame([(1, source)], "doc_id long, text string")).collect()
    assert {r.license for r in found} == {"BSD-2-Clause"} and len(found) >= len(parts)
