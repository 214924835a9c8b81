"""Benchmark passages in documents against a plain greedy tiling."""

from __future__ import annotations

import random
import re
import time

import pytest

from galeforce.llm import decontamination
from galeforce.llm.decontamination import benchmark_overlap

BENCH = "item_id long, text string, doc_id string, row int, coverage int"


def bench_of(spark, items):
    return spark.createDataFrame([(i, text, "clash", 0, 0) for i, text in items], BENCH)


def words_of(text):
    return [w for w in (re.sub(r"[\W_]+", "", x) for x in (text or "").lower().split()) if w]


def covered(item, doc, least=3):
    """Share of the item that the longest common runs cover, taken one after the other."""
    free_item, free_doc, total = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < min(least, len(item)):
            return total / len(item)
        free_item[i:i + n] = free_doc[j:j + n] = [False] * n
        total += n


def test_matches_a_plain_tiling(spark, documents):
    rng = random.Random(8)
    names = [f"w{i}" for i in range(400)]
    items = [rng.sample(names, rng.randint(12, 25)) for _ in range(6)]
    texts = []
    for item in items:
        for keep in (1.0, 0.9, 0.8, 0.7, 0.5):
            cut = item[:round(len(item) * keep)]
            half = len(cut) // 2
            texts.append(" ".join(rng.sample(names, 10) + cut[half:] + ["xx"] + cut[:half]))
    got = {r.doc_id: r for r in benchmark_overlap(documents(texts), bench_of(spark, [(i, " ".join(x)) for i, x in enumerate(items)])).collect()}
    for i, text in enumerate(texts):
        best = max(covered(item, words_of(text)) for item in items)
        assert got[i].contaminated == (best >= 0.8), (i, best)
        if best >= 0.8:
            assert got[i].coverage == pytest.approx(best)


def test_short_texts_and_scripts_without_spaces_are_found_inside_documents(spark, documents):
    items = [(1, "Answer: forty two!"), (2, "漢字で書かれた文章"), (None, "this one has no number at all"), (4, "")]
    texts = ["they say answer forty two is right", "答え漢字で書かれた文章です", "this one has no number at all, really", "answer two forty",
             "漢字", None, ""]
    got = benchmark_overlap(documents(texts), bench_of(spark, items)).orderBy("doc_id").collect()
    assert [(r.contaminated, r.item_id) for r in got[:3]] == [(True, 1), (True, 2), (True, None)]
    assert not any(r.contaminated for r in got[3:])


def test_several_parts_give_the_same_rows_as_one(spark, documents, monkeypatch):
    items = bench_of(spark, [(i, " ".join(f"a{i}b{j}" for j in range(9))) for i in range(12)])
    docs = documents([" ".join(f"a{i}b{j}" for j in range(9)) for i in range(6)] + ["none", None])
    docs = docs.unionByName(docs).selectExpr("if(doc_id = 7, null, doc_id % 2) doc_id", "text", "doc_id row", "source coverage")
    one = benchmark_overlap(docs, items)
    monkeypatch.setattr(decontamination, "PART_CHARS", 200)
    several = benchmark_overlap(docs, items)
    assert one.columns == several.columns and one.count() == several.count() == 16
    assert sorted(map(str, one.collect())) == sorted(map(str, several.collect()))


def test_a_phrase_that_many_benchmark_texts_share_costs_little(spark, documents):
    phrase = "which of the following is right "
    items = bench_of(spark, [(i, phrase + " ".join(f"i{i}w{j}" for j in range(30))) for i in range(500)])
    docs = documents([phrase + " ".join(f"d{i}w{j}" for j in range(300)) for i in range(200)])
    benchmark_overlap(docs.limit(1), items).collect()
    began = time.monotonic()
    assert benchmark_overlap(docs, items).where("contaminated").count() == 0
    assert time.monotonic() - began < 15  # 100,000 pairs


def test_tables_without_rows(spark, documents):
    assert benchmark_overlap(documents([]), bench_of(spark, [(1, "a b c d e f")])).count() == 0
    assert not benchmark_overlap(documents(["a b c d e f"]), bench_of(spark, [])).first().contaminated
