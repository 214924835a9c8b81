"""Searches and whitening against plain brute-force versions on small tables that hold odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from galeforce.llm.lexical_search import search_documents
from galeforce.llm.vector_search import nearest_neighbours
from galeforce.llm.whitening import leading_eigenpairs, squared_lengths, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, rank int, leaf long"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def best_documents(texts, item, keep):
    docs = {i: Counter(terms(text)) for i, text in enumerate(texts) if terms(text)}
    n, length = len(docs), sum(x.total() for x in docs.values())
    scores = []
    for i, doc in docs.items():
        m, score = 100 - 50 + (50 * doc.total() * n) // length, 0
        for term in set(terms(item)) & set(doc):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in d for d in docs.values()) + 1)))
            score += weight * ((1_000_000_000 * doc[term]) // (1000 * doc[term] + 20 * m))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:keep], 1)]


def test_lexical_search_matches_brute_force(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("kaloimrute") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    texts = [None, "", " .,; ", "ÄÖ É漢字 x", "A1 a1\x00A1-b", "ka " * 20_000, *["the same text of many copies"] * 60]
    texts += [" ".join(rng.choices(words, range(150, 0, -1), k=rng.randint(1, 60))) for _ in range(300)]
    items = [(1, " ".join(words[:30])), (2, "same TEXT; a1"), (3, None), (4, "unheard"), (5, "É漢字 ka"), (6, "many"), (6, "copies"),
             (None, words[3])]
    got = search_documents(documents(texts), spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    for item_id, item in [*items[:5], (6, "many copies"), items[-1]]:
        found = sorted((r.rank, r.doc_id, r.score) for r in got if r.item_id == item_id)
        assert found == best_documents(texts, item, 20), item_id


def test_searches_without_rows(spark, documents):
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search_documents(documents([]), items).count() == 0
    assert search_documents(documents(["some text"]), items.limit(0)).count() == 0
    for rows in ([], [(1, None, 0, 0), (2, [0.0, 0.0], 0, 0), (3, [], 0, 0)]):
        assert nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.lit(True)).count() == 0
    assert whitened_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Groups of vectors, many copies of one, and rows that can't take part."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(1500)]
    rows += [rows[7]] * 400
    odd = [None, [0.0] * 8, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]], [1.0, 2.0], []]
    return rows, [(i, row, 0, 0) for i, row in enumerate(rows + odd)]


def test_vector_search_finds_the_nearest(spark, vectors):
    rows, table = vectors
    x = np.array(rows, float)
    asked = range(0, len(rows), 20)
    got = nearest_neighbours(spark.createDataFrame(table, VECTORS), F.col("vec_id") % 20 == 0, sample=600).collect()
    assert {r.query_id for r in got} == set(asked)
    hits = 0
    for i in asked:
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        distance[i] = np.inf
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == i)
        assert [r[0] for r in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda r: (r[2], r[1]))
        assert all(abs(distance[r[1]] - r[2]) < 1e-12 for r in found)
        hits += len({r[1] for r in found} & set(np.lexsort((np.arange(len(x)), distance))[:10].tolist()))
    assert hits >= 9 * len(asked)


def test_vector_search_with_fewer_vectors_than_asked_for(spark):
    rows = [(i, [float(i), 1.0], 0, 0) for i in range(4)]
    got = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 0, 1.0), (2, 2, 1.0), (3, 3, 2.0)]
    assert nearest_neighbours(spark.createDataFrame(rows[:1], VECTORS), F.lit(True)).count() == 0


def test_whitened_vectors_match_a_plain_decomposition(spark, vectors):
    rows, table = vectors
    usable = [*rows, [0.0] * 8]
    x = np.floor(64 * np.array(usable, float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov((fitted - 1_000_000).T.astype(float), bias=True)
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    want = (x - sums / n) @ axes / np.sqrt(values)
    got = whitened_vectors(spark.createDataFrame(table, VECTORS)).orderBy("vec_id", "component").toPandas()
    assert got.vec_id.tolist() == np.repeat([*range(len(rows)), len(rows) + 1], 8).tolist()
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(-1, 8)) - np.abs(want)).max() < 1e-8
    assert (got.deviation.to_numpy()[::8] == ((n * x - sums) ** 2).sum(1)).all() and set(got.n) == {n}
    assert np.allclose(got.explained[:8], values / values.sum(), rtol=1e-9) and got.identity_error.max() < 1e-9


def test_equal_vectors_have_no_components(spark):
    assert whitened_vectors(spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)], VECTORS)).count() == 0


@pytest.mark.parametrize("values", [[5.0], [4, 4, 4, 1, 1, 0], [9, 1e-3, 1e-3, 0, 0], list(range(40, 0, -1)), [1, 1 - 1e-9, 0.5]])
def test_eigenpairs_of_known_matrices(values):
    axes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = axes * np.array(values, float) @ axes.T
    found, vectors = leading_eigenpairs(matrix, 16)
    assert np.allclose(found, [x for x in values if x > 0][:16], rtol=1e-10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_sums_of_squares_beyond_a_long_are_null():
    assert squared_lengths(np.array([[3, 4], [3_000_000_000, 0], [1 << 32, 0]])) == [25, 9 * 10 ** 18, None]
