"""Each stage of the document pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, row int, rejected string, family long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark, as the stages read them."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i < 400), 0) for i in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(f"question{i}" for i in range(20))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, texts):
    return spark.createDataFrame([(i, text, 0, "clash", i) for i, text in enumerate(texts)], COLUMNS)


def kept(stage, spark, texts, folder):
    found = stage(spark, table(spark, texts), folder)
    assert found.columns == ["doc_id", "text", "row", "rejected", "family"]
    return sorted(r.doc_id for r in found.collect())


def prose(rng, n=60):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_bad_quality_goes_and_good_stays(spark, folder):
    rng = random.Random(1)
    texts = [prose(rng) if i < 400 else prose(rng).replace(" ", "$$$ %% ") for i in range(500)]
    found = kept(corpus_pipeline.keep_good_quality, spark, texts, folder)
    assert len([i for i in found if i < 400]) > 390 and len([i for i in found if i >= 400]) < 10


def test_one_of_equal_texts_stays(spark, folder):
    texts = ["a b", "a  b", "a\nb", None, "", "c"]
    assert kept(corpus_pipeline.drop_exact_duplicates, spark, texts, folder) == [0, 3, 5]


def test_one_of_near_copies_stays(spark, folder):
    text = prose(random.Random(2), 200)
    assert kept(corpus_pipeline.drop_near_duplicates, spark, [text, text + " end", "other words", None, ""], folder) == [0, 2, 3, 4]


def test_documents_with_benchmark_texts_go(spark, folder):
    leak = " ".join(f"question{i}" for i in range(20))
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, ["before " + leak.upper(), "question1 question2", None], folder) == [1, 2]


def test_sequences_hold_every_document_that_is_left(spark, folder):
    rows = corpus_pipeline.pack_sequences(spark, table(spark, ["some words", None, "x " * 9000]), folder).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2} and [r.length for r in rows if r.doc_id == 1] == [1]
    for i in range(3):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.length for r in own) == own[0].doc_tokens


def test_stages_take_empty_tables_and_rows_that_share_an_id(spark, folder):
    docs = table(spark, ["a b", "a b", "c"]).selectExpr("if(doc_id = 2, null, 7) doc_id", "text", "row", "rejected", "family")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        assert stage(spark, docs, folder).select("doc_id").distinct().count() == 2
