"""The forest of the secret scan. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from galeforce.llm import secret_scan

SYMBOLS = string.ascii_letters + string.digits


def made_up_texts(n=400):
    rng = random.Random(4)
    texts = []
    for i in range(n):
        key, other = "".join(rng.choices(SYMBOLS, k=rng.randint(24, 48))), rng.choice(["2024-05-17", "555-0199", "route66", "4", "3000", "page-12"])
        texts.append(f"the api_key = {key} was seen on {other}, {rng.randrange(10 ** 6)} times")
    return texts


def test_a_secret_without_context_is_found_by_its_form(documents):
    texts = made_up_texts()
    rng = random.Random(9)
    bare = ["they wrote " + "".join(rng.choices(SYMBOLS, k=32)) + " on a note" for _ in range(50)]
    docs = documents(texts + bare + ["they wrote 1234567 on 2021-03-04"] * 50)
    found = secret_scan.find_candidates(docs, secret_scan.common_words(docs))
    forest = secret_scan.train_forest(secret_scan.findings_from_context(found.where("doc_id < 400")))
    judged = secret_scan.judge_candidates(found.where("doc_id >= 400"), forest).collect()
    assert sum(r.is_secret for r in judged if r.doc_id < 450) >= 45
    assert not any(r.is_secret for r in judged if r.doc_id >= 450) and len(judged) == 150
    importances = forest.featureImportances.toArray()
    assert (importances > 0.03).sum() >= 4 and importances.max() < 0.7


def test_reviewed_findings_teach_what_the_context_does_not_say(documents):
    docs = documents([f"token = {'ab12' * 8}{i}" if i % 2 else f"token = {i}77" for i in range(200)])
    found = secret_scan.find_candidates(docs, frozenset())
    reviews = found.select("doc_id", "start", (F.col("length") > 10).alias("is_secret"))
    forest = secret_scan.train_forest(secret_scan.findings_from_reviews(found, reviews.where("doc_id < 150")))
    judged = secret_scan.judge_candidates(found.where("doc_id >= 150"), forest).collect()
    assert len(judged) == 50 and all(r.is_secret == (r.length > 10) for r in judged)


def test_tables_without_rows(documents):
    docs = documents([])
    assert secret_scan.common_words(docs) == frozenset()
    found = secret_scan.find_candidates(docs, frozenset())
    assert secret_scan.train_forest(secret_scan.findings_from_context(found)) is None
    assert secret_scan.judge_candidates(found, None).count() == 0


def test_a_dictionary_holds_no_more_words_than_asked_for(documents):
    docs = documents([" ".join(["often"] * 50 + ["seldom"] * 5 + ["once", "twice"])])
    assert secret_scan.common_words(docs, 3) == {"often", "seldom"}
