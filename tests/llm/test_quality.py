"""Quality scores learnt from trusted documents alone."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from galeforce.llm.common import id_remainder
from galeforce.llm.quality import class_prior, score_quality, train_quality


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_prior_without_a_bad_example(share):
    rng = np.random.default_rng(3)
    good, bad = rng.normal(0, 1, (3000, 4)), rng.normal(3, 1, (3000, 4))
    mixture = np.concatenate([good[:round(2000 * share)], bad[:round(2000 * (1 - share))]])
    assert class_prior(good[2000:], mixture) == pytest.approx(share, abs=0.05)


def test_held_out_accuracy_without_negative_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    scores = score_quality(docs, train_quality(docs, labels.where(~held_out & (F.col("quality") == 1))))
    right = labels.where(held_out & F.col("quality").isNotNull()).join(scores, "doc_id").select(
        F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.97


def test_tables_without_rows(spark, documents):
    labels = spark.createDataFrame([(0, 1, "clash")], "doc_id long, quality int, text string")
    docs = documents(["a text", None])
    assert train_quality(docs, labels.limit(0)) is None and train_quality(documents([]), labels) is None
    assert score_quality(documents([]), None).count() == 0
    assert [r.score for r in score_quality(docs, None).collect()] == [1.0, 1.0]
    assert score_quality(docs, train_quality(docs, labels)).count() == 2
