"""Text quality by positive-unlabelled learning.

Trusted documents are the positives; the rest of the corpus is unlabelled, a
mixture of good and bad text whose share of good text is estimated. A small
network minimises the non-negative unbiased risk: what the unlabelled texts cost
as negatives, less what the good ones among them must have cost, never under 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, text_slices
from galeforce.llm.features import text_features

SLICE_BYTES = 1 << 20


class QualityModel(NamedTuple):
    """Scaling of the features, and the weights of a network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        inner = np.tanh(with_one((features - self.mean) / self.scale) @ self.hidden)
        return 1 / (1 + np.exp(-np.clip(with_one(inner) @ self.out, -30, 30)))


def with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, units: int = 12,
        seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss, by Adam over random batches."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 0.05
    good, mixed = (with_one((x - mean) / scale) for x in (positive, unlabelled))
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (good.shape[1], units)), rng.normal(0, 0.3, units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), 1024)] for x in (good, mixed))
        x = np.concatenate([p, u])
        inner = with_one(np.tanh(x @ weights[0]))
        logit = inner @ weights[1]
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        cost = np.logaddexp(0, logit)  # of taking a text for bad
        as_bad = cost[1024:].mean() - prior * cost[:1024].mean()
        slope = np.concatenate([-prior * chance[:1024], chance[1024:]]) / 1024
        if as_bad < 0:  # the estimate can't be right: step back from it
            slope = -slope
        else:
            slope[:1024] += prior * (chance[:1024] - 1) / 1024
        back = np.outer(slope, weights[1][:-1]) * (1 - inner[:, :-1] ** 2)
        rate = 0.01 * (1 - step / (steps + 1))
        for w, (m, v), g in zip(weights, moments, (x.T @ back + 1e-4 * weights[0], inner.T @ slope)):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, *weights)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, folds: int = 4, seed: int = 7) -> float:
    """Share of good text among the unlabelled, estimated without any bad example.

    Each fold is ranked by a model fitted to the others, on the scale of the fold's
    positives: a share ``1 - c`` of them lies above ``c``. Good unlabelled texts lie
    there as often, so the unlabelled ones above ``c`` show the prior wherever few
    bad ones are among them. The bound on the estimate's error says where to look.
    """
    rng = np.random.default_rng(seed)
    parts = [rng.permutation(len(x)) % folds for x in (positive, unlabelled)]
    ranks = np.zeros(len(unlabelled))
    for fold in range(folds):
        (p, known), (u, rest) = ((x[part == fold], x[part != fold]) for x, part in zip((positive, unlabelled), parts))
        if len(p) and len(u) and len(known) and len(rest):
            model = fit(known, rest, 0.5, steps=300)
            ranks[parts[1] == fold] = np.searchsorted(np.sort(model.score(p)), model.score(u), "right") / len(p)
    error = sum((math.log(40) / 2 / len(x)) ** 0.5 for x in (positive, unlabelled))
    shares = [((ranks > c).mean(), 1 - c) for c in np.linspace(0, 0.9, 91)]
    above, expected = min(shares, key=lambda x: (x[0] + error) / x[1])
    return float(np.clip(above / expected, 0.01, 0.99))


def sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents with the given ids, a bounded number."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_slices(batches, SLICE_BYTES):
            rows = text_features(text)
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64()))], names=["features"])

    texts = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    rows = map_arrow(texts, describe, "features array<double>").toArrow().column("features")
    return np.array(rows.to_pylist(), np.float64)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel | None:
    """Fit a model from trusted positives and unlabelled text.

    ``labels`` has ``doc_id`` and ``quality``; only rows with quality 1, the trusted
    ones, are read. At most ``sample`` positives and as many unlabelled documents,
    chosen by a hash of their ids, go into the fit. None if there is no positive or
    no document.
    """
    order = F.xxhash64("doc_id")
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(order).limit(sample)
    anything = docs.where("doc_id is not null").select("doc_id").orderBy(order).limit(sample)
    positive, unlabelled = (sampled_features(docs, ids) for ids in (trusted, anything))
    return fit(positive, unlabelled, class_prior(positive, unlabelled)) if len(positive) and len(unlabelled) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from 0 to 1.

    The score depends on the text alone. A NULL text counts as empty, and an
    empty one gets the score of its features like any other. Without a model
    every document scores 1. Rows that repeat a doc_id are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            chance = np.ones(len(text)) if model is None else model.score(text_features(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], names=["doc_id", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")
