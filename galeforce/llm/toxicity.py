"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The features are the words of a text and their first four letters, so that
inflected forms count together. One weight for each feature is shared by all
grades; ordered thresholds on the weighted sum give the chance of each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, string_hashes, text_slices, words_of

SLICE_BYTES = 1 << 20


class SeverityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chance that the grade is over each threshold, one column for each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -30, 30)))


def term_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: row numbers and feature hashes."""
    distinct, codes, offsets = words_of(text)
    plain = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\p{L}]+", "")
    word = string_hashes(plain)
    stem = string_hashes(pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, 4), "", "*"))
    filled = pc.greater(pc.utf8_length(plain), 2).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(text)), np.diff(offsets))
    pairs = np.unique(owner * (len(distinct) + 1) + codes)
    row, code = pairs // (len(distinct) + 1), pairs % (len(distinct) + 1)
    row, code = row[filled[code]], code[filled[code]]
    return np.concatenate([row, row]), np.concatenate([word[code], stem[code]])


def labelled_terms(docs: DataFrame, graded: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, features and grades of a bounded number of labelled documents."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            row, feature = term_features(text)
            found = [np.unique(feature[row == i]).view(np.int64) for i in range(len(text))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=["grade", "terms"])

    rows = docs.join(F.broadcast(graded), "doc_id").select("grade", "text")
    table = map_arrow(rows, terms, "grade int, terms array<long>").toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lists = table.column("terms").combine_chunks()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return (np.repeat(np.arange(len(counts)), counts), lists.flatten().to_numpy().view(np.uint64),
            table.column("grade").to_numpy().astype(np.int64))


def telling_terms(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Sorted hashes of the features that most surely mean toxicity.

    Each stands in toxic texts at least six times as often as in clean ones, whatever
    the share of toxic texts.
    """
    terms, at = np.unique(feature, return_inverse=True)
    hits = np.bincount(at, toxic[row], len(terms))
    total = np.bincount(at, minlength=len(terms))
    share = toxic.mean()
    surprise = (hits - total * share) / np.sqrt(total * share * (1 - share) + 1)
    surprise[hits * (1 - share) < 6 * (total - hits) * share] = 0
    likely = np.argsort(-surprise, kind="stable")[:most]
    return np.sort(terms[likely[surprise[likely] > 4]])


def fit_severity(row: np.ndarray, feature: np.ndarray, grade: np.ndarray, most: int = 2000,
                 steps: int = 400) -> SeverityModel:
    """Fit weights and thresholds by full-batch gradient descent on the likelihood of the grades."""
    terms = telling_terms(row, feature, grade > 0, most)
    at = np.minimum(np.searchsorted(terms, feature), max(0, len(terms) - 1))
    known = terms[at] == feature if len(terms) else np.zeros(len(feature), bool)
    row, at = row[known], at[known]
    levels = int(grade.max())
    over = grade[:, None] > np.arange(levels)
    weights, first, gaps = np.zeros(len(terms)), 2.0, np.zeros(levels - 1)
    moments = np.zeros((2, len(terms) + levels))
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate(([0], np.cumsum(np.exp(gaps))))  # ordered at every step
        model = SeverityModel(terms, weights, thresholds)
        # each threshold is a yes-or-no question with the same weights
        error = (model.above(np.bincount(row, weights[at], len(grade))) - over) / len(grade)
        by_threshold = -error.sum(0)
        slope = np.concatenate([
            np.bincount(at, error.sum(1)[row], len(terms)) + 2e-5 * weights, [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps)])
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope ** 2 - moments[1])
        move = 0.05 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, first, gaps = weights - move[:len(terms)], first - move[len(terms)], gaps - move[len(terms) + 1:]
    return model


def grades_from_labels(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Severity grades 0 to 3 where the labels only say toxic or not.

    A toxic document is the more severe the more telling terms it has: grade 1 up
    to three, 2 up to eight, 3 beyond.
    """
    telling = np.isin(feature, telling_terms(row, feature, toxic > 0, 200))
    return np.where(toxic > 0, 1 + np.digitize(np.bincount(row[telling], minlength=len(toxic)), [4, 9]), 0)


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> SeverityModel | None:
    """Fit a model from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``: 0 for clean; 1 alone for toxic, or
    rising grades. None if the sample has no toxic or no clean document.
    """
    graded = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id")).limit(sample)
    row, feature, grade = labelled_terms(docs, graded)
    if not len(grade) or grade.max() < 1 or grade.min() > 0:
        return None
    return fit_severity(row, feature, grades_from_labels(row, feature, grade) if grade.max() == 1 else grade)


def score_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """Expected severity of every document.

    A NULL or empty text has no features and gets the severity of a text without
    telling words, near 0. Without a model, severity is 0. Rows that repeat a
    doc_id are scored each.

    Returns ``doc_id``, ``severity`` (expected grade), ``grade`` (the highest one
    more likely reached than not) and ``toxic`` (grade over 0).
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            above = np.zeros((len(text), 1))
            if model is not None:
                row, feature = term_features(text)
                at = np.searchsorted(model.features, feature)
                at[at == len(model.features)] = 0
                known = model.features[at] == feature if len(model.features) else np.zeros(len(at), bool)
                pairs = np.unique(np.column_stack([row[known], at[known]]), axis=0)
                above = model.above(np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], len(text)))
            grade = (above >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(above.sum(1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                names=["doc_id", "severity", "grade", "toxic"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score,
                     "doc_id long, severity double, grade int, toxic boolean")
