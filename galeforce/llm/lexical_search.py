"""Ranked lexical search: a prefix tree of documents, searched by branch and bound.

Only terms that some query has matter. Each document becomes the list of its terms
among them, the most frequent ones first, so that similar documents share a path of
the tree. A subtree knows the highest frequency of each of its terms and the least
length factor of its documents. From these follows the highest score that any of
its documents can reach, and the search leaves the subtree out for every query that
has enough better documents already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.common import group_bounds, map_arrow, offsets_of, stored, text_slices, words_of

SLICE_BYTES = 4 << 20
#: Characters of query text that travel to the executors at once.
PART_CHARS = 8 << 20
#: Documents that a subtree must exceed to be split.
PAGE = 16
#: Documents scored at once.
SCORED_AT_ONCE = 256
#: Bytes of terms: letters, digits and all beyond ASCII, A-Z in lower case. The rest separates terms.
TERM_BYTES = np.full(256, 32, np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
for _byte in b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz":
    TERM_BYTES[_byte] = ord(chr(_byte).lower())


def terms_of(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, the number of each term in them, and the texts' offsets."""
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1]
    used = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return words_of(pa.Array.from_buffers(pa.string(), len(text), [
        None, pa.py_buffer(ends - ends[0]), pa.py_buffer(TERM_BYTES[used])]))


def document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Every document's number of terms, and the places in the vocabulary and frequencies of those in it."""
    width = len(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            distinct, codes, offsets = terms_of(text)
            term = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy()[codes]
            row = np.repeat(np.arange(len(text)), np.diff(offsets))
            pairs, times = np.unique((row * width + term)[term >= 0], return_counts=True)
            at = pa.array(offsets_of(np.bincount(pairs // width, minlength=len(text))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(at, pa.array((pairs % width).astype(np.int32))),
                pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))], names=["doc_id", "n", "terms", "times"])

    return map_arrow(docs, find, "doc_id long, n long, terms array<int>, times array<int>")


class Queries(NamedTuple):
    """All terms of all queries, query by query: whose each is, its rank by frequency, and its weight."""

    owner: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Vectors(NamedTuple):
    """Documents as sorted lists of terms, with frequencies and length factors."""

    doc_id: np.ndarray
    factor: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    times: np.ndarray


class Node(NamedTuple):
    """A subtree: its documents and children, the highest frequency of each term, the least length factor."""

    first: int
    last: int
    children: list[int]
    terms: np.ndarray
    times: np.ndarray
    factor: int


def term_score(times: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """What a term is worth in a document, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * factor)


def as_vectors(batch: pa.RecordBatch, rank: np.ndarray, n: int, length: int) -> Vectors:
    """A batch of ``document_terms`` with terms by rank, the documents in the order of their lists."""
    lists = batch.column(2)
    counts = pc.list_value_length(lists).to_numpy()
    row, term = np.repeat(np.arange(len(counts)), counts), rank[lists.flatten().to_numpy()].astype(np.int64)
    order, starts = np.lexsort((term, row)), offsets_of(counts)
    term, times = term[order], batch.column(3).flatten().to_numpy()[order].astype(np.int64)
    data = term.astype(">u4").tobytes()
    keys = [data[4 * a:4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
    docs = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
    sizes = counts[docs].astype(np.int64)
    own = offsets_of(sizes)
    at = np.arange(own[-1]) + np.repeat(starts[docs] - own[:-1], sizes)
    factor = 50 + 50 * batch.column(1).to_numpy()[docs] * n // length
    return Vectors(batch.column(0).to_numpy()[docs], factor, own, term[at], times[at])


def split_at(cuts: list[int], first: int, last: int) -> list[int]:
    """Bounds of the children. Small neighbours share one, so that there are no more than needed."""
    bounds = [first]
    for cut, after in zip(cuts, [*cuts[1:], last]):
        if after - bounds[-1] > PAGE:
            bounds.append(cut)
    return [*bounds, last]


def grow_tree(v: Vectors) -> list[Node]:
    """The tree over sorted documents, parents before their children."""
    spans, children, i = [(0, len(v.doc_id), 0)], [], 0
    while i < len(spans):
        first, last, depth = spans[i]
        children.append([])
        if last - first > PAGE:
            a, b = (v.terms[v.starts[x] + depth:v.starts[x + 1]] for x in (first, last - 1))
            same = min(len(a), len(b))
            apart = np.flatnonzero(a[:same] != b[:same])
            depth += int(apart[0]) if len(apart) else same  # all between share what the first and the last share
            at = v.starts[first:last] + depth
            inside = at < v.starts[first + 1:last + 1]
            branch = np.full(last - first, -1)
            branch[inside] = v.terms[at[inside]]
            cuts = (np.flatnonzero(np.diff(branch)) + 1 + first).tolist()
            if cuts:
                bounds = split_at(cuts, first, last)
                children[i] = list(range(len(spans), len(spans) + len(bounds) - 1))
                spans += [(x, y, depth) for x, y in zip(bounds[:-1], bounds[1:])]
        i += 1
    nodes: list[Node] = [None] * len(spans)
    for i in reversed(range(len(spans))):
        first, last, _ = spans[i]
        if children[i]:
            terms, times = (np.concatenate([nodes[c][field] for c in children[i]]) for field in (3, 4))
        else:
            terms, times = (x[v.starts[first]:v.starts[last]] for x in (v.terms, v.times))
        if len(terms):
            order = np.argsort(terms, kind="stable")
            at = group_bounds(terms[order])[:-1]
            terms, times = terms[order][at], np.maximum.reduceat(times[order], at)
        nodes[i] = Node(first, last, children[i], terms, times, int(v.factor[first:last].min()))
    return nodes


class Leaders:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, count: int, keep: int, width: int) -> None:
        self.queries, self.keep = queries, keep
        self.scores = np.zeros((count, keep), np.int64)
        self.least = np.ones(count, np.int64)  # what a document must reach
        self.found = [np.zeros((3, 0), np.int64)]
        self.place = np.full(width, -1)

    def search(self, v: Vectors) -> None:
        """Visit the tree of some documents depth first."""
        nodes = grow_tree(v)
        parts = term_score(v.times, np.repeat(v.factor, np.diff(v.starts)))
        waiting = [(0, np.arange(len(self.queries.owner)))]
        while waiting:
            i, entries = waiting.pop()
            node = nodes[i]
            self.place[node.terms] = np.arange(len(node.terms))
            column = self.place[self.queries.term[entries]]
            entries, column = entries[column >= 0], column[column >= 0]
            if len(entries):
                owner, weight = self.queries.owner[entries], self.queries.weight[entries]
                bounds = group_bounds(owner)
                reach = np.add.reduceat(weight * term_score(node.times, node.factor)[column], bounds[:-1])
                open_ = np.repeat(reach >= self.least[owner[bounds[:-1]]], np.diff(bounds))
                if node.children:
                    waiting += [(c, entries[open_]) for c in node.children]
                elif open_.any():
                    self.score(v, parts, node, owner[open_], weight[open_], column[open_])
            self.place[node.terms] = -1
        self.keep_best()

    def score(self, v: Vectors, parts: np.ndarray, node: Node, owner: np.ndarray, weight: np.ndarray,
              column: np.ndarray) -> None:
        """Score the documents of a leaf for the queries that are still open."""
        bounds = group_bounds(owner)[:-1]
        queries = owner[bounds]
        for a in range(node.first, node.last, SCORED_AT_ONCE):
            b = min(a + SCORED_AT_ONCE, node.last)
            own = slice(v.starts[a], v.starts[b])
            worth = np.zeros((b - a, len(node.terms)), np.int64)
            worth[np.repeat(np.arange(b - a), np.diff(v.starts[a:b + 1])), self.place[v.terms[own]]] = parts[own]
            scores = np.add.reduceat(worth[:, column] * weight, bounds, axis=1)
            doc, query = np.nonzero(scores >= self.least[queries])
            if len(doc):
                self.found.append(np.stack([queries[query], -scores[doc, query], v.doc_id[a + doc]]))
                better = np.unique(query)
                best = np.concatenate([self.scores[queries[better]], scores[:, better].T], axis=1)
                best.partition(best.shape[1] - self.keep, axis=1)
                self.scores[queries[better]] = best[:, -self.keep:]
                self.least[queries[better]] = np.maximum(1, best[:, -self.keep])

    def keep_best(self) -> None:
        """Forget documents that others have pushed out."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort(found[::-1])]
        bounds = group_bounds(found[0]) if found.size else np.zeros(1, np.int64)
        rank = np.arange(found.shape[1]) - np.repeat(bounds[:-1], np.diff(bounds))
        self.found = [found[:, rank < self.keep]]


def search_part(docs: DataFrame, items: pa.Table, keep: int) -> DataFrame:
    """The best documents for a bounded number of queries."""
    distinct, codes, offsets = terms_of(items.column("text").combine_chunks())
    owner, term = np.unique(np.stack([np.repeat(np.arange(len(items)), np.diff(offsets)), codes]), axis=1) \
        if len(codes) else np.zeros((2, 0), np.int64)
    found = stored(document_terms(docs, distinct), "document-terms").where("n > 0")
    n, length = found.agg(F.count("n"), F.sum("n")).first()
    holding = np.zeros(len(distinct), np.int64)
    counts = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counts.column("term").to_numpy()] = counts.column("count").to_numpy()
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(distinct))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    queries = Queries(owner, rank[term], weights[term])
    numbers = items.column("item_id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(queries, len(numbers), keep, len(rank))
        for batch in batches:
            if batch.num_rows:
                leaders.search(as_vectors(batch, rank, n, length))
        item, score, doc_id = leaders.found[0]
        yield pa.RecordBatch.from_arrays([pa.array(item), numbers.take(pa.array(item)), pa.array(doc_id), pa.array(-score)],
                                         names=["item", "item_id", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    leading = map_arrow(found.where(F.size("terms") > 0), search, "item long, item_id long, doc_id long, score long")
    return leading.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).select(
        "item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, keep: int = 50) -> DataFrame:
    """The ``keep`` documents that match each query text best.

    A term is a run of letters, digits and characters beyond ASCII, A-Z in lower
    case. A rare term weighs more than a frequent one, repeats count ever less, and
    long documents need more of them. Scores are whole numbers, so that they are
    the same however the work is split. Of equal scores the smaller doc_id is
    first. Documents without a term of the query are never listed.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. NULL and empty texts match nothing. Query rows that
    repeat an item_id, NULL included, make one query of all their terms. Documents
    without a doc_id are left out, rows that repeat one are listed each. The
    queries travel to the executors in parts of bounded size.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))
    result = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").toArrow()
        found = stored(search_part(docs, own, keep), "leading-documents")
        result = found if result is None else result.unionByName(found)
    return result
