"""Approximate nearest neighbours by a hierarchical k-means tree.

k-means splits a sample of the vectors again and again, and every vector belongs to
the leaf that the nearest centres lead to. A query visits leaves best bin first: a
priority queue holds the branches not taken, the nearest on top. How many leaves a
query visits is calibrated: sample queries are answered from all vectors, and visits
widen until the tree finds enough of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.common import group_bounds, map_arrow, stored, whole_groups
from galeforce.llm.vectors import as_matrix, hashed_sample, usable_vectors

BRANCHES = 8
#: Sample vectors that a leaf holds at most, unless they are all equal.
LEAF = 100
#: Vectors, and queries, that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1024
#: Queries that calibrate the visits.
TRIALS = 200


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all of ``b``, to rounding error."""
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


class Tree:
    """Centres of all nodes, and each node's children; nodes without any are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(0)], [[]]
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= LEAF or (rows == rows[0]).all():
                continue
            centres, nearest = k_means(rows, rng)
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(rows), np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            own = np.flatnonzero(at == node)
            if self.children[node] and len(own):
                children = np.array(self.children[node])
                at[own] = children[squared_distances(rows[own], self.centres[children]).argmin(1)]
                waiting += self.children[node]
        return at

    def visits(self, distances: list[float]) -> Iterator[int]:
        """Leaves best bin first, given a query's distances from all centres."""
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heappop(waiting)
            while self.children[node]:
                nearest = min(self.children[node], key=distances.__getitem__)
                for other in self.children[node]:
                    if other != nearest:
                        heappush(waiting, (distances[other], other))
                node = nearest
            yield node


def k_means(rows: np.ndarray, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres without empty ones, and the number of each row's centre."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(1)
        centres = np.array([rows[nearest == i].mean(0) for i in np.unique(nearest)])
    nearest = squared_distances(rows, centres).argmin(1)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centres[used], nearest


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest other rows of each query: number of the query, number of the row, exact distance.

    Of equal distances the smaller id is nearer.
    """
    rough = squared_distances(queries, rows)
    rough[query_ids[:, None] == ids] = np.inf
    last = min(k, len(ids)) - 1
    limit = np.partition(rough, last, axis=1)[:, last]
    error = 1e-12 * ((queries * queries).sum(1) + (rows * rows).sum(1).max())
    query, row = np.nonzero((rough <= (limit + error)[:, None]) & (rough < np.inf))
    distance = np.sqrt(((queries[query] - rows[row]) ** 2).sum(1))
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    bounds = group_bounds(query) if len(query) else np.zeros(1, np.int64)
    first = np.arange(len(query)) - np.repeat(bounds[:-1], np.diff(bounds)) < k
    return query[first], row[first], distance[first]


def found_batch(found: tuple[np.ndarray, np.ndarray, np.ndarray], query_ids: np.ndarray, ids: np.ndarray,
                leaves: np.ndarray) -> pa.RecordBatch:
    query, row, distance = found
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[query], ids[row], distance, leaves[row])],
                                      names=["query_id", "vec_id", "score", "leaf"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what several tasks have found for each query."""
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


FOUND = "query_id long, vec_id long, score double, leaf long"


def visits_needed(tree: Tree, indexed: DataFrame, trials: pa.Table, k: int, recall: float) -> int:
    """Leaves to visit until the tree finds ``recall`` of the trial queries' true neighbours among all vectors."""
    queries, query_ids = as_matrix(trials.column("vector")), trials.column("vec_id").to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, leaves = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                yield found_batch(nearest_rows(queries, query_ids, as_matrix(batch.column(1)), ids, k), query_ids, ids, leaves)

    truth = ranked(map_arrow(indexed, compare, FOUND), k).select("query_id", "leaf").toArrow()  # k rows for each trial
    numbers = dict(zip(query_ids.tolist(), squared_distances(queries, tree.centres).tolist()))
    turns = {query: {leaf: turn for turn, leaf in enumerate(tree.visits(row), 1)} for query, row in numbers.items()}
    needed = sorted(turns[q][leaf] for q, leaf in zip(*(truth.column(i).to_pylist() for i in (0, 1))))
    return needed[min(len(needed), int(np.ceil(recall * len(needed)))) - 1] if needed else 1


def blocks_of(sizes: Column, limit: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(sizes / limit)).cast("long")


def meetings(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Bring the vectors of each leaf together with the queries that visit it.

    Leaves of any size, with any number of visits, are cut into blocks, and each
    block of vectors meets each block of queries in one group.
    """
    sizes = vectors.groupBy("leaf").agg(blocks_of(F.count("vec_id"), VECTOR_BLOCK).alias("blocks"))
    visits = queries.groupBy("leaf").agg(blocks_of(F.count("vec_id"), QUERY_BLOCK).alias("query_blocks"))
    leaves = F.broadcast(stored(sizes.join(visits, "leaf"), "leaves"))  # one small row for each leaf of the tree

    def dealt(rows: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own))
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        dealt_ = rows.join(leaves, "leaf").withColumn("mine", mine).withColumn("theirs", theirs)
        ends = ("theirs", "mine") if is_query else ("mine", "theirs")
        return dealt_.select(F.xxhash64("leaf", *ends).alias("group"), F.lit(is_query).alias("is_query"), "leaf", "vec_id", "vector")

    both = dealt(vectors, "blocks", "query_blocks", False).unionByName(dealt(queries, "query_blocks", "blocks", True))
    return both.repartition("group").sortWithinPartitions("group")


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 10, recall: float = 0.97, sample: int = 10_000,
                       column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows, by Euclidean distance, of every row that ``queries`` selects.

    The tree is fitted to about ``sample`` vectors and holds all of them. Queries
    visit as many leaves as it takes to find ``recall`` of the true neighbours of
    about 200 trial queries, and more while these leaves hold too few vectors. Of
    equal vectors only the ``k + 1`` with the smallest ids are compared, as no
    others can be among the nearest.

    Rows whose vector is NULL, zero or not usable otherwise take no part. Vectors
    without another one to find have no result. Of equal distances the smaller
    vec_id is first. Rows that repeat a vec_id count as one row of the vector they
    hold, and rows without one are left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance.
    """
    usable = usable_vectors(table, column).where(F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    points = stored(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    chosen = hashed_sample(points, "vec_id", sample).orderBy("vec_id").toArrow()
    if not len(chosen):
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(as_matrix(chosen.column("vector")))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_of(as_matrix(batch.column(1))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "vector", "leaf"])

    indexed = stored(map_arrow(points, assign, "vec_id long, vector array<double>, leaf long"), "indexed-vectors")
    held = {r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    trials = chosen.take(np.random.default_rng(7).permutation(len(chosen))[:TRIALS])
    turns = visits_needed(tree, indexed, trials, k, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            visited, row = [], []
            for i, distances in enumerate(squared_distances(as_matrix(batch.column(1)), tree.centres).tolist()):
                seen = 0
                for turn, leaf in enumerate(tree.visits(distances)):
                    if turn >= turns and seen > k:
                        break
                    seen += held.get(leaf, 0)
                    visited.append(leaf)
                    row.append(i)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(visited, pa.int64())],
                                             names=["vec_id", "vector", "leaf"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            is_query, ids = rows.column("is_query").to_numpy(), rows.column("vec_id").to_numpy()
            leaves, vectors = rows.column("leaf").to_numpy(), as_matrix(rows.column("vector"))
            bounds = group_bounds(rows.column("group").to_numpy())
            for a, b in zip(bounds[:-1], bounds[1:]):
                asks, holds = a + np.flatnonzero(is_query[a:b]), a + np.flatnonzero(~is_query[a:b])
                if len(asks) and len(holds):
                    found = nearest_rows(vectors[asks], ids[asks], vectors[holds], ids[holds], k)
                    yield found_batch(found, ids[asks], ids[holds], leaves[holds])

    asked = map_arrow(usable.where(queries).dropDuplicates(["vec_id"]), route, "vec_id long, vector array<double>, leaf long")
    met = meetings(indexed, stored(asked, "visits"))
    return ranked(map_arrow(met, compare, FOUND), k).select("query_id", "rank", "vec_id", "score")
