"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

1. Every document gets the minima of universal hash functions over its distinct
   word shingles, and band keys of five minima each. There are as many bands as
   it takes for two documents at the least similarity to share one with a
   probability of 1 - 8e-6: 20 at 0.85, 30 at 0.8.
2. Documents with equal shingle sets fold into one representative.
3. Within each band bucket, representatives whose signatures agree well enough
   are joined by a spanning forest, never by all their pairs. The connected
   components of these forests are families.
4. Within each family, links are confirmed on the full shingle sets, again as a
   spanning forest. Its connected components are the result.

A bucket or family of any size is cut into blocks, and every two blocks meet in
one task, so that memory stays bounded and no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import (
    group_bounds,
    map_arrow,
    mixed,
    offsets_of,
    shingle_hashes,
    stored,
    text_slices,
    whole_groups,
    word_hashes,
)
from galeforce.llm.components import connected_components

#: Least number of bands, and minima in each.
BANDS = 20
ROWS = 5
#: Chance that two documents at the least similarity share no band.
MISSED = 8.1e-6
#: Bytes of text whose shingles fit the processor's cache.
SLICE_BYTES = 1 << 20
#: Representatives of a bucket, and shingles of a family, that one block holds.
BUCKET_BLOCK = 1024
FAMILY_BLOCK = 200_000

SIGNATURES = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def bands_for(percent: int) -> int:
    """How many bands find a pair that is ``percent`` similar with a chance of 1 - ``MISSED``."""
    apart = 1 - (percent / 100) ** ROWS
    return max(BANDS, math.ceil(math.log(MISSED) / math.log(apart))) if apart > 0 else BANDS


def distinct_shingles(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, with offsets."""
    hashes, offsets = shingle_hashes(*word_hashes(text), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate(sets) if sets else hashes, offsets_of([len(s) for s in sets])


def minima(hashes: np.ndarray, starts: np.ndarray, functions: int) -> np.ndarray:
    """Row i: the minimum of hash function i over each run of ``hashes``."""
    scale = mixed(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1)
    shift = mixed(np.arange(1, functions + 1, dtype=np.uint64) << np.uint64(32))
    out = np.empty((functions, len(starts)), np.uint64)
    for i in range(functions):
        np.minimum.reduceat(hashes * scale[i] + shift[i], starts, out=out[i])
    return out


def signatures(docs: DataFrame, n_bands: int, shingle: int = 5) -> DataFrame:
    """Shingle count, set fingerprint, band keys and signature of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)
        for batch, text in text_slices(batches, SLICE_BYTES):
            hashes, offsets = distinct_shingles(text, shingle)
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            bands = np.zeros((len(counts), n_bands), np.int64)
            bytes_ = np.zeros((len(counts), n_bands * ROWS), np.uint8)
            set_a, set_b = np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.uint64)
            if len(full):
                starts = offsets[full]
                low = minima(hashes, starts, n_bands * ROWS)
                bytes_[full] = (low >> np.uint64(20)).astype(np.uint8).T
                keys = (low.reshape(n_bands, ROWS, -1) * factors[None, :, None]).sum(1, dtype=np.uint64)
                keys = mixed(keys + np.arange(n_bands, dtype=np.uint64)[:, None])
                bands[full] = keys.T.view(np.int64)
                set_a[full] = np.add.reduceat(hashes, starts)
                set_b[full] = np.add.reduceat(mixed(hashes + np.uint64(1)), starts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * n_bands),
                                         pa.array(bands.reshape(-1))),
                pa.array([row.tobytes() for row in bytes_], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), sign, SIGNATURES)


def in_blocks(members: DataFrame, key: str, size: F.Column, limit: int) -> DataFrame:
    """Give each member the tasks in which it meets all others of its key.

    A key whose total ``size`` is over ``limit`` is cut into blocks, and there is
    a group for every two blocks. Adds ``group`` and sorts by it.
    """
    totals = members.groupBy(key).agg(F.ceil(F.sum(size) / limit).alias("blocks"), F.count(F.lit(1)).alias("n"))
    totals = totals.where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (
        members.join(totals, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other", "blocks")
    )


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of 0..n-1, where ``linked(i, rest)`` marks those of ``rest`` linked with i."""
    rest, links = np.arange(n), []
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            node = waiting.pop()
            found = linked(node, rest)
            links += [(node, int(x)) for x in rest[found]]
            waiting += rest[found].tolist()
            rest = rest[~found]
    return links


def edge_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], names=["a", "b"])


def family_links(signed: DataFrame, similarity: float, n_bands: int) -> DataFrame:
    """Links between documents that share a band and whose signatures agree.

    The least agreement lies four standard deviations under the one expected at
    ``similarity``.
    """
    width = n_bands * ROWS
    least = int(width * similarity - 4 * (width * similarity * (1 - similarity)) ** 0.5)
    buckets = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(buckets.join(shared, "band"), "buckets")
    blocks = in_blocks(members, "band", F.lit(1), BUCKET_BLOCK).select("group", "doc_id")
    rows = blocks.join(signed.select("doc_id", "signature"), "doc_id").select("group", "doc_id", "signature")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids = table.column(1).to_numpy()
            raw = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, width)
            bounds = group_bounds(table.column(0).to_numpy())
            pairs = bounds[:-1][np.diff(bounds) == 2]
            agree = (raw[pairs] == raw[pairs + 1]).sum(1) >= least
            links = [(x, x + 1) for x in pairs[agree].tolist()]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 2:
                    part = raw[a:b]
                    found = spanning_links(b - a, lambda i, rest, part=part: (part[rest] == part[i]).sum(1) >= least)
                    links += [(a + x, a + y) for x, y in found]
            yield edge_batch(ids, links)

    return map_arrow(rows.repartition("group").sortWithinPartitions("group"), link, "a long, b long")


def overlaps(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact similarity test of one set against others, for ``spanning_links``."""
    sizes = np.diff(offsets)
    distinct, codes = np.unique(hashes, return_inverse=True)
    marks = np.zeros(len(distinct), bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = codes[offsets[i]:offsets[i + 1]]
        marks[own] = True
        if 2 * len(rest) < len(sizes):
            common = np.array([np.count_nonzero(marks[codes[offsets[x]:offsets[x + 1]]]) for x in rest])
        else:
            common = np.add.reduceat(marks[codes].astype(np.int64), offsets[:-1])[rest]
        marks[own] = False
        return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

    return linked


def confirmed_links(docs: DataFrame, families: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links within families that hold on the full shingle sets, as spanning forests."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            hashes, offsets = distinct_shingles(text, shingle)
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets],
                                             names=["family", "doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(families, "doc_id")
    sets = stored(map_arrow(texts.select("family", "doc_id", "text"), expand,
                            "family long, doc_id long, shingles array<long>"), "shingles")
    rows = in_blocks(sets, "family", F.size("shingles"), FAMILY_BLOCK).select("group", "doc_id", "shingles")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids = table.column(1).to_numpy()
            lists = table.column(2).combine_chunks()
            hashes = lists.flatten().to_numpy()
            offsets = offsets_of(np.diff(lists.offsets.to_numpy()))
            bounds = group_bounds(table.column(0).to_numpy())
            links = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = offsets[a:b + 1]
                test = overlaps(hashes[own[0]:own[-1]], own - own[0], percent)
                links += [(a + x, a + y) for x, y in spanning_links(b - a, test)]
            yield edge_batch(ids, links)

    return map_arrow(rows.repartition("group").sortWithinPartitions("group"), confirm, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z lower-cased. NULL,
    empty and blank texts have no shingles and stay alone. Rows that repeat a
    doc_id count as one document. Rows without a doc_id are left out.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether the two are equal).
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    n_bands = bands_for(percent)
    signed = stored(signatures(docs, n_bands, shingle), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    folded = stored(
        signed.select("doc_id", *same_set).join(classes, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "classes")
    firsts = folded.where("n_shingles > 0 and doc_id = first_id").select("doc_id").distinct()
    distinct = signed.join(firsts, "doc_id", "left_semi")
    families = connected_components(family_links(distinct, percent / 100, n_bands))
    families = families.select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    families = families.unionByName(families.select(F.col("family").alias("doc_id"), "family").distinct())
    roots = connected_components(confirmed_links(docs, families, percent, shingle))
    return (
        folded.join(roots, folded.first_id == roots.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
