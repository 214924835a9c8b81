"""Exact duplicates of a growing corpus, screened with static binary-fuse filters.

The documents up to some point form an immutable snapshot. Its distinct digests
are dealt to buckets, and each bucket gets a binary-fuse filter of about nine
bits a digest. A later batch is reduced to its own distinct digests, grouped by
themselves, and screened against the filters; only the positives join the
snapshot's exact buckets, where all bytes of the digests are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import group_bounds, map_arrow, mixed, stored, whole_groups

#: Digests that one bucket, and so one filter and one task, holds on average.
BUCKET_DIGESTS = 65_536


def fuse_slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots of each key, in adjacent segments, and its one-byte fingerprint."""
    first = mixed(keys + mixed(np.array([seed + 1], np.uint64)))
    second = mixed(first)
    segment = (first >> np.uint64(16)) % np.uint64(segments)
    slots = [(segment + np.uint64(j)) * np.uint64(length)
             + ((second >> np.uint64(20 * j)) & np.uint64(length - 1)) for j in range(3)]
    return np.stack(slots, 1).astype(np.int64), (first & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter over distinct 64-bit keys: a header of three numbers, then the slots."""
    n = max(2, len(keys))
    length = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) + 8
    segments = max(1, int(np.ceil(room / length)) - 2)
    for seed in count():
        slots, prints = fuse_slots(keys, seed, length, segments)
        load = np.bincount(slots.ravel(), minlength=(segments + 2) * length)
        owner = np.zeros(len(load), np.int64)
        np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        peeled, ready = [], np.flatnonzero(load == 1)
        while len(ready):
            row, at = np.unique(owner[ready], return_index=True)
            peeled.append((row, ready[at]))
            touched = slots[row].ravel()
            np.subtract.at(load, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(row, 3))
            touched = np.unique(touched)
            ready = touched[load[touched] == 1]
        if sum(len(row) for row, _ in peeled) == len(keys):
            break
    table = np.zeros(len(load), np.uint8)
    for row, slot in reversed(peeled):
        table[slot] = prints[row] ^ np.bitwise_xor.reduce(table[slots[row]], axis=1)
    return np.array([seed, length, segments], np.int64).tobytes() + table.tobytes()


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one other key in 256."""
    seed, length, segments = np.frombuffer(filter_bytes, np.int64, 3).tolist()
    table = np.frombuffer(filter_bytes, np.uint8, offset=24)
    slots, prints = fuse_slots(keys, seed, length, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the text with each run of ASCII white space as one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest, combined before the shuffle."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumns({"bucket": F.pmod(F.xxhash64(key), F.lit(buckets)), "key": key})


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """The filter of each bucket of a snapshot's digests: ``bucket``, ``filter``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bucket, key = table.column(0).to_numpy(), table.column(1).to_numpy().view(np.uint64)
            for a, b in zip(*(x := group_bounds(bucket), x[1:])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[a:a + 1]), pa.array([build_filter(np.unique(key[a:b]))], pa.binary())],
                    names=["bucket", "filter"])

    keys = in_buckets(groups, buckets).select("bucket", "key")
    return map_arrow(keys.repartition("bucket").sortWithinPartitions("bucket"), build, "bucket long, filter binary")


def screened(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``incoming`` that may be in the snapshot."""

    def screen(digests: pa.Table, found: pa.Table) -> pa.Table:
        digests = digests.select(["digest", "key"])
        if not found.num_rows or not digests.num_rows:
            return digests.slice(0, 0).select(["digest"])
        keys = digests.column("key").to_numpy().view(np.uint64)
        return digests.filter(pa.array(may_contain(found.column("filter")[0].as_py(), keys))).select(["digest"])

    rows = in_buckets(incoming, buckets).select("bucket", "key", "digest")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, "digest binary")


def exact_duplicates(docs: DataFrame, in_snapshot: Column | None = None) -> DataFrame:
    """Group documents with equal texts and keep the one with the smallest doc_id.

    ``in_snapshot`` marks the documents of the immutable snapshot; by default the
    lower half of the id range. It never changes the result. Texts are equal when
    identical after each run of ASCII white space has become one space; a NULL
    text counts as empty. Rows that repeat a doc_id with the same text share its
    decision and count in ``group_size``. Columns other than ``doc_id`` and
    ``text`` are ignored.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    if in_snapshot is None:
        low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_snapshot = F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2)
    digests = stored(text_digests(docs).withColumn("old", F.coalesce(in_snapshot, F.lit(True))), "digests")
    old = stored(digest_groups(digests.where("old")), "snapshot")
    new = stored(digest_groups(digests.where("not old")), "batch")
    buckets = max(1, -(-max(old.count(), new.count()) // BUCKET_DIGESTS))
    positives = screened(new, snapshot_filters(old, buckets), buckets)
    repeated = stored(
        new.join(positives, "digest").join(
            old.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")), "digest")
        .select("digest", F.least("keep_id", "old_id").alias("keep_id"),
                (F.col("group_size") + F.col("old_size")).alias("group_size")), "repeated")
    groups = repeated.unionByName(old.unionByName(new).join(repeated.select("digest"), "digest", "left_anti"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
