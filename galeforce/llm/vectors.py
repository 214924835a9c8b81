"""Helpers for tables of vectors: usable rows, matrices, samples by hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components from this size on count as not finite, so that squares of them still are.
LARGEST = 1e150


def usable_vectors(table: DataFrame, column: str = "embedding", largest: float = LARGEST) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be calculated with.

    Left out are rows whose vector is NULL or empty or holds a NULL or a component
    that isn't finite or reaches ``largest``, and those whose length isn't the most common one (the
    shortest of several).
    """
    vector = F.col(column).cast("array<double>")
    whole = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("vector") == (length.length if length else 0))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def hashed_sample(rows: DataFrame, key: str | list[str], size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    share = size / max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(1 << 30)) < int(share * (1 << 30))) if share < 1 else rows
