"""Helpers the corpus operators share: stored intermediates and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.session import scratch_path

MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

#: Bytes of text a Python worker receives and works on at once.
ARROW_BATCH_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the stored rows.

    Later steps read the files, so a lost executor costs one task and not the
    whole lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, so that long texts can't fill a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return df.mapInArrow(function, schema)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text, a stable split of documents."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def text_slices(batches: Iterable[pa.RecordBatch], limit: int,
                column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text (one row at least).

    Yields each run with its texts, NULL replaced by the empty text.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(text):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start), text.slice(start, stop - start)
            start = stop


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Start of each run, and the end of the last, from the runs' lengths."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def words_of(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space, A-Z lower-cased.

    Returns the distinct words, the number of each word in them, and the
    offsets of the texts. The empty word never occurs.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(text))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        row = np.repeat(np.arange(len(counts)), counts)[keep]
        counts = np.bincount(row, minlength=len(counts))
        codes = codes[keep]
    return encoded.dictionary, codes, offsets_of(counts)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, with the texts' offsets."""
    distinct, codes, offsets = words_of(text)
    return string_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, in order, with offsets.

    A text of fewer words has its whole sequence as its one shingle, an empty
    text has none.
    """
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    result = offsets_of(runs)
    out = np.empty(result[-1], np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    is_short = np.zeros(len(out), bool)
    is_short[result[short]] = True
    if len(words) >= size:
        last = len(words) - size + 1
        total = words[:last] * factors[0]
        for j in range(1, size):
            total += words[j:last + j] * factors[j]
        left = np.repeat(offsets[1:], counts)[:last] - np.arange(last)
        out[~is_short] = total[left >= size]
    for row in short:
        part = words[offsets[row]:offsets[row + 1]]
        out[result[row]] = (part * factors[:len(part)]).sum() + np.uint64(len(part))
    return mixed(out), result


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no run of equal values is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        edge = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and (edge or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, edge)])
            held = []
        elif edge:
            yield pa.Table.from_batches([batch.slice(0, edge)])
        held.append(batch.slice(edge))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Offsets of the runs of equal values."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
