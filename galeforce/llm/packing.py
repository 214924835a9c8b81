"""Training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces of the longest length and then of
falling powers of two. A piece is a sequence of its own; sequences of one length
make a bucket, and batches are drawn from one bucket. No sequence crosses
documents and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, text_slices
from galeforce.llm.tokens import encoder

SLICE_BYTES = 2 << 20


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths that sum to ``tokens``: full sequences, then each binary digit of the rest."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << i for i in reversed(range(longest.bit_length())) if rest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end: int, longest: int = 4096) -> DataFrame:
    """Cut every document into sequences of a power of two of tokens, ``longest`` at most.

    ``tokenizer`` is the path of a tokenizers file, which every executor can
    read; ``end`` is the id after each document. ``longest`` must be a power of
    two. A NULL or empty text gives one sequence with the end id alone. Columns
    other than ``doc_id`` and ``text`` are ignored, and each row is cut by itself,
    repeated ones too.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence,
    always 0) and ``tokens`` (the ids as little-endian 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            ids, offsets = encoder(tokenizer).encode(text, end)
            totals = np.diff(offsets)
            pieces = [binary_lengths(int(n), longest) for n in totals]
            counts = np.array([len(x) for x in pieces])
            lengths = np.concatenate(pieces).astype(np.int64)
            ends = np.cumsum(lengths)
            row = np.repeat(np.arange(len(text)), counts)
            tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer((np.concatenate(([0], ends)) * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(ends - lengths - offsets[row]), pa.array(lengths),
                pa.array(totals[row]), tokens], names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.select("doc_id", "start", "length", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                         "tokens")


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet, one folder for each length, and return the stored rows.

    A batch of one length reads one folder.
    """
    sequences.write.partitionBy("length").parquet(path)
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in sequences.schema]
    return sequences.sparkSession.read.schema(", ".join(kept)).parquet(path)
