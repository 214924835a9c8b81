"""Token ids in Arrow files of equal-length sequences, for random access without copies.

Documents go to files in ascending doc_id order. Each file is an Arrow stream
with a footer: two fixed-size-list columns, the ids and the mask that tells ids
from the padding of the file's last sequence. Ids take two bytes where the
vocabulary allows it. All record batches but the last
have the same number of sequences, so a token's place follows from its number.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, stored, text_slices
from galeforce.llm.tokens import encoder
from galeforce.session import scratch_path

SLICE_BYTES = 8 << 20
#: Sequences in a record batch.
BATCH_ROWS = 256


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def as_sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Ids as rows of ``length``, the last one padded with zeros under its mask."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length)
             for x in (padded, np.arange(rows * length) < len(ids))]
    return pa.RecordBatch.from_arrays(lists, names=["input_ids", "mask"])


def write_token_files(docs: DataFrame, tokenizer: str, end: int, folder: str, length: int = 2048) -> DataFrame:
    """Encode every text and write the ids, ``end`` after each document, below ``folder``.

    ``tokenizer`` is the path of a tokenizers file, ``folder`` a path or URI that
    every executor can write. A NULL text counts as empty. A task that runs again
    writes a new file, and only the files named in the result count.

    Returns, stored: ``doc_id``, ``file``, ``shard`` (the file's place in order),
    ``position`` (the file's ids before the document) and ``n_tokens``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{folder.rstrip('/')}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
        system, path = file_system(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        width = np.uint16 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        block, position, held = length * BATCH_ROWS, 0, np.zeros(0, width)
        schema = as_sequences(held, length).schema
        with system.open_output_stream(path) as out, pa.ipc.new_file(out, schema) as writer:
            for batch, text in text_slices(batches, SLICE_BYTES):
                ids, offsets = encoder(tokenizer).encode(text, end)
                held = np.concatenate((held, ids.astype(width)))
                full = len(held) // block * block
                for at in range(0, full, block):
                    writer.write_batch(as_sequences(held[at:at + block], length))
                held = held[full:]
                rows = len(text)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([name] * rows, pa.string()), pa.array(np.full(rows, shard, np.int64)),
                    pa.array(position + offsets[:-1]), pa.array(np.diff(offsets))],
                    names=["doc_id", "file", "shard", "position", "n_tokens"])
                position += len(ids)
            if len(held):
                writer.write_batch(as_sequences(held, length))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return stored(map_arrow(ordered.sortWithinPartitions("doc_id"), write,
                            "doc_id long, file string, shard long, position long, n_tokens long"), "token-index")


class TokenFile:
    """Random access to the ids of a token file."""

    def __init__(self, name: str) -> None:
        system, path = file_system(name)
        local = isinstance(system, pyarrow.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.reader.schema.field("input_ids").type.list_size

    def ids(self, position: int, n: int) -> np.ndarray:
        """``n`` ids from ``position`` on; without a copy if they lie in one record batch."""
        block, parts = self.length * BATCH_ROWS, []
        while n > 0:
            batch, at = divmod(position, block)
            flat = self.reader.get_batch(batch).column("input_ids").flatten().to_numpy()
            parts.append(flat[at:at + n])
            position, n = position + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def read_documents(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files that ``write_token_files`` lists.

    Returns ``doc_id``, ``shard``, ``position``, ``n_tokens`` and ``ids_crc32``,
    the checksum of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            sums = []
            for file, at, n in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                if file != name:
                    name, source = file, TokenFile(file)
                sums.append(zlib.crc32(source.ids(at, n).astype("<u4", copy=False)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:5], pa.array(sums, pa.int64())],
                                             names=["doc_id", "shard", "position", "n_tokens", "ids_crc32"])

    return map_arrow(index.select("doc_id", "file", "shard", "position", "n_tokens"), read,
                     "doc_id long, shard long, position long, n_tokens long, ids_crc32 long")


def token_round_trip(docs: DataFrame, tokenizer: str, end: int, length: int = 2048) -> DataFrame:
    """Write token files to the shared folder, read them back and describe every document.

    Returns ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    index = write_token_files(docs, tokenizer, end, scratch_path(docs.sparkSession, "tokens"), length)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))  # one row for each file
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return read_documents(index).join(shards, "shard").select(
        "doc_id", (F.col("first") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")
