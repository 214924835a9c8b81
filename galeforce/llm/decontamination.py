"""Benchmark passages in training documents, found by greedy string tiling.

A document and a benchmark text that share a run of five words are compared in
full: the longest common run of words that no tile covers yet becomes a tile,
again and again, so a passage whose parts were moved around is still covered.
A document is contaminated when the tiles cover enough of one benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import (
    map_arrow,
    offsets_of,
    shingle_hashes,
    stored,
    string_hashes,
    text_slices,
    words_of,
)

SLICE_BYTES = 4 << 20
#: Base of the rolling hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Characters of scripts without spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
#: Characters of benchmark text that travel to the executors at once.
PART_CHARS = 16 << 20

FOUND = ("row long, doc_id long, contaminated boolean, coverage double, item_id long, "
         "tiles array<struct<doc_word:int,item_word:int,words:int>>")


def plain_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without punctuation, with the texts' offsets.

    In scripts that don't part words by spaces, each character is a word.
    """
    if pc.any(pc.match_substring_regex(text, UNSPACED)).as_py():
        text = pc.replace_substring_regex(text, UNSPACED, r" \0 ")
    distinct, codes, offsets = words_of(text)
    plain = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\p{L}\p{N}]+", "")
    keep = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes]
    hashes = string_hashes(plain)[codes] if len(codes) else np.zeros(0, np.uint64)
    return hashes[keep], offsets_of(keep)[offsets]


def rolling_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sum of the words times rising powers of the base, and the inverse powers."""
    powers, inverse = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words), x))), dtype=np.uint64)
                       for x in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64))))
    return np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64))), inverse


def run_hashes(sums: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    total, inverse = sums
    return (total[size:] - total[:-size]) * inverse[:-size]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest common runs first, none overlapping: (place in doc, place in item, words)."""
    sides = [(rolling_sums(x), np.zeros(len(x), bool)) for x in (doc, item)]
    tiles: list[tuple[int, int, int]] = []

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = []
        for sums, taken in sides:
            marks = offsets_of(taken)
            free = np.flatnonzero(marks[length:] == marks[:-length])
            found.append((run_hashes(sums, length)[free], free))
        (doc_runs, doc_at), (item_runs, item_at) = found
        shared = np.isin(doc_runs, item_runs)
        return doc_at[shared], doc_runs[shared], item_at[np.isin(item_runs, doc_runs)]

    longest = min(len(item), len(doc))
    while longest >= least:
        low, high = least - 1, longest  # a common run of n words has common runs of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        longest = low
        doc_at, doc_runs, item_at = matches(longest)
        places: dict[int, list[int]] = {}
        for at, run in zip(doc_at.tolist(), doc_runs.tolist()):
            places.setdefault(run, []).append(at)
        runs = run_hashes(sides[1][0], longest)
        for at in item_at.tolist():
            if sides[1][1][at:at + longest].any():
                continue
            for other in places.get(int(runs[at]), ()):
                if not sides[0][1][other:other + longest].any():
                    sides[0][1][other:other + longest] = sides[1][1][at:at + longest] = True
                    tiles.append((other, at, longest))
                    break
    return tiles


def seeds_of(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the runs of ``size`` words of each text, whole shorter texts included, and whose they are."""
    runs, run_at = shingle_hashes(words, offsets, size)
    order = np.argsort(runs, kind="stable")
    return runs[order], np.repeat(np.arange(len(offsets) - 1), np.diff(run_at))[order]


def compare(docs: DataFrame, items: pa.Table, coverage: float, seed: int, least: int) -> DataFrame:
    """Find the benchmark text of ``items`` that each document covers best."""
    words, offsets = plain_words(items.column("text").combine_chunks())
    numbers, sizes = items.column("item_id").to_pylist(), np.diff(offsets)
    # Texts of fewer words than a seed are looked for with seeds of their own length.
    seeds = []
    for size in sorted({*np.minimum(sizes[sizes > 0], seed).tolist()}):
        own = np.flatnonzero(np.minimum(sizes, seed) == size)
        at = offsets_of(sizes[own])
        part = np.concatenate([words[offsets[o]:offsets[o + 1]] for o in own])
        runs, owner = seeds_of(part, at, size)
        seeds.append((size, runs, own[owner]))

    def candidates(own: np.ndarray, own_at: np.ndarray) -> dict[int, set[int]]:
        """For each document the benchmark texts that it shares a seed with."""
        found: dict[int, set[int]] = {}
        counts = np.diff(own_at)
        for size, known, owner in seeds:
            rows = np.flatnonzero(counts >= size)
            runs, run_at = shingle_hashes(own, own_at, size)
            first, last = np.searchsorted(known, runs, "left"), np.searchsorted(known, runs, "right")
            hits = np.flatnonzero(last > first)
            hit_row = np.searchsorted(run_at, hits, "right") - 1
            long_enough = np.isin(hit_row, rows)
            for r, a, b in zip(hit_row[long_enough].tolist(), first[hits[long_enough]], last[hits[long_enough]]):
                found.setdefault(r, set()).update(owner[a:b].tolist())
        return found

    def reaching(doc: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Those of the chosen texts that have enough of their words in the document."""
        ends = offsets_of(sizes[chosen])
        at = np.arange(ends[-1]) + np.repeat(offsets[chosen] - ends[:-1], sizes[chosen])
        shared = np.add.reduceat(np.isin(words[at], doc).astype(np.int64), ends[:-1])
        return chosen[shared >= coverage * sizes[chosen]]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, SLICE_BYTES):
            own, own_at = plain_words(text)
            best: dict[int, tuple] = {}
            for r, chosen in candidates(own, own_at).items():
                doc = own[own_at[r]:own_at[r + 1]]
                for o in reaching(doc, np.array(sorted(chosen))).tolist():
                    item = words[offsets[o]:offsets[o + 1]]
                    tiles = greedy_tiles(item, doc, min(least, len(item)))
                    share = sum(t[2] for t in tiles) / len(item)
                    if r not in best or share > best[r][0]:
                        best[r] = (share, numbers[o], tiles)
            found = [best.get(r, (0.0, None, [])) for r in range(len(text))]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column(0), "doc_id": batch.column(1), "contaminated": [x[0] >= coverage for x in found],
                "coverage": pa.array([x[0] for x in found], pa.float64()),
                "item_id": pa.array([x[1] for x in found], pa.int64()),
                "tiles": pa.array([[dict(zip(("doc_word", "item_word", "words"), t)) for t in x[2]] for x in found],
                                  pa.list_(pa.struct([(n, pa.int32()) for n in ("doc_word", "item_word", "words")]))),
            })

    return map_arrow(docs.select("row", F.col("doc_id").cast("long"), "text"), find, FOUND)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5,
                      least: int = 3) -> DataFrame:
    """Report for each document the benchmark text that it covers best.

    A document is contaminated if tiles of at least ``least`` words cover
    ``coverage`` of a text's words. Words are compared in lower case without
    punctuation. Texts that share ``seed`` words in a row and enough single words
    to reach ``coverage`` are compared in full. A benchmark text of fewer words must
    stand in the document as a whole.

    The benchmark travels to the executors in parts of bounded size, and each
    part is compared with all documents. NULL and empty texts, in either table,
    match nothing. Of equally covered texts the first in item_id order counts, one
    without an item_id last. Every row is judged by its own text, also where rows
    repeat a doc_id or have none. Other columns are ignored.

    Returns ``doc_id``, ``contaminated``, ``coverage``, ``item_id`` (NULL where no
    text was compared) and ``tiles`` (places counted in words).
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // PART_CHARS))
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    if parts > 1:
        docs = stored(docs, "numbered-documents")  # each part must see the same numbers
    results = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy(F.col("item_id").asc_nulls_last(), "text")
        result = compare(docs, own.toArrow(), coverage, seed, least)
        results.append(stored(result, "overlaps") if parts > 1 else result)
    if parts == 1:
        return results[0].drop("row")
    rank = F.struct("coverage", F.col("item_id").isNotNull(), -F.col("item_id"))
    both = reduce(DataFrame.unionByName, results)
    best = both.groupBy("row").agg(F.max_by(F.struct(*both.columns[1:]), rank).alias("best"))
    return best.select("best.*")
