"""Token ids of texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from galeforce.llm.common import offsets_of, string_hashes

#: Words whose ids a worker remembers, at about 40 bytes each, before it drops those that have not come up again.
REMEMBERED = 500_000
#: Strings that the tokenizer gets at once; it takes about a kilobyte for each.
ENCODED_AT_ONCE = 5000
#: A space that follows other white space: the two may share a token.
SPACE_RUN = r"[\s\x0b\x{85}\p{Z}] "


class Encoder:
    """Encodes texts exactly as the tokenizer file does, each distinct word once.

    A byte-pair tokenizer never joins a character with a white-space character
    that follows it, so the ids of a text are those of its space-led words one
    after the other. Texts with a space after other white space, or with one of the
    tokenizer's special tokens, are encoded whole. Known words are found by a 64-bit hash.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([SPACE_RUN, *special])
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)
        self.pool = np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Keep only the words that have come up again since the last time."""
        self.hashes, starts, self.sizes = (x[self.again] for x in (self.hashes, self.starts, self.sizes))
        ends = offsets_of(self.sizes)
        self.pool = self.pool[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], self.sizes)]
        self.starts, self.again = ends[:-1], np.zeros(len(starts), bool)

    def add(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode strings into the pool; returns where the ids of each start, and how many they are."""
        sizes, ids = [np.zeros(0, np.int64)], [self.pool]
        for at in range(0, len(strings), ENCODED_AT_ONCE):
            part = self.tokenizer.encode_batch_fast(strings[at:at + ENCODED_AT_ONCE], add_special_tokens=False)
            found = [x.ids for x in part]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        sizes = np.concatenate(sizes)
        starts = len(self.pool) + offsets_of(sizes)[:-1]
        self.pool = np.concatenate(ids)
        return starts, sizes

    def find(self, words: pa.Array, lead: str) -> tuple[np.ndarray, np.ndarray]:
        """Places in the pool of distinct words, each with ``lead`` before it."""
        keys = string_hashes(words) + np.uint64(len(lead))
        at = np.searchsorted(self.hashes, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == keys[inside]
        self.again[at[known]] = True
        starts, sizes = self.add([lead + x for x in words.filter(pa.array(~known)).to_pylist()])
        hashes = np.concatenate((self.hashes, keys[~known]))
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate((self.starts, starts))[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.again = np.concatenate((self.again, np.zeros(len(sizes), bool)))[order]
        at = np.searchsorted(self.hashes, keys)
        return self.starts[at], self.sizes[at]

    def encode(self, text: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, ``end`` after each, with the texts' offsets."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        runs = pc.match_substring_regex(text, self.whole)
        words = pc.split_pattern(pc.if_else(runs, "", text), " ")
        row_at = offsets_of(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        flat = words.flatten()
        led, first = flat.dictionary_encode(), flat.take(pa.array(row_at[:-1])).dictionary_encode()
        places = []
        for found, lead in ((led, " "), (first, "")):
            codes = found.indices.to_numpy(zero_copy_only=False)
            places.append([x[codes] for x in self.find(found.dictionary, lead)])
        (starts, sizes), firsts = places
        starts[row_at[:-1]], sizes[row_at[:-1]] = firsts  # no space leads a text's first word
        whole = row_at[:-1][runs.to_numpy(zero_copy_only=False)]
        starts[whole], sizes[whole] = self.add(text.filter(runs).to_pylist())
        ends = offsets_of(sizes)
        ids = self.pool[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        totals = ends[row_at]
        return np.insert(ids, totals[1:], end), totals + np.arange(len(totals))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file. Spark's tasks already use all cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
