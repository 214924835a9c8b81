"""Numeric features of texts for the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galeforce.llm.common import shingle_hashes, string_hashes, words_of

#: Kind of each byte: every ASCII mark by itself, then digits, capitals, small letters, white space, the rest.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = np.full(256, len(PUNCTUATION) + 4, np.int64)
KINDS[list(PUNCTUATION.encode())] = np.arange(len(PUNCTUATION))
for _at, _range in enumerate((range(48, 58), range(65, 91), range(97, 123), (9, 10, 11, 12, 13, 32))):
    KINDS[list(_range)] = len(PUNCTUATION) + _at

WIDTH = len(PUNCTUATION) + 5 + 5


def text_features(text: pa.Array) -> np.ndarray:
    """One row for each text: shares of byte kinds, repetition, word and text length."""
    sizes = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
    rows, kinds = len(text), len(PUNCTUATION) + 5
    data = np.frombuffer("".join(text.to_pylist()).encode(), np.uint8)
    counts = np.bincount(np.repeat(np.arange(rows) * kinds, sizes) + KINDS[data], minlength=rows * kinds)
    shares = counts.reshape(rows, kinds) / np.maximum(sizes, 1)[:, None]

    distinct, codes, offsets = words_of(text)
    totals = np.diff(offsets)
    owner = np.repeat(np.arange(rows), totals)
    same = np.concatenate(([False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1]))) if len(codes) else owner
    kinds_of_word = np.bincount(np.unique(owner * (len(distinct) + 1) + codes) // (len(distinct) + 1), minlength=rows)
    hashes, runs = shingle_hashes(string_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64), offsets, 3)
    new_runs = np.array([len(np.unique(hashes[a:b])) for a, b in zip(runs[:-1], runs[1:])])
    words = np.maximum(totals, 1)
    return np.column_stack([
        np.log1p(100 * shares),
        10 * np.bincount(owner, same, rows) / words,  # words that repeat the one before
        5 * (1 - kinds_of_word / words) / np.log(words + 2),
        10 * (1 - new_runs / np.maximum(np.diff(runs), 1)),
        np.log1p(sizes / words),
        np.log1p(totals) / 4,
    ])
