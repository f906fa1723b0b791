"""Distinct word shingles of texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tradeloom.llm.arrow_text import distinct_words, text_bytes, text_slices, words_of

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
MIX = np.uint64(0xFF51AFD7ED558CCD)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(29)


def shingle_sets(texts: pa.Array, words: int = 4):
    """Yield, for ranges of the texts in order, the shingle hashes of all texts and where each text's set starts and ends.

    A-Z count in lower case, and words are what white space parts. A text with
    fewer words than a shingle has one shingle, the whole sequence; a null or
    empty text has none.
    """
    data, offsets = text_bytes(texts)
    for at, to in text_slices(offsets):
        body = LOWER[data[offsets[at] : offsets[to]]]
        first, last, word_ends = words_of(body, offsets[at : to + 1] - offsets[at], IN_WORD)
        if not len(first):
            yield np.zeros(0, np.uint64), np.zeros(to - at + 1, np.int64)
            continue
        codes, table = distinct_words(body, first, last)
        hashed = pd.util.hash_array(np.array(table.to_pylist(), object), categorize=False)[codes]
        counts = np.diff(word_ends)
        per_text = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        ends = np.concatenate(([0], np.cumsum(per_text)))
        start = np.repeat(word_ends[:-1] - ends[:-1], per_text) + np.arange(ends[-1])
        size = np.repeat(np.minimum(counts, words), per_text)
        joined = size.astype(np.uint64)
        for k in range(words):
            inside = size > k
            following = np.where(inside, hashed[np.minimum(start + k, len(hashed) - 1)] ^ np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + following
        joined = mixed(joined)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            joined[a:b].sort()
        new = np.ones(len(joined), bool)
        new[1:] = joined[1:] != joined[:-1]
        new[ends[:-1][per_text > 0]] = True
        yield joined[new], np.concatenate(([0], np.cumsum(new)))[ends]
