"""Whole columns of text as bytes: cutting, mapping and gathering without a loop per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    body = filled.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between neighbouring offsets as one binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def words_of(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes marked in the table ``in_word``, and the first word of each text.

    The last array has one entry more than there are texts.
    """
    inside = in_word[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = False
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts = change.copy()
    ends = change
    if len(data):
        starts[:-1] &= inside
        starts[0] = inside[0]
        starts[edges] |= inside[edges]
        ends[1:] &= inside
        ends[edges] |= inside[edges - 1]
        ends[-1] = inside[-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)


def distinct_words(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each word's number in a table of the distinct words, and that table."""
    ends = np.empty(2 * len(first) + 1, np.int64)
    ends[0:-1:2], ends[1::2], ends[-1] = first, last, last[-1] if len(last) else 0
    coded = pieces_of(data, ends).take(pa.array(np.arange(0, 2 * len(first), 2))).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after another."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    kind = np.int32 if max(total, len(values)) < 2**31 else np.int64
    places = np.repeat((starts - np.cumsum(lengths) + lengths).astype(kind), lengths)
    places += np.arange(total, dtype=kind)
    return values.take(places)


def text_slices(offsets: np.ndarray, most_bytes: int = 2_000_000):
    """Ranges of texts that together hold about ``most_bytes``, so that work arrays stay small."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, min(to, n)
        at = to
