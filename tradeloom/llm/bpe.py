"""Byte-pair encoding and decoding of documents with a distinct-word table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tokens import WordTokenizer, tokenizer_text
from tradeloom.sources.tables import read_table

# Byte-level vocabularies write these bytes as the character of the same
# number, and all other bytes, in order, as the characters from U+0100 on.
PRINTED_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def piece_table(definition: str) -> pa.Array:
    """The bytes each token id stands for, at the position of the id."""
    others = [b for b in range(256) if b not in PRINTED_BYTES]
    byte_of = {chr(b): b for b in PRINTED_BYTES} | {chr(256 + k): b for k, b in enumerate(others)}
    kind = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in kind["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in kind["added_tokens"]}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


def encode(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(definition)
        for texts in batches:
            parts = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                     for _, ids, ends in tokenizer.encode(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, definition: str) -> Column:
    """The text behind an array of token ids: each id is joined with its piece and the pieces are put together.

    Bytes that are no valid text become the replacement character.
    """

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_table(definition)
        for lists in batches:
            yield pa.array([b"".join(pieces.take(x.values).to_pylist()).decode(errors="replace") if x.is_valid else None
                            for x in lists], pa.string())

    return text_of(ids)


def round_trip(text: Column, definition: str) -> Column:
    """Encode and decode a text column; gives a struct of the number of tokens and both SHA-256 digests.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. A null text counts as empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, pieces = WordTokenizer(definition), piece_table(definition)
        for texts in batches:
            counts, of_ids, of_text = [], [], []
            for _, ids, ends in tokenizer.encode(texts):
                joined = pieces.take(pa.array(ids))
                body = memoryview(joined.buffers()[2] or b"")
                byte_ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(ids) + 1][ends] if len(ids) else ends
                raw = memoryview(ids.astype("<u4").view(np.uint8))
                for a, b, x, y in zip(ends[:-1], ends[1:], byte_ends[:-1], byte_ends[1:], strict=True):
                    of_ids.append(hashlib.sha256(raw[4 * a : 4 * b]).hexdigest())
                    of_text.append(hashlib.sha256(_valid(body[x:y])).hexdigest())
                counts.append(np.diff(ends))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def _valid(body: memoryview) -> bytes | memoryview:
    try:
        str(body, "utf-8")
        return body
    except UnicodeDecodeError:
        return str(body, "utf-8", "replace").encode()


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode every document, decode it again and return the digests of both."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return documents.select("doc_id", round_trip(F.col("text"), tokenizer_text(tokenizer)).alias("r")).select("doc_id", "r.*")
