"""Packing documents into training sequences of equal attention cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import saved
from tradeloom.llm.tokens import WordTokenizer, tokenizer_text
from tradeloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SMALLEST_CUT = 512
PIECES_PER_GROUP = 16_384


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS, smallest: int = SMALLEST_CUT) -> list[int]:
    """Lengths a document is cut into: whole sequences, then halves of a sequence down to ``smallest``, then the rest.

    Pieces of at most half a sequence fill sequences with little padding,
    whatever lengths the documents have.
    """
    full, rest = divmod(tokens, capacity)
    pieces = [capacity] * full
    size = capacity // 2
    while size >= smallest and rest:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each document, close it with ``end_id`` and cut it: one row per piece with the CRC-32 of its ids."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            for at, ids, ends in tokenizer.encode(batch.column(1)):
                rows, start, length, crc, total = [], [], [], [], []
                body = memoryview(np.insert(ids, ends[1:], end_id).astype("<u4").view(np.uint8))
                begin = 0
                for row, n in enumerate(np.diff(ends) + 1, at):
                    done = 0
                    for size in piece_lengths(int(n), capacity):
                        rows.append(row)
                        start.append(done)
                        length.append(size)
                        total.append(n)
                        crc.append(zlib.crc32(body[4 * (begin + done) : 4 * (begin + done + size)]))
                        done += size
                    begin += n
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": pa.array(total, pa.int64())})

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pieces, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def assign_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    A piece of n tokens costs n for the linear layers and n * n / capacity for
    attention. Pieces are taken from the longest down; each goes to the
    sequence of the lowest cost so far that still has room for it.
    """
    order = np.argsort(-lengths, kind="stable")
    cost_of = lengths + lengths * lengths / capacity
    size = -(-int(lengths.sum()) // capacity)
    cost, load = np.zeros(size + len(lengths)), np.zeros(size + len(lengths), np.int64)
    cost[size:] = np.inf  # opened only when no other sequence has room
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for piece in order:
        n = lengths[piece]
        best = int(np.where(load[:size] + n <= capacity, cost[:size], np.inf).argmin())
        if load[best] + n > capacity:
            best, size = size, size + 1
            cost[best] = 0
        sequence[piece], offset[piece] = best, load[best]
        load[best] += n
        cost[best] += cost_of[piece]
        if load[best] == capacity:
            cost[best] = np.inf
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of a written table.

    Pieces are packed in random groups of about ``group_pieces``, each in one
    task, so the work splits evenly whatever the documents look like.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = assign_sequences(frame["length"].to_numpy(), capacity)
        return frame.assign(sequence_id=frame["pack_group"] * 2**32 + sequence, offset=offset).drop(columns="pack_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("pack_group").applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 1) -> DataFrame:
    """Where each piece of each document lies: sequence, offset there, and the span of tokens it covers.

    Null and empty texts consist of the end id alone. Other columns of
    ``docs`` play no part; an empty table gives an empty result.
    """
    return pack(saved(token_pieces(docs, tokenizer_text(tokenizer), end_id), "token-pieces"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
