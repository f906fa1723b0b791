"""Token ids on disk as wavelet matrices: one compressed row per shard that can be read in place.

A wavelet matrix keeps one bit of every id per level. Level by level, ids
with a 0 bit move before those with a 1 bit, and counts of the 1 bits up to
every block let a reader follow one id, count a token in a range, or find its
occurrences without decoding the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.tokens import WordTokenizer, tokenizer_text
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import read_table

BLOCK_BYTES = 64  # one count of the bits before it for so many bytes of a level
SHARD_SCHEMA = ("shard_part long, shard_no long, first_doc_id {id}, n_tokens long, bits int, doc_ids array<{id}>, "
                "doc_tokens array<int>, zeros array<long>, planes binary, counts binary")


class WaveletMatrix:
    """Ids below 2**bits with access, count and search on the packed form."""

    def __init__(self, n: int, bits: int, zeros: np.ndarray, planes: bytes, counts: bytes):
        self.n, self.bits, self.zeros = n, bits, np.asarray(zeros, np.int64)
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self.counts = np.frombuffer(counts, "<u4").reshape(bits, -1)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        row = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for level in range(bits - 1, -1, -1):
            one = (row & (1 << level)) != 0
            planes.append(np.packbits(one))
            zeros.append(len(row) - int(np.count_nonzero(one)))
            row = row.take(np.concatenate((np.flatnonzero(~one), np.flatnonzero(one))))
        packed = np.array(planes, np.uint8).reshape(bits, -1)
        blocks = -(-packed.shape[1] // BLOCK_BYTES)
        padded = np.zeros((bits, blocks * BLOCK_BYTES), np.uint8)
        padded[:, : packed.shape[1]] = packed
        ones = np.bitwise_count(padded.view(np.uint64)).reshape(bits, blocks, -1).sum(2)
        return cls(len(ids), bits, np.array(zeros), padded.tobytes(), (np.cumsum(ones, 1) - ones).astype("<u4").tobytes())

    def ids(self) -> np.ndarray:
        """All ids in order, level by level from the last one up."""
        row = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in range(self.bits - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~one)] = row[: self.zeros[level]]
            above[np.flatnonzero(one)] = row[self.zeros[level] :] | row.dtype.type(1 << (self.bits - 1 - level))
            row = above
        return row

    def _ones_before(self, level: int, at: int) -> int:
        byte, bit = divmod(at, 8)
        block = min(byte // BLOCK_BYTES, self.counts.shape[1] - 1)
        count = int(self.counts[level, block]) + int(np.bitwise_count(self.planes[level, block * BLOCK_BYTES : byte]).sum())
        return count + (int(self.planes[level, byte] >> (8 - bit)).bit_count() if bit else 0)

    def access(self, at: int) -> int:
        """The id at one position."""
        found = 0
        for level in range(self.bits):
            one = self.planes[level, at // 8] >> (7 - at % 8) & 1
            before = self._ones_before(level, at)
            at = int(self.zeros[level]) + before if one else at - before
            found = found << 1 | int(one)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(self.bits):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (self.bits - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs between two positions."""
        if not self.n or token >> self.bits:
            return 0
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """Position of the token's occurrence number k, counted from 0; -1 if there are not so many."""
        if not 0 <= k < self.count(token):
            return -1
        at = self._range(token, 0, self.n)[0] + k
        for level in range(self.bits - 1, -1, -1):
            one = token >> (self.bits - 1 - level) & 1
            at = self._select(level, one, at - int(self.zeros[level]) * one)
        return at

    def _select(self, level: int, one: int, k: int) -> int:
        """Position of the k-th bit of this kind in a level."""
        before = self.counts[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK_BYTES * 8 - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES])
        return block * BLOCK_BYTES * 8 + int(np.flatnonzero(bits == one)[k - before[block]])


def write_token_shards(docs: DataFrame, definition: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode documents in ascending id order and write their ids, each document closed by ``end_id``.

    A shard covers one batch of a sorted partition. Null and empty texts hold
    the end id alone; rows with the same id are all kept.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        bits = max(tokenizer.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        for number, batch in enumerate(b for b in batches if b.num_rows):
            parts, lengths = [], []
            for _, ids, ends in tokenizer.encode(batch.column(1)):
                parts.append(np.insert(ids, ends[1:], end_id))
                lengths.append(np.diff(ends) + 1)
            matrix = WaveletMatrix.build(np.concatenate(parts), bits)
            yield pa.RecordBatch.from_pydict({
                "shard_part": pa.array([TaskContext.get().partitionId()]), "shard_no": pa.array([number]), "first_doc_id": batch.column(0)[:1],
                "n_tokens": pa.array([matrix.n]), "bits": pa.array([bits], pa.int32()), "doc_ids": pa.array([batch.column(0).to_pylist()], pa.list_(batch.schema.types[0])),
                "doc_tokens": pa.array([np.concatenate(lengths)], pa.list_(pa.int32())), "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
                "planes": pa.array([matrix.planes.tobytes()], pa.binary()), "counts": pa.array([matrix.counts.tobytes()], pa.binary())})

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA.format(id=id_type)).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from written shards: id, first position overall, number of tokens and CRC-32 of its ids."""
    shards = spark.read.parquet(path)
    id_type = shards.schema["first_doc_id"].dataType.simpleString()
    # One short row per shard, so a single task can add up where each begins.
    in_order = Window.orderBy("first_doc_id", "shard_part", "shard_no").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("shard_part", "shard_no", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row] for name in batch.schema.names}
                matrix = WaveletMatrix(x["n_tokens"].as_py(), x["bits"].as_py(), x["zeros"].values.to_numpy(),
                                       x["planes"].as_buffer(), x["counts"].as_buffer())
                lengths = x["doc_tokens"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                body = memoryview(matrix.ids().astype("<u4").view(np.uint8))
                crc = [zlib.crc32(body[4 * (b - n) : 4 * b]) for b, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "shard_part": pa.repeat(x["shard_part"], len(crc)), "shard_no": pa.repeat(x["shard_no"], len(crc)), "doc_id": x["doc_ids"].values,
                    "offset": pa.array(ends - lengths), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crc, pa.int64())})

    read = shards.mapInArrow(documents, f"shard_part long, shard_no long, doc_id {id_type}, offset long, n_tokens long, ids_crc32 long")
    return read.join(begins, ["shard_part", "shard_no"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Write all documents' ids as shards, read the shards back and return a digest per document."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), tokenizer_text(tokenizer), end_id, path)
    return read_token_shards(spark, path)
