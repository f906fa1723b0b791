"""Token ids, files of ids and packed sequences."""

import hashlib
import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm import bpe, packing, wavelet
from tradeloom.llm.tokens import tokenizer_text
from tradeloom.session import shared_dir


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(spark, odd_documents, name):
    # Random strings of characters that are hard to split, made up for this test.
    pick = random.Random(1)
    parts = [" ", " ", "\n", "a", "B", "é", "'", "s", "1", ".", " ", "’", "́", "<|endoftext|>", "日", "　", "|"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(500)]
    rows = odd_documents.select("text").unionAll(spark.createDataFrame([(t,) for t in texts], "text string"))
    tokenizer = Tokenizer.from_str(tokenizer_text(name))
    for row in rows.select("text", bpe.encode(F.col("text"), tokenizer_text(name)).alias("ids")).collect():
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids


def test_decoding_gives_the_text_back(spark, odd_documents, no_documents):
    definition = tokenizer_text("byte_bpe_50k.json")
    rows = odd_documents.withColumn("r", bpe.round_trip(F.col("text"), definition)).withColumn("back", bpe.decode(bpe.encode(F.col("text"), definition), definition))
    for row in rows.collect():
        assert row["r"]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
        assert row["back"] == (row["text"] or "")
    assert no_documents.select(bpe.round_trip(F.col("text"), definition)).count() == 0


def test_wavelet_matrix_answers_as_the_plain_ids():
    ids = np.random.default_rng(0).zipf(1.3, 5000) % 3000
    matrix = wavelet.WaveletMatrix.build(ids, 12)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(k) for k in range(0, 5000, 97)] == ids[::97].tolist()
    for token in (int(ids[0]), int(ids[999]), 2999):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 900) == ((places >= 100) & (places < 900)).sum()
        assert [matrix.find(token, k) for k in range(len(places))] == places.tolist()
        assert matrix.find(token, len(places)) == -1


def test_token_files_read_back_in_order(spark, odd_documents, no_documents):
    definition = tokenizer_text("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_str(definition), 0
    path = f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    wavelet.write_token_shards(odd_documents, definition, 2, path)
    got = {r["doc_id"]: r for r in wavelet.read_token_shards(spark, path).collect()}
    for row in odd_documents.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[row["doc_id"]]) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    wavelet.write_token_shards(no_documents, definition, 2, path + "-none")
    assert wavelet.read_token_shards(spark, path + "-none").count() == 0


def test_pieces_cover_documents_and_fill_sequences(spark, odd_documents, no_documents):
    pieces = packing.packed_documents(odd_documents).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() <= 2048
    assert set(pieces["doc_id"]) == set(range(10))
    assert packing.packed_documents(no_documents).count() == 0
    lengths = np.concatenate([packing.piece_lengths(n) for n in np.random.default_rng(1).integers(1, 9000, 2000).tolist()])
    sequence, _ = packing.assign_sequences(lengths)
    assert lengths.sum() > 0.99 * 2048 * (sequence.max() + 1)
