"""The whole corpus pipeline over a small folder of documents made up for this test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeloom.llm.storage import saved

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_removed long, found string, score double, other string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Random texts of made-up words; 900 and 901 copy two of them, 902 has the words of texts labelled toxic, and the last ones are odd."""
    choice, path = random.Random(8), tmp_path_factory.mktemp("corpus")
    words = ["".join(choice.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    texts = {k: "\n".join(" ".join(choice.choices(words, k=12)) for _ in range(6)) for k in range(60)}
    for k in range(0, 60, 6):
        texts[k] += "\nawfulword badterm"
    texts |= {900: texts[1], 901: texts[2] + " extra", 902: " ".join(choice.choices(words, k=30)) + " badterm awfulword", 903: None, 904: "", 905: "12 34", 906: texts[3].split("\n")[0] + "\nmy own last words"}
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or ""), 7, "f", 0.25, "o") for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(60)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    path, texts = folder
    docs, left = corpus_pipeline.read_table(spark, path, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = saved(stage(spark, docs, path), name)
        assert docs.columns == before
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = {k for k in range(60) if k % 6}
    assert set(left["language"]) == set(texts) - {903, 904, 905}
    assert set(left["toxicity"]) == clean | {900, 901, 906}
    assert set(left["near_dedup"]) == set(left["line_dedup"]) == clean | {906}
    assert left["line_dedup"][906]["text"] == "my own last words"
    assert all(tuple(r)[5:] == (7, "f", 0.25, "o") and r["n_chars"] == len(r["text"]) for r in left["near_dedup"].values())


def test_pipeline_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder[0])
    assert packed.columns[0] == "doc_id" and {k for k in range(60) if k % 6} <= {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= 2048 for r in used)


def test_an_empty_folder_gives_an_empty_result(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        corpus_pipeline.read_table(spark, folder[0], table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
