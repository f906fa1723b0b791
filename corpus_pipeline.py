"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept and is written
to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.language import UNDETERMINED, fit_languages, predict_language
from tradeloom.llm.line_dedup import remove_repeated_lines
from tradeloom.llm.near_dedup import document_groups
from tradeloom.llm.packing import packed_documents
from tradeloom.llm.storage import saved
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity
from tradeloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and set ``lang`` where it is missing.

    When no document has a language to learn from, only those without a letter go.
    """
    model = fit_languages(docs)
    if not model["families"]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The document travels as one column, so that whatever else it holds cannot clash with the prediction.
    found = docs.select(F.struct("*").alias("doc"), predict_language(F.col("text"), model)["lang_pred"].alias("found")).filter(F.col("found") != UNDETERMINED)
    return found.withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "found"))).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(score_toxicity(F.col("text"), model)["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents with nothing else go."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]).alias("other")
    cleaned = remove_repeated_lines(docs.select("doc_id", "text", others))
    kept = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "other.*").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest doc_id."""
    firsts = document_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into pieces and pack these into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
