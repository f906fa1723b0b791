"""Review and text jobs over a data folder holding ``reviews`` (and ``trades``
for the user-defined keyed job)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions.parsing import WIDE_MONEY
from tradeloom.operators import text
from tradeloom.session import cut_lineage, new_run_dir
from tradeloom.sources import reviews as review_source
from tradeloom.sources.sinks import append_table, write_key_value_text
from tradeloom.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of usable review texts, written as ``word<TAB>count`` files.

    Unusable lines go to a quarantine table beside the output.
    """
    run = new_run_dir(spark, "review_word_count")
    parsed = review_source.parse_reviews(_reviews(spark, data_dir))
    append_table(review_source.quarantined_reviews(parsed), f"{run}/quarantine")
    counts = text.word_count(review_source.usable_reviews(parsed), "review_text")
    write_key_value_text(counts, f"{run}/word_counts", "word", ["count"])
    return counts


def review_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_source.quarantined_reviews(review_source.parse_reviews(_reviews(spark, data_dir)))


def text_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word count over raw lines, written sorted by word in binary order."""
    counts = text.whitespace_word_count(_reviews(spark, data_dir), "line")
    write_key_value_text(counts, f"{new_run_dir(spark, 'text_word_count')}/word_counts", "word", ["count"], sort=True)
    return counts


def review_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_file_line_counts(_reviews(spark, data_dir))


def approx_top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(text.review_word_count(_reviews(spark, data_dir)), 100)


def top_review_words_by_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent review words from sketches that are stored per file and merged for the report."""
    usable = review_source.usable_reviews(review_source.parse_reviews(_reviews(spark, data_dir)))
    return text.top_words_of_sketches(cut_lineage(text.word_sketches(usable, "review_text", "file_name")), 100)


# A user's own map, combine and reduce functions, as they would write them
# for a map/reduce job: per-security trade count, quantity and value.

TOTALS_PAIRS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("trades", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("quantities", T.LongType()),
    T.StructField("value_cents", T.LongType()),
    T.StructField("values", T.LongType()),
])


def totals_mapper(batch: pd.DataFrame) -> pd.DataFrame:
    has_qty = batch["quantity"].notna()
    has_value = has_qty & batch["price_cents"].notna()
    return pd.DataFrame({
        "key": batch["security"],
        "trades": 1,
        "quantity": batch["quantity"].fillna(0).astype("int64"),
        "quantities": has_qty.astype("int64"),
        "value_cents": (batch["quantity"].fillna(0) * batch["price_cents"].fillna(0)).astype("int64"),
        "values": has_value.astype("int64"),
    })


def totals_combiner(pairs: pd.DataFrame) -> pd.DataFrame:
    # Summed as one array: this runs for every security, mostly on few rows.
    names = TOTALS_PAIRS.names[1:]
    summed = pairs[names].to_numpy("int64").sum(axis=0)
    return pd.DataFrame({"key": [pairs["key"].iloc[0]], **{c: [n] for c, n in zip(names, summed)}})


def custom_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-security totals over raw trades computed by user-supplied Python functions."""
    trades = read_table(spark, data_dir, "trades").select(
        "security", "quantity", (F.col("price") * 100).cast("bigint").alias("price_cents")
    )
    result = text.custom_keyed_job(trades, totals_mapper, totals_combiner, TOTALS_PAIRS, TOTALS_PAIRS, "key", totals_combiner)
    return result.select(
        F.col("key").alias("security"),
        "trades",
        F.when(F.col("quantities") > 0, F.col("quantity")).alias("quantity"),
        F.when(F.col("values") > 0, (F.col("value_cents").cast("decimal(38,0)") / 100).cast(WIDE_MONEY)).alias("value"),
    )


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of usable reviews; the held-out accuracy is logged and written beside them."""
    from tradeloom.operators import models

    scores, accuracy = models.review_rating(_reviews(spark, data_dir))
    run = new_run_dir(spark, "rating_model")
    spark.createDataFrame([(float(accuracy),)], "heldout_accuracy double").write.parquet(f"{run}/metrics")
    return scores


# Reference SQL (DuckDB dialect) for the whitespace word count.

TEXT_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM reviews)
GROUP BY word
"""

# Review lines in DuckDB SQL: a line is usable when it is one JSON object
# whose reviewText is a string.

REVIEW_USABLE_SQL = """
SELECT *, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object,
       coalesce(CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                     THEN json_type(line, '$.reviewText') = 'VARCHAR' END, false) AS usable
FROM reviews
"""

REVIEW_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, CASE WHEN NOT is_object THEN 'BAD_JSON' ELSE 'MISSING_TEXT' END AS reason
FROM ({REVIEW_USABLE_SQL}) WHERE NOT usable
"""

REVIEW_FILE_LINE_COUNTS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE NOT usable) AS quarantined
FROM ({REVIEW_USABLE_SQL}) GROUP BY ROLLUP (file_name)
"""

REVIEW_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_extract_all(lower(json_extract_string(line, '$.reviewText')), '[\\p{{L}}\\p{{N}}_]+')) AS word
    FROM ({REVIEW_USABLE_SQL}) WHERE usable
) GROUP BY word
"""

TOP_REVIEW_WORDS_SQL = f"SELECT word, count FROM ({REVIEW_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100"
