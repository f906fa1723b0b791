"""Review word counts kept current as review lines stream in.

The running counts are a streaming aggregation whose state lives in the
checkpoint, so a restart resumes without counting a line twice; each batch
writes the words it updated under its batch id. Unusable lines are
quarantined by a second, stateless query over the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.tokens import word_tokens
from tradeloom.sources import reviews as review_source


def word_count_stream(reviews: DataFrame) -> DataFrame:
    usable = review_source.usable_reviews(review_source.parse_reviews(reviews))
    return usable.select(F.explode(word_tokens("review_text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_review_streams(reviews: DataFrame, out_dir: str, checkpoint: str):
    """Start the counting and quarantine queries; returns both."""

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    counts = (
        word_count_stream(reviews).writeStream.outputMode("update").foreachBatch(write_counts)
        .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start()
    )
    quarantine = (
        review_source.quarantined_reviews(review_source.parse_reviews(reviews)).writeStream
        .foreachBatch(write_quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start()
    )
    return counts, quarantine
