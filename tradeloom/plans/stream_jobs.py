"""Streaming jobs over a data folder whose tables are watched as file streams.

Each job starts its stream with ``availableNow`` (all files present are
processed, in as many micro-batches as the source allows, then it stops),
waits for it, and returns the final result read from the sink. Checkpoints
and sinks live in a fresh folder under the session's shared folder; running
the same job again with the same folders resumes instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import ledger
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import read_table, read_table_stream
from tradeloom.streaming import ledger_stream, review_stream, trade_stream


def run_ledger_stream(spark: SparkSession, requests: DataFrame, accounts: DataFrame, run: str) -> None:
    query = ledger_stream.start_ledger_stream(requests, accounts, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()


def ledger_stream_outcomes(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/out/outcomes").select(*ledger.OUTCOME_COLUMNS)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ledger")
    run_ledger_stream(spark, read_table_stream(spark, data_dir, "bank_requests"), read_table(spark, data_dir, "bank_accounts"), run)
    return ledger_stream_outcomes(spark, run)


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_fraud")
    run_ledger_stream(spark, read_table_stream(spark, data_dir, "bank_requests"), read_table(spark, data_dir, "bank_accounts"), run)
    return spark.read.parquet(f"{run}/out/alerts").select("seq", "account_no", "signed_amount")


def run_validation_stream(spark: SparkSession, trades: DataFrame, investors: DataFrame, run: str) -> DataFrame:
    trade_stream.start_validation_stream(trades, investors, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    validated = spark.read.parquet(f"{run}/out/validated")
    return validated.select("ingest_seq", "trade_id", F.col("accepted").cast("boolean").alias("accepted"), "reasons")


def stream_trade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_validation")
    return run_validation_stream(
        spark, read_table_stream(spark, data_dir, "trades"), read_table(spark, data_dir, "investors"), run
    )


def run_trade_file_stream(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    trade_stream.start_trade_file_stream(lines, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out/trades").drop("batch_id")


def stream_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_files")
    return run_trade_file_stream(spark, read_table_stream(spark, data_dir, "trade_file_lines"), run)


def run_broker_totals_stream(spark: SparkSession, trades: DataFrame, run: str) -> DataFrame:
    trade_stream.start_broker_totals_stream(trades, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    updates = spark.read.parquet(f"{run}/out/updates")
    return trade_stream.latest_values(updates, ["broker", "received_day"], ["rows", "quantity"])


def stream_broker_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_broker_totals")
    return run_broker_totals_stream(spark, read_table_stream(spark, data_dir, "trades"), run)


def run_review_stream(spark: SparkSession, reviews: DataFrame, run: str) -> DataFrame:
    for query in review_stream.start_review_streams(reviews, f"{run}/out", f"{run}/checkpoint"):
        query.awaitTermination()
    updates = spark.read.parquet(f"{run}/out/updates")
    return trade_stream.latest_values(updates, ["word"], ["count"])


def stream_review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_reviews")
    return run_review_stream(spark, read_table_stream(spark, data_dir, "reviews"), run)


# Reference SQL (DuckDB) for the final state of the broker totals stream.

BROKER_DAILY_TOTALS_SQL = """
SELECT broker, CAST(received_at AS DATE) AS received_day, count(*) AS rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM trades GROUP BY broker, CAST(received_at AS DATE)
"""
