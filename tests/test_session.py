"""Rows of equal keys are brought together in as many tasks as their memory needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeloom import session
from tradeloom.operators import lots, trade_stats, validation


def tasks_used(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def trades(spark, monkeypatch):
    """A thousand trades, so small that Spark would put them into one task; a task should take ten."""
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    return spark.range(1000).select(
        F.col("id").alias("trade_id"), F.col("id").cast("string").alias("investor_id"), (F.col("id") % 100).cast("string").alias("isin"),
        F.date_add(F.lit(dt.date(2025, 1, 2)), (F.col("id") % 10).cast("int")).alias("trade_date"),
        F.lit("BUY").alias("side"), F.lit(1).cast("bigint").alias("quantity"), F.lit(1).cast("decimal(18,2)").alias("price"))


def test_turnover_uses_more_tasks_for_more_trades(trades):
    turnover = trade_stats.security_daily_turnover(trades, 1000)
    assert tasks_used(turnover) > 30
    assert {(r["trades"], r["investors"]) for r in turnover.collect()} == {(10, 10)}


def test_matching_uses_more_tasks_for_more_trades(trades):
    open_lots = lots.fifo_open_lots(trades)
    assert tasks_used(open_lots) > 50 and open_lots.count() == 1000


def test_validation_uses_more_tasks_for_more_trades(trades):
    others = [F.lit("").alias(c) for c in ("settlement_date", "security", "broker", "pan", "file_name", "received_at")]
    received = trades.select("*", F.col("trade_id").alias("ingest_seq"), *others).withColumn("trade_date", F.col("trade_date").cast("string"))
    assert tasks_used(validation.validate_trades(received, trades)) > 50


def test_small_tables_are_left_to_spark(spark):
    df = spark.range(10)
    assert session.bring_together(df, 10, "id") is df
