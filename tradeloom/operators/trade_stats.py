"""Keyed totals and reports over broker trades.

All of these are hash aggregates with partial (map-side) aggregation, so
only one row per key and task crosses the shuffle, whatever the skew of
the key. Top-k reports sort only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.parsing import WIDE_MONEY
from tradeloom.session import bring_together


def trade_value():
    return (F.col("quantity") * F.col("price")).cast(WIDE_MONEY)


def trade_totals(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, quantity and value per key over raw, unvalidated rows.

    quantity sums non-NULL quantities; value sums quantity * price where both
    are present; each is NULL when no row contributes.
    """
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(trade_value()).cast(WIDE_MONEY).alias("value"),
    )


def broker_side_totals(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("broker", "side").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(trade_value()).cast(WIDE_MONEY).alias("value"),
    )


def security_daily_turnover(accepted: DataFrame, rows: int = 0) -> DataFrame:
    """Totals and distinct investors per isin and trade date.

    Most investors trade a security once a day, so counting them holds nearly
    a row for each trade; ``rows``, the trades there may be, tells how many
    tasks share them.
    """
    return bring_together(accepted, rows, "isin", "trade_date").groupBy("isin", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(trade_value()).cast(WIDE_MONEY).alias("value"),
        F.coalesce(F.sum(F.when(F.col("side") == "BUY", F.col("quantity"))), F.lit(0)).cast("bigint").alias("buy_quantity"),
        F.countDistinct("investor_id").alias("investors"),
    )


def top_traded_securities(accepted: DataFrame, securities: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` isins with the highest traded value (ties: smaller isin), with company."""
    per_isin = accepted.groupBy("isin").agg(
        F.sum(trade_value()).cast(WIDE_MONEY).alias("value"),
        F.count(F.lit(1)).alias("trades"),
    )
    order = [F.col("value").desc(), F.col("isin").asc()]
    top = per_isin.orderBy(*order).limit(n)
    names = F.broadcast(securities.select("isin", "company").dropDuplicates(["isin"]))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(names, "isin", "left").select("rank", "isin", "company", "value", "trades")


def investor_monthly_activity(accepted: DataFrame) -> DataFrame:
    buy = F.col("side") == "BUY"
    sell = F.col("side") == "SELL"
    return accepted.groupBy("investor_id", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.when(buy, 1)).alias("buys"),
        F.count(F.when(sell, 1)).alias("sells"),
        F.coalesce(F.sum(F.when(buy, trade_value())), F.lit(0)).cast(WIDE_MONEY).alias("bought_value"),
        F.coalesce(F.sum(F.when(sell, trade_value())), F.lit(0)).cast(WIDE_MONEY).alias("sold_value"),
    )


def approx_distinct_investors(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per isin (relative error ``rsd``)."""
    return accepted.groupBy("isin").agg(F.approx_count_distinct("investor_id", rsd).alias("investors"))


def approx_quantity_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per isin: exact trade count and approximate 50th, 90th and 99th percentile quantity.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most n / accuracy.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return accepted.groupBy("isin").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "isin", "trades",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def hot_investor_share(accepted: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` investors with the most accepted trades and their share of all of them."""
    total = accepted.count()
    per_investor = accepted.groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(trade_value()).cast(WIDE_MONEY).alias("value"),
    )
    order = [F.col("trades").desc(), F.col("investor_id").asc()]
    top = per_investor.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "investor_id",
        "trades",
        (F.col("trades") / F.lit(max(total, 1))).cast("double").alias("trade_share"),
        "value",
    )


def security_alias_map(accepted: DataFrame) -> DataFrame:
    """Each broker symbol with the isin it trades under, brokers using it and its date span."""
    return accepted.groupBy("security", "isin").agg(
        F.countDistinct("broker").alias("brokers"),
        F.count(F.lit(1)).alias("trades"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def rejections_by_broker(validated: DataFrame) -> DataFrame:
    """Rejected rows per broker and reason; a row with two reasons counts under both."""
    return (
        validated.where(~F.col("accepted"))
        .select("broker", F.explode("reasons").alias("reason"))
        .groupBy("broker", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def ingest_reconciliation(validated: DataFrame, late_days: int = 3) -> DataFrame:
    """Per received file: rows, accepted, rejected, and rows received over ``late_days`` after trade."""
    late = F.datediff(F.to_date("received_at"), F.col("trade_day")) > late_days
    return validated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(F.coalesce(late, F.lit(False)), 1)).alias("late"),
    )
