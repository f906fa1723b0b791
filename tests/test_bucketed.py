"""Merges into bucketed tables: what is rewritten, what stays, and that results are whole."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tradeloom.plans import gains_jobs, trade_jobs
from tradeloom.sources.bucketed import BucketedTable


def files_by_bucket(path) -> dict[int, set[str]]:
    return {int(p.name.split("=")[1]): {f.name for f in p.glob("*.parquet")} for p in Path(path).glob("bucket=*")}


def table_of(spark, path, rows, buckets=8):
    df = spark.createDataFrame(rows, "owner string, item long, amount long")
    table = BucketedTable(spark, str(path), df.schema, "owner", buckets)
    table.create(df)
    return table


def contents(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_changed_buckets_are_written(spark, tmp_path):
    rows = [(f"o{k % 20}", k, k) for k in range(100)] + [(None, 1, None), (None, 1, None)]
    table = table_of(spark, tmp_path / "t", rows)
    assert contents(table.read()) == sorted(rows, key=str)
    before = files_by_bucket(table.path)
    everything = sorted(before)
    raised = F.when(F.col("item") == 7, 1000).otherwise(F.col("amount")).cast("long")
    changed = table.replace(everything, table.read().withColumn("amount", raised))
    after = files_by_bucket(table.path)
    assert changed == table.buckets_of(spark.createDataFrame([("o7",)], "owner string"))
    assert [b for b in everything if before[b] != after[b]] == changed
    assert contents(table.read()) == sorted([(o, i, 1000 if i == 7 else a) for o, i, a in rows], key=str)
    assert table.replace(everything, table.read()) == []
    assert files_by_bucket(table.path) == after


def test_a_lost_repeated_row_counts_as_a_change(spark, tmp_path):
    table = table_of(spark, tmp_path / "t", [("a", 1, 1), ("a", 1, 1)])
    assert len(table.replace(table.buckets_of(table.read()), table.read().distinct())) == 1
    assert contents(table.read()) == [("a", 1, 1)]


def test_values_that_trade_places_with_nulls_count_as_a_change(spark, tmp_path):
    table = table_of(spark, tmp_path / "t", [("a", 1, None)])
    assert len(table.replace(table.buckets_of(table.read()), spark.createDataFrame([("a", None, 1)], table.schema))) == 1
    assert contents(table.read()) == [("a", None, 1)]


def test_rows_are_compared_without_being_moved(spark, tmp_path):
    def compared_rows(rows):
        table = table_of(spark, tmp_path / f"t{rows}", [(f"o{k % 4}", k, k) for k in range(rows)], buckets=4)
        content = table._content(table._stored(None))
        assert sum(n for n, *_ in content.values()) == rows
        return len(content)

    assert compared_rows(100) == compared_rows(1000) <= 4


def test_buckets_can_be_emptied_and_filled_again(spark, tmp_path):
    table = table_of(spark, tmp_path / "t", [("a", 1, 1), ("b", 2, 2)], buckets=64)
    own = table.buckets_of(spark.createDataFrame([("a",)], "owner string"))
    assert table.replace(own, table.read().where("false")) == own
    assert contents(table.read()) == [("b", 2, 2)]
    assert table.replace(own, table.read().where("false")) == []
    back = spark.createDataFrame([("a", 3, 3)], table.schema)
    assert table.replace(own, back) == own
    assert contents(table.read()) == [("a", 3, 3), ("b", 2, 2)]


def test_an_empty_table_takes_rows(spark, tmp_path):
    table = table_of(spark, tmp_path / "t", [])
    assert contents(table.read()) == []
    rows = spark.createDataFrame([("a", 1, 1)], table.schema)
    table.replace(table.buckets_of(rows), rows)
    assert contents(table.read()) == [("a", 1, 1)]


def test_a_run_leaves_investors_without_trades_alone(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    lots = [(k, f"inv{k}", "IN1", day, Decimal(10), Decimal(100)) for k in range(40)]
    opening = spark.createDataFrame(lots, "lot_id long, investor_id string, isin string, acquired date, quantity decimal(18,4), total_cost decimal(18,2)")
    trades = spark.createDataFrame(
        [(1, "inv3", "IN1", day, "SELL", 10, Decimal(12)), (2, "inv5", "IN1", day, "SELL", 4, Decimal(12)), (3, "inv5", "IN1", day, "BUY", 2, Decimal(9))],
        "trade_id long, investor_id string, isin string, trade_date date, side string, quantity long, price decimal(18,2)")
    first = gains_jobs.holdings_table(opening)
    table = BucketedTable(spark, str(tmp_path / "holdings"), first.schema, "investor_id", 32)
    table.create(first)
    before = files_by_bucket(table.path)
    assert gains_jobs.merge_run(table, opening, trades) == table.buckets_of(trades)
    after = files_by_bucket(table.path)
    assert {b for b in before if before[b] != after[b]} == set(table.buckets_of(trades))
    left = {(r["lot_source"], r["lot_id"]): (r["quantity"], r["total_cost"]) for r in table.read().collect()}
    expected = {("LOT", k): (Decimal(10), Decimal(100)) for k in range(40) if k not in (3, 5)}
    assert left == expected | {("LOT", 5): (Decimal(6), Decimal(60)), ("TRADE", 3): (Decimal(2), Decimal(18))}
    assert gains_jobs.merge_run(table, opening, trades) == []
    assert files_by_bucket(table.path) == after


def test_a_run_that_is_merged_twice_is_matched_once(spark, tmp_path, monkeypatch):
    """A lot of no investor, one that comes twice and one that is sold out are among them."""
    matched, day = [], dt.date(2024, 1, 2)
    carry = gains_jobs.lots.carry_open_lots
    monkeypatch.setattr(gains_jobs.lots, "carry_open_lots", lambda *a, **b: matched.append(1) or carry(*a, **b))
    opening = spark.createDataFrame(
        [(1, "a", "IN1", day, Decimal(10), Decimal(100)), (2, None, "IN1", day, Decimal(5), Decimal(50)), *[(3, "b", "IN1", day, Decimal(4), Decimal(40))] * 2],
        "lot_id long, investor_id string, isin string, acquired date, quantity decimal(18,4), total_cost decimal(18,2)")
    trades = spark.createDataFrame(
        [(6, "a", "IN1", day, "SELL", 10, Decimal(12)), (7, "b", "IN1", day, "BUY", 2, Decimal(9)), (8, "b", "IN1", day, "SELL", 5, Decimal(12))],
        "trade_id long, investor_id string, isin string, trade_date date, side string, quantity long, price decimal(18,2)")
    first = gains_jobs.holdings_table(opening)
    table = BucketedTable(spark, str(tmp_path / "holdings"), first.schema, "investor_id", 32)
    table.create(first)
    assert gains_jobs.merge_run(table, opening, trades, times=2) == []
    assert len(matched) == 1
    assert contents(table.read().select("lot_source", "lot_id", "investor_id", "quantity", "total_cost")) == [
        ("LOT", 2, None, Decimal(5), Decimal(50)), ("LOT", 3, "b", Decimal(3), Decimal(30)), ("TRADE", 7, "b", Decimal(2), Decimal(18))]


def test_validated_rows_are_counted_while_written(spark, small_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger=trade_jobs.log.name):
        table = trade_jobs.write_validated(trade_jobs.validated_trades(spark, small_dir), str(tmp_path / "v"))
    counts = {r["accepted"]: r["count"] for r in table.groupBy("accepted").count().collect()}
    assert f"{counts[True]} accepted, {counts[False]} rejected" in caplog.text
