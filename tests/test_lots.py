"""FIFO matching against a queue model, conservation laws, carried lots and tax."""

import collections
import datetime as dt
from decimal import Decimal as D

import pytest

from tradeloom.operators import lots, validation
from tradeloom.sources.tables import read_table

ACCEPTED = "investor_id string, isin string, trade_id bigint, trade_date date, side string, quantity bigint, price decimal(18,2)"


def queue_model(trades):
    matches, unmatched, open_lots = {}, {}, {}
    by_key = collections.defaultdict(list)
    for t in trades:
        by_key[(t["investor_id"], t["isin"])].append(t)
    for key, rows in by_key.items():
        queue = collections.deque()
        for t in sorted(rows, key=lambda t: (t["trade_date"], t["trade_id"])):
            if t["side"] == "BUY":
                queue.append([t["trade_id"], t["quantity"]])
                continue
            need = t["quantity"]
            while need and queue:
                take = min(need, queue[0][1])
                matches[(queue[0][0], t["trade_id"])] = matches.get((queue[0][0], t["trade_id"]), 0) + take
                queue[0][1] -= take
                need -= take
                if not queue[0][1]:
                    queue.popleft()
            if need:
                unmatched[t["trade_id"]] = need
        for trade_id, left in queue:
            open_lots[trade_id] = left
    return matches, unmatched, open_lots


def test_oversold_sells_never_match_later_buys(spark):
    d = dt.date
    df = spark.createDataFrame([
        ("I", "X", 3, d(2025, 1, 1), "SELL", 10, D("5")),
        ("I", "X", 1, d(2025, 1, 2), "BUY", 4, D("1")),
        ("I", "X", 2, d(2025, 1, 2), "SELL", 6, D("2")),
        ("I", "X", 4, d(2025, 1, 3), "BUY", 10, D("1")),
    ], ACCEPTED)
    assert {(r["buy_trade_id"], r["sell_trade_id"]): r["quantity"] for r in lots.fifo_matches(df).collect()} == {(1, 2): 4}
    assert {r["sell_trade_id"]: r["unmatched_quantity"] for r in lots.unmatched_sells(df).collect()} == {3: 10, 2: 2}
    assert {r["buy_trade_id"]: r["remaining_quantity"] for r in lots.fifo_open_lots(df).collect()} == {4: 10}


@pytest.fixture(scope="module")
def accepted_small(spark, small_dir):
    return validation.accepted_trades(validation.validate_trades(
        read_table(spark, small_dir, "trades"), read_table(spark, small_dir, "investors"))).cache()


@pytest.mark.parametrize("chunk_rows", [lots.CHUNK_ROWS, 3, 1])
def test_fifo_matches_queue_model_on_whole_table(spark, accepted_small, chunk_rows):
    trades = accepted_small
    acc = trades.select("investor_id", "isin", "trade_id", "trade_date", "side", "quantity", "price").collect()
    matches, unmatched, open_lots = queue_model(acc)
    got = {(r["buy_trade_id"], r["sell_trade_id"]): r["quantity"] for r in lots.fifo_matches(trades, chunk_rows).collect()}
    assert got == matches
    unmatched_got = lots.unmatched_sells(trades, chunk_rows).collect()
    assert {r["sell_trade_id"]: r["unmatched_quantity"] for r in unmatched_got} == unmatched
    open_got = lots.fifo_open_lots(trades, chunk_rows).collect()
    assert {r["buy_trade_id"]: r["remaining_quantity"] for r in open_got} == open_lots
    # Repartitioning the input changes nothing.
    shuffled = trades.repartition(13)
    assert lots.fifo_matches(shuffled).count() == len(matches)


def test_matching_brings_the_events_of_a_key_together_once(spark, accepted_small):
    plan = lots.fifo_matches(accepted_small)._jdf.queryExecution().executedPlan().toString()
    # An adaptive plan may be printed twice, as planned first and as it stands.
    assert plan.split("Initial Plan")[0].split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1


def test_chunks_follow_the_order_and_have_similar_sizes(spark, accepted_small):
    rows = lots.with_chunks(lots.trade_events(accepted_small), lots.KEYS, lots.TRADE_ORDER, 20).collect()
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[(r["investor_id"], r["isin"])].append((r["trade_date"], r["trade_id"], tuple(r["_chunk"])))
    busiest = [chunk for *_, chunk in sorted(max(by_key.values(), key=len))]
    assert len(rows) == accepted_small.count()
    assert busiest == sorted(busiest)
    assert len(set(busiest)) <= 2 * len(busiest) / 20 + 1
    assert max(collections.Counter(busiest).values()) <= 40


@pytest.mark.parametrize("chunk_rows", [lots.CHUNK_ROWS, 1])
def test_carried_lots_come_first_and_cost_pro_rata(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(lots.fifo_positions, "__defaults__", (chunk_rows,))
    d = dt.date
    lot_rows = spark.createDataFrame(
        [(7, "I", "X", d(2019, 5, 1), D("3.0000"), D("10.00")), (8, "I", "X", d(2025, 1, 2), D("1.5000"), D("9.00"))],
        "lot_id bigint, investor_id string, isin string, acquired date, quantity decimal(18,4), total_cost decimal(18,2)")
    trades = spark.createDataFrame([
        ("I", "X", 1, d(2025, 1, 2), "BUY", 5, D("2")),
        ("I", "X", 2, d(2025, 1, 3), "SELL", 2, D("4")),
        ("I", "X", 3, d(2025, 1, 4), "SELL", 3, D("4")),
    ], ACCEPTED)
    got = {(r["buy_source"], r["buy_id"], r["sell_trade_id"]): (r["quantity"], r["cost"], r["proceeds"])
           for r in lots.carry_fifo_matches(lot_rows, trades).collect()}
    assert got == {
        ("LOT", 7, 2): (D("2.0000"), D("6.67"), D("8.00")),
        ("LOT", 7, 3): (D("1.0000"), D("3.33"), D("4.00")),
        ("LOT", 8, 3): (D("1.5000"), D("9.00"), D("6.00")),
        ("TRADE", 1, 3): (D("0.5000"), D("1.00"), D("2.00")),
    }
    left = {(r["lot_source"], r["lot_id"]): (r["quantity"], r["total_cost"]) for r in lots.carry_open_lots(lot_rows, trades).collect()}
    assert left == {("TRADE", 1): (D("4.5000"), D("9.00"))}


def test_matching_passes_over_a_key_three_times(spark):
    accepted = spark.createDataFrame([("I", "X", 1, dt.date(2021, 1, 1), "BUY", 5, D("2.00"))], ACCEPTED)
    plan = lots.fifo_matches(accepted)._jdf.queryExecution().optimizedPlan().treeString()
    assert plan.count("Window [") == 3
