"""Very active accounts in blocks, monthly statements and counter sessions against plain loops."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from test_ledger import accounts, requests, sequential_model

from tradeloom.operators import ledger, ledger_fold
from tradeloom.plans import ledger_jobs
from tradeloom.sources.tables import read_table


@pytest.mark.parametrize("block_requests", [5, 100])
def test_blocks_of_an_account_give_the_same_outcomes(spark, small_dir, block_requests):
    accts, reqs = (read_table(spark, small_dir, t) for t in ("bank_accounts", "bank_requests"))
    whole, blocks = ledger.replay(accts, reqs), ledger.replay(accts, reqs, block_requests)
    assert {tuple(r) for r in blocks.select(whole.columns).collect()} == {tuple(r) for r in whole.collect()}
    got = {r["seq"]: (r["status"], r["balance_after"]) for r in blocks.collect()}
    assert got == sequential_model(accts.collect(), reqs.collect())


def test_blocks_that_can_refuse_nothing_are_not_folded(spark, monkeypatch):
    """One account has money for all its debits but the last one, which only the last block can refuse."""
    def folded(batches):
        for batch in batches:
            assert min(batch.column("seq").to_pylist()) >= 2000
            yield from ledger_fold.refused_debits(iter([batch]))

    class Fold:
        refused_debits = staticmethod(folded)

        def __getattr__(self, name):
            return getattr(ledger_fold, name)

    monkeypatch.setattr(ledger, "fold", Fold())
    rows = [(k, "1", "WITHDRAW" if k % 2 else "DEPOSIT", "7", None) for k in range(2050)] + [(2050, "1", "WITHDRAW", "9999", None)]
    got = {r["seq"]: r for r in ledger.replay(accounts(spark, [(1, "A", "100")]), requests(spark, rows), 100).collect()}
    assert len(got) == 2051 and [s for s, r in got.items() if r["status"] != "OK"] == [2050]
    assert (got[2049]["balance_after"], got[2050]["balance_after"], got[2049]["posting_no"]) == (D(100), D(100), 2050)


def test_monthly_statements_carry_balances_on(spark, small_dir):
    closing = {r["account_no"]: r["closing_balance"] for r in ledger_jobs.closing_balances(spark, small_dir).collect()}
    opening = {r["account_no"]: r["opening_balance"] for r in read_table(spark, small_dir, "bank_accounts").collect()}
    by_account = {}
    for r in ledger_jobs.account_monthly_statements(spark, small_dir).orderBy("month").collect():
        assert r["closing_balance"] == r["opening_balance"] + r["deposits"] - r["withdrawals"] - r["payments"]
        assert r["opening_balance"] == (by_account[r["account_no"]][-1]["closing_balance"] if r["account_no"] in by_account else opening[r["account_no"]])
        by_account.setdefault(r["account_no"], []).append(r)
    months = {tuple(r["month"] for r in rows) for rows in by_account.values()}
    assert len(months) == 1 and {a: rows[-1]["closing_balance"] for a, rows in by_account.items()} == closing
    assert any(not r["postings"] for rows in by_account.values() for r in rows)
    posted = ledger_jobs.replayed(spark, small_dir).where("status = 'OK' and kind != 'BALANCE'").groupBy(
        "account_no", F.date_format("requested_at", "yyyy-MM").alias("m"), "kind").agg(F.sum("amount").alias("s")).collect()
    column = {"DEPOSIT": "deposits", "WITHDRAW": "withdrawals", "PAYMENT": "payments"}
    found = {(a, r["month"].strftime("%Y-%m"), k): r[c] for a, rows in by_account.items() for r in rows for k, c in column.items() if r[c]}
    assert found == {(r["account_no"], r["m"], r["kind"]): r["s"] for r in posted}


def session_by_hand(accounts_rows, reserved, rows):
    balances, out = {r["account_no"]: r["opening_balance"] for r in accounts_rows}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        number, amount, action = r["account_no"], r["amount"], r["action"]
        if number is None:
            status = "INVALID_INPUT"
        elif action == "CREATE":
            status = "DUPLICATE_ACCOUNT" if number in balances or number in reserved else "INVALID_INPUT" if amount is None else "OK"
            if status == "OK":
                balances[number] = amount
        elif number not in balances:
            status = "CUSTOMER_NOT_FOUND"
        elif action == "BALANCE":
            status = "OK"
        elif amount is None:
            status = "INVALID_INPUT"
        elif amount <= 0:
            status = "INVALID_AMOUNT"
        elif action == "WITHDRAW" and amount > balances[number]:
            status = "INSUFFICIENT_BALANCE"
        else:
            status = "OK"
            balances[number] += amount if action == "DEPOSIT" else -amount
        out[r["seq"]] = action, number, amount, status, balances.get(number)
    return out, balances


def test_counter_session_equals_a_plain_loop(spark, small_dir):
    accts, reserved, reqs = (read_table(spark, small_dir, t) for t in ("bank_accounts", "reserved_accounts", "counter_requests"))
    amounts = reqs.withColumn("amount", ledger.parse_money("amount_text")).collect()
    expected, balances = session_by_hand(accts.collect(), {r[0] for r in reserved.collect()}, amounts)
    session = ledger_jobs.counter_session_replay(spark, small_dir)
    assert {r["seq"]: tuple(r)[1:] for r in session.collect()} == expected
    assert {s for *_, s, _ in expected.values()} >= {"OK", "DUPLICATE_ACCOUNT", "CUSTOMER_NOT_FOUND", "INSUFFICIENT_BALANCE", "INVALID_INPUT"}
    assert {r[0]: r[1] for r in ledger.session_accounts(accts, session).collect()} == balances


def test_no_postings_give_no_months(spark):
    none = ledger.replay(accounts(spark, [(1, "A", "5")]), requests(spark, [(1, "1", "WITHDRAW", "9", None)]))
    assert ledger.monthly_statements(accounts(spark, [(1, "A", "5")]), none).count() == 0
    assert dt.date(2024, 1, 1) == ledger.monthly_statements(accounts(spark, [(1, "A", "5")]), ledger.replay(
        accounts(spark, [(1, "A", "5")]), requests(spark, [(1, "1", "WITHDRAW", "2", None)]))).first()["month"]
