"""Bank ledger: golden cases and a sequential model over a whole request table."""

import datetime as dt
import re
from decimal import Decimal as D

from tradeloom.operators import ledger
from tradeloom.sources.tables import read_table

ACCOUNTS = "account_no bigint, name string, opening_balance decimal(18,2), address string, opened_at timestamp"
REQUESTS = ("seq bigint, account_no_text string, kind string, amount_text string, date_text string, method string, "
            "requested_at timestamp, disputed boolean")
T0 = dt.datetime(2024, 1, 1)


def accounts(spark, data):
    return spark.createDataFrame([(a, n, D(b), None, T0) for a, n, b in data], ACCOUNTS)


def requests(spark, data):
    return spark.createDataFrame(
        [(s, a, k, m, "4-Mar-2026", meth, T0 + dt.timedelta(minutes=s), None) for s, a, k, m, meth in data], REQUESTS
    )


def golden(spark):
    accts = accounts(spark, [(101, "Asha", "5000"), (102, "Ben", "7000")])
    reqs = requests(spark, [
        (1, "101", "WITHDRAW", "4000", None),
        (2, "101", "WITHDRAW", "2500", None),
        (3, "102", "DEPOSIT", "50000", None),
        (4, " 101 ", "WITHDRAW", "1000", None),
        (5, "102", "WITHDRAW", "50000.01", None),
        (6, "102", "DEPOSIT", "0", None),
        (7, "999", "DEPOSIT", "abc", None),
        (8, "102", "DEPOSIT", "abc", None),
        (9, "A102", "DEPOSIT", "5", None),
        (10, "102", "BALANCE", None, None),
    ])
    return accts, reqs


def test_golden_ledger(spark):
    accts, reqs = golden(spark)
    replayed = ledger.replay(accts, reqs)
    got = {r["seq"]: (r["status"], r["balance_after"]) for r in ledger.outcomes(replayed).collect()}
    assert got == {
        1: ("OK", D("1000.00")),
        2: ("INSUFFICIENT_BALANCE", D("1000.00")),
        3: ("OK", D("57000.00")),
        4: ("OK", D("0.00")),
        5: ("OK", D("6999.99")),
        6: ("INVALID_AMOUNT", D("6999.99")),
        7: ("CUSTOMER_NOT_FOUND", None),
        8: ("INVALID_INPUT", D("6999.99")),
        9: ("INVALID_INPUT", None),
        10: ("OK", D("6999.99")),
    }
    posted = ledger.postings(replayed)
    ids = {r["seq"]: r["transaction_id"] for r in posted.collect()}
    assert ids == {1: 1001, 3: 1002, 4: 1003, 5: 1004}
    assert [r["transaction_id"] for r in ledger.fraud_transactions(posted).collect()] == [1004]
    preview = {r["transaction_id"]: r["preview_amount"] for r in ledger.cashback_preview(posted).collect()}
    assert preview == {1001: D("-3900.00"), 1002: D("50100.00"), 1003: D("-900.00"), 1004: D("-49900.01")}
    closing = {r["account_no"]: (r["postings"], r["closing_balance"]) for r in ledger.closing_balances(accts, posted).collect()}
    assert closing == {101: (2, D("0.00")), 102: (2, D("6999.99"))}
    history = sorted((r["account_no"], r["line_no"], r["type"], r["amount"]) for r in ledger.transaction_history(posted).collect())
    assert history[:2] == [(101, 1, "Withdrawal", D("4000.00")), (101, 2, "Withdrawal", D("1000.00"))]
    levels = {r["seq"]: r["level"] for r in ledger.audit_events(replayed).collect()}
    assert levels == {1: "INFO", 2: "WARNING", 3: "INFO", 4: "INFO", 5: "INFO", 8: "ERROR", 9: "ERROR", 10: "INFO"}
    inquiry = ledger.balance_inquiries(replayed).collect()
    assert [(r["seq"], r["name"], r["balance"]) for r in inquiry] == [(10, "Ben", D("6999.99"))]


def test_golden_payments(spark):
    accts = accounts(spark, [(1, "Rahul", "25000"), (2, "Amit", "8000"), (3, "Neha", "500"), (4, "Riya", "15000")])
    reqs = requests(spark, [
        (1, "1", "PAYMENT", "3000", "NEFT"),
        (2, "2", "PAYMENT", "1500", "gpay "),
        (3, "1", "PAYMENT", "4000", "CREDIT CARD"),
        (4, "3", "PAYMENT", "1000", "DEBIT CARD"),
        (5, "4", "PAYMENT", "2000", "WALLET"),
        (6, "4", "DEPOSIT", "99999", None),
    ])
    got = {r["seq"]: (r["method"], r["status"], r["balance_after"]) for r in ledger.settle_payments(accts, reqs).collect()}
    assert got == {
        1: ("NEFT", "OK", D("22000.00")),
        2: ("GPAY", "OK", D("6500.00")),
        3: ("CREDIT CARD", "OK", D("18000.00")),
        4: ("DEBIT CARD", "INSUFFICIENT_BALANCE", D("500.00")),
        5: ("WALLET", "OK", D("13000.00")),
    }


def sequential_model(accounts_rows, request_rows):
    """The ledger as a plain loop in arrival order, in integer cents."""
    balances = {r["account_no"]: int(r["opening_balance"] * 100) for r in accounts_rows}
    out = {}
    for r in sorted(request_rows, key=lambda r: r["seq"]):
        text = (r["account_no_text"] or "").strip(" ")
        if not re.fullmatch(r"[0-9]+", text):
            out[r["seq"]] = ("INVALID_INPUT", None)
            continue
        acct = int(text)
        if acct not in balances:
            out[r["seq"]] = ("CUSTOMER_NOT_FOUND", None)
            continue
        kind, amount_text = r["kind"], (r["amount_text"] or "").strip(" ") if r["amount_text"] is not None else None
        if kind == "BALANCE":
            status = "OK"
        elif kind not in ("DEPOSIT", "WITHDRAW", "PAYMENT") or amount_text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", amount_text):
            status = "INVALID_INPUT"
        else:
            cents = int((D(amount_text) * 100).to_integral_value())
            if cents <= 0:
                status = "INVALID_AMOUNT"
            elif kind == "DEPOSIT":
                balances[acct] += cents
                status = "OK"
            elif cents > balances[acct]:
                status = "INSUFFICIENT_BALANCE"
            else:
                balances[acct] -= cents
                status = "OK"
        out[r["seq"]] = (status, D(balances[acct]) / 100)
    return out


def test_replay_matches_sequential_model(spark, small_dir):
    accts = read_table(spark, small_dir, "bank_accounts")
    reqs = read_table(spark, small_dir, "bank_requests")
    expected = sequential_model(accts.collect(), reqs.collect())
    replayed = ledger.replay(accts, reqs)
    got = {r["seq"]: (r["status"], r["balance_after"]) for r in ledger.outcomes(replayed).collect()}
    assert got == expected
    assert {s for s, _ in got.values()} == {"OK", "INSUFFICIENT_BALANCE", "INVALID_INPUT", "INVALID_AMOUNT", "CUSTOMER_NOT_FOUND"}
    posted = ledger.postings(replayed).collect()
    ids = sorted((r["seq"], r["transaction_id"]) for r in posted)
    assert [i for _, i in ids] == list(range(1001, 1001 + len(ids)))
    assert all(r["balance"] >= 0 or r["signed_amount"] > 0 for r in posted if r["kind"] != "DEPOSIT")


def test_gapless_ids_across_many_buckets(spark):
    df = spark.createDataFrame([(s,) for s in range(0, 5000, 7)], "seq bigint")
    got = sorted((r["seq"], r["tid"]) for r in ledger.gapless_ids(df, "seq", 1, "tid", width=64).collect())
    assert [t for _, t in got] == list(range(1, len(got) + 1))


def test_open_accounts_first_valid_application_wins(spark):
    accts = accounts(spark, [(101, "Asha", "10")])
    apps = spark.createDataFrame([
        (1, 101, "Dup", "5", T0), (2, 200, "Bad", "abc", T0), (3, 200, "First", " -50 ", T0),
        (4, 200, "Second", "70", T0), (5, None, "NoNumber", "1", T0), (6, 300, "Fine", "12.5", T0),
    ], "seq bigint, account_no bigint, name string, opening_balance_text string, applied_at timestamp")
    got = {r["seq"]: (r["status"], r["opening_balance"]) for r in ledger.open_accounts(accts, apps).collect()}
    assert got == {1: ("DUPLICATE_ACCOUNT", D("5.00")), 2: ("INVALID_INPUT", None), 3: ("OPENED", D("-50.00")),
                   4: ("DUPLICATE_ACCOUNT", D("70.00")), 5: ("INVALID_INPUT", D("1.00")), 6: ("OPENED", D("12.50"))}
