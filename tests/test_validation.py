"""Trade validation rules, each accepting and rejecting rows."""

import datetime as dt

from tradeloom.functions.identifiers import is_valid_isin
from tradeloom.operators import validation

TRADE_SCHEMA = ("ingest_seq bigint, trade_id bigint, investor_id string, trade_date string, settlement_date string, "
                "isin string, security string, side string, quantity bigint, price decimal(18,2), broker string, "
                "pan string, file_name string, received_at timestamp")


def luhn_isin(body: str) -> str:
    """Append the check digit to an 11-character ISIN body."""
    digits = "".join(str(int(ch, 36)) for ch in body)
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 == 0 else 1)
        total += n - 9 if n > 9 else n
    return body + str((10 - total % 10) % 10)


GOOD_ISIN = luhn_isin("QZE0102Q030")


def trade(seq, trade_id, **kw):
    base = dict(investor_id="INV1", trade_date="2025-01-02", settlement_date="2025-01-03", isin=GOOD_ISIN,
                security="SYM", side="BUY", quantity=100, price=10, broker="B", pan="ABCDE1234F",
                file_name="f.csv", received_at=dt.datetime(2025, 1, 2, 18))
    base.update(kw)
    from decimal import Decimal

    return (seq, trade_id, base["investor_id"], base["trade_date"], base["settlement_date"], base["isin"],
            base["security"], base["side"], base["quantity"],
            None if base["price"] is None else Decimal(str(base["price"])), base["broker"], base["pan"],
            base["file_name"], base["received_at"])


def test_isin_check_digit(spark):
    samples = [(GOOD_ISIN,), (GOOD_ISIN[:-1] + str((int(GOOD_ISIN[-1]) + 1) % 10),), (GOOD_ISIN.lower(),), (None,),
               (" " + GOOD_ISIN,), ("US0378331005",), ("INE009A01021",), ("INE009A01022",)]
    df = spark.createDataFrame(samples, "isin string")
    got = [r[0] for r in df.select(is_valid_isin("isin")).collect()]
    assert got == [True, False, False, False, False, True, True, False]


def test_every_rule_accepts_and_rejects(spark):
    investors = spark.createDataFrame([("INV1",)], "investor_id string")
    df = spark.createDataFrame([
        trade(1, 1001),
        trade(2, 1001),
        trade(3, 1002, quantity=0, price=-1, side=" sell ", trade_date="2026-15-99"),
        trade(4, 1003, quantity=-100, price=0, side="B", trade_date="2027-01-05", settlement_date="2027-01-06"),
        trade(5, 1004, quantity=None, price=None, settlement_date="2025-01-01", isin="qze0102q0307", pan="  "),
        trade(6, 1005, investor_id="INV9", settlement_date="T+1", pan=None, trade_date="03/07/2025"),
    ], TRADE_SCHEMA)
    got = {r["ingest_seq"]: r["reasons"] for r in validation.validation_outcome(validation.validate_trades(df, investors)).collect()}
    assert got == {
        1: [],
        2: ["DUPLICATE_TRADE"],
        3: ["BAD_PRICE", "BAD_QUANTITY", "BAD_TRADE_DATE"],
        4: ["BAD_QUANTITY", "BAD_SIDE", "FUTURE_TRADE_DATE"],
        5: ["BAD_ISIN", "BAD_PRICE", "BAD_QUANTITY", "BAD_SETTLEMENT_DATE", "MISSING_PAN"],
        6: ["BAD_SETTLEMENT_DATE", "BAD_TRADE_DATE", "MISSING_PAN", "UNKNOWN_INVESTOR"],
    }
    future = {r["ingest_seq"]: r["passed"] for r in validation.check_future_date(df).collect()}
    assert future == {1: True, 2: True, 4: False, 5: True}
    accepted = validation.accepted_trades(validation.validate_trades(df, investors)).collect()
    assert [(r["trade_id"], r["side"], r["trade_date"]) for r in accepted] == [(1001, "BUY", dt.date(2025, 1, 2))]


def test_duplicates_keep_first_arrival_whatever_the_content(spark):
    df = spark.createDataFrame([trade(3, 1001), trade(1, 1001, quantity=5), trade(2, 1002)], TRADE_SCHEMA)
    got = {r["ingest_seq"]: r["passed"] for r in validation.duplicate_trade_ids(df).collect()}
    assert got == {1: True, 2: True, 3: False}
