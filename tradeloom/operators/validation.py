"""Validation of broker trades before any gains processing.

Each rule is a native boolean column. ``validate_trades`` evaluates all of
them in one projection, adds the duplicate and investor-master checks (one
shuffle by trade_id, and a join to the investor ids that is broadcast only
when the master is checked to be small) and splits rows into accepted and
rejected with every failing reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.identifiers import is_valid_isin, normalized_side
from tradeloom.functions.parsing import parse_iso_date
from tradeloom.session import bring_together

DEFAULT_AS_OF = dt.date(2026, 12, 31)

TRADE_COLUMNS = [
    "ingest_seq", "trade_id", "investor_id", "trade_date", "settlement_date", "isin", "security",
    "side", "quantity", "price", "broker", "pan", "file_name", "received_at",
]

# Reason codes of rejected trades.
DUPLICATE_TRADE = "DUPLICATE_TRADE"
BAD_SIDE = "BAD_SIDE"
BAD_QUANTITY = "BAD_QUANTITY"
BAD_PRICE = "BAD_PRICE"
BAD_TRADE_DATE = "BAD_TRADE_DATE"
FUTURE_TRADE_DATE = "FUTURE_TRADE_DATE"
BAD_SETTLEMENT_DATE = "BAD_SETTLEMENT_DATE"
BAD_ISIN = "BAD_ISIN"
MISSING_PAN = "MISSING_PAN"
UNKNOWN_INVESTOR = "UNKNOWN_INVESTOR"


def quantity_ok(quantity: Column) -> Column:
    return F.coalesce(quantity > 0, F.lit(False))


def price_ok(price: Column) -> Column:
    return F.coalesce(price >= 0, F.lit(False))


def trade_date_ok(trade_date_text: Column) -> Column:
    return parse_iso_date(trade_date_text).isNotNull()


def not_future(trade_date_text: Column, as_of) -> Column:
    """NULL when the date does not parse, else whether it is on or before ``as_of``."""
    return parse_iso_date(trade_date_text) <= F.lit(as_of).cast("date")


def settlement_ok(settlement_text: Column, trade_date_text: Column) -> Column:
    settle = parse_iso_date(settlement_text)
    trade = parse_iso_date(trade_date_text)
    return settle.isNotNull() & F.coalesce(settle >= trade, F.lit(True))


def pan_ok(pan: Column) -> Column:
    return F.coalesce(F.trim(pan) != "", F.lit(False))


def with_first_arrival(trades: DataFrame) -> DataFrame:
    """Adds ``first_arrival``: no earlier ingest_seq carries the same trade_id."""
    w = Window.partitionBy("trade_id")
    return trades.withColumn("first_arrival", F.col("ingest_seq") == F.min("ingest_seq").over(w))


def with_known_investor(trades: DataFrame, investors: DataFrame) -> DataFrame:
    """Adds ``known_investor``: investor_id equals an investor master id exactly."""
    ids = investors.select("investor_id").distinct().withColumn("_known", F.lit(True))
    joined = trades.join(ids, "investor_id", "left")
    return joined.withColumn("known_investor", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def _typed(trades: DataFrame, as_of, no_settlement: Column | None = None) -> DataFrame:
    """Trades with their typed fields and ``row_reasons``, the rules that each row fails by itself.

    Worked out before rows are moved for the other checks, so that jobs which
    need no more than the typed fields do not carry the texts along.
    """
    # Parsed in a step of their own, so that the rules and the typed fields share one parse of each text.
    parsed = trades.select(
        *TRADE_COLUMNS,
        parse_iso_date("trade_date").alias("trade_day"),
        parse_iso_date("settlement_date").alias("settlement_day"),
        normalized_side("side").alias("side_code"),
        is_valid_isin("isin").alias("isin_ok"),
        pan_ok(F.col("pan")).alias("pan_ok"),
    )
    trade_day, settlement_day = F.col("trade_day"), F.col("settlement_day")
    settled = settlement_day.isNotNull() & F.coalesce(settlement_day >= trade_day, F.lit(True))
    if no_settlement is not None:
        settled = no_settlement | settled
    reasons = [
        F.when(F.col("side_code").isNull(), F.lit(BAD_SIDE)),
        F.when(~quantity_ok(F.col("quantity")), F.lit(BAD_QUANTITY)),
        F.when(~price_ok(F.col("price")), F.lit(BAD_PRICE)),
        F.when(trade_day.isNull(), F.lit(BAD_TRADE_DATE)),
        F.when(trade_day > F.lit(as_of).cast("date"), F.lit(FUTURE_TRADE_DATE)),
        F.when(~settled, F.lit(BAD_SETTLEMENT_DATE)),
        F.when(~F.col("isin_ok"), F.lit(BAD_ISIN)),
        F.when(~F.col("pan_ok"), F.lit(MISSING_PAN)),
    ]
    return parsed.withColumn("row_reasons", _given(reasons)).drop("isin_ok", "pan_ok")


def _given(reasons: list[Column]) -> Column:
    """The reasons that are not null. Most rows have none, and only the others need an array to be searched."""
    return F.when(F.coalesce(*reasons).isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*reasons)))


def _with_reasons(checked: DataFrame, duplicate: Column | None) -> DataFrame:
    others = [F.when(~F.col("known_investor"), F.lit(UNKNOWN_INVESTOR))]
    if duplicate is not None:
        others.append(F.when(duplicate, F.lit(DUPLICATE_TRADE)))
    reasons = F.sort_array(F.concat("row_reasons", _given(others))).alias("reasons")
    return checked.select(*TRADE_COLUMNS, "trade_day", "settlement_day", "side_code", reasons).withColumn("accepted", F.size("reasons") == 0)


def _check_schema(trades: DataFrame) -> None:
    missing = [c for c in TRADE_COLUMNS if c not in trades.columns]
    if missing:
        raise ValueError(f"trades input lacks columns {missing}")


def validate_trades(trades: DataFrame, investors: DataFrame, as_of=DEFAULT_AS_OF, no_settlement: Column | None = None) -> DataFrame:
    """Every trades row with ``accepted``, sorted ``reasons`` and typed fields.

    Typed fields: ``trade_day`` and ``settlement_day`` (dates) and
    ``side_code`` (BUY or SELL); they are NULL where the text does not parse.
    ``no_settlement`` marks rows of feeds that carry no settlement date; that
    rule does not apply to them.
    """
    _check_schema(trades)
    typed = bring_together(_typed(trades, as_of, no_settlement), trades.count(), "trade_id")
    checked = with_known_investor(with_first_arrival(typed), investors)
    return _with_reasons(checked, ~F.col("first_arrival"))


def validate_row_rules(trades: DataFrame, investors: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``validate_trades`` without the duplicate check: every rule that needs only the row
    and the investor master, so it also runs on a stream."""
    _check_schema(trades)
    return _with_reasons(with_known_investor(_typed(trades, as_of), investors), None)


def accepted_trades(validated: DataFrame) -> DataFrame:
    """Accepted rows with trade_date as a date and side as BUY or SELL."""
    return validated.where("accepted").select(
        "ingest_seq", "trade_id", "investor_id",
        F.col("trade_day").alias("trade_date"),
        F.col("settlement_day").alias("settlement_date"),
        "isin", "security", F.col("side_code").alias("side"),
        "quantity", "price", "broker", "pan", "file_name", "received_at",
    )


def validation_outcome(validated: DataFrame) -> DataFrame:
    return validated.select("ingest_seq", "trade_id", "accepted", "reasons")


def check(trades: DataFrame, passed: Column) -> DataFrame:
    """One row per trade: ingest_seq and whether it passed."""
    return trades.select("ingest_seq", passed.alias("passed"))


def check_quantity(trades: DataFrame) -> DataFrame:
    return check(trades, quantity_ok(F.col("quantity")))


def check_price(trades: DataFrame) -> DataFrame:
    return check(trades, price_ok(F.col("price")))


def check_trade_date(trades: DataFrame) -> DataFrame:
    return check(trades, trade_date_ok(F.col("trade_date")))


def check_future_date(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Only rows whose trade date parses; passed when on or before ``as_of``."""
    return check(trades.where(trade_date_ok(F.col("trade_date"))), not_future(F.col("trade_date"), as_of))


def check_settlement_date(trades: DataFrame) -> DataFrame:
    return check(trades, settlement_ok(F.col("settlement_date"), F.col("trade_date")))


def check_isin(trades: DataFrame) -> DataFrame:
    return check(trades, is_valid_isin("isin"))


def check_pan(trades: DataFrame) -> DataFrame:
    return check(trades, pan_ok(F.col("pan")))


def check_investor(trades: DataFrame, investors: DataFrame) -> DataFrame:
    return check(with_known_investor(trades.select("ingest_seq", "investor_id"), investors), F.col("known_investor"))


def duplicate_trade_ids(trades: DataFrame) -> DataFrame:
    """Keeps the first arrival of each trade_id; later arrivals fail whatever their content."""
    return with_first_arrival(trades.select("ingest_seq", "trade_id")).select(
        "ingest_seq", "trade_id", F.col("first_arrival").alias("passed")
    )
