"""Checks on security and trade identifiers, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an ISIN: country letters, nine letters or digits, one check digit.
ISIN_SHAPE = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def isin_digits(c: str | Column) -> Column:
    """The ISIN's twelve characters with every letter replaced by its value (A=10 ... Z=35)."""
    col = F.col(c) if isinstance(c, str) else c
    chars = [F.substring(col, k, 1) for k in range(1, 13)]
    return F.concat(*[F.when(ch >= "A", (F.ascii(ch) - 55).cast("string")).otherwise(ch) for ch in chars])


def is_valid_isin(c: str | Column) -> Column:
    """True when the untrimmed, case-sensitive ISIN has the right shape and check digit.

    The check digit makes the Luhn sum of the expanded digit string a
    multiple of ten. NULL and lower-case values are invalid.
    """
    col = F.col(c) if isinstance(c, str) else c
    shaped = F.coalesce(col.rlike(ISIN_SHAPE), F.lit(False))
    return F.when(shaped, F.call_function("luhn_check", isin_digits(col))).otherwise(F.lit(False))


def normalized_side(c: str | Column) -> Column:
    """BUY or SELL from a side trimmed and upper-cased, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.upper(F.trim(col))
    return F.when(s.isin("BUY", "SELL"), s)
