"""Column expressions that parse raw feed text into typed values.

Every helper returns a native Spark ``Column`` so parsing stays inside
whole-stage code generation; nothing here evaluates rows in Python.
Feeds deliver numbers and dates as text, so each parser has a matching
``is_*`` predicate that tells a missing value (NULL) from a present but
unparsable one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"

# Text shapes accepted by the parsers below.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DIGITS = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def is_plain_decimal(c: str | Column) -> Column:
    """True when the trimmed text is an optional minus, digits and optional fraction."""
    return F.coalesce(trimmed(c).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_plain_decimal(c: str | Column, dtype: str = "decimal(30,12)") -> Column:
    """Exact value of a plain decimal, NULL for anything else."""
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def is_money_text(c: str | Column) -> Column:
    """True for a plain decimal with at most two fraction digits."""
    return F.coalesce(trimmed(c).rlike(MONEY_TEXT), F.lit(False))


def parse_money(c: str | Column) -> Column:
    """Money from text: a plain decimal with at most two decimals, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(MONEY_TEXT), t.try_cast(MONEY))


def parse_digits(c: str | Column) -> Column:
    """A non-negative whole number written with digits only, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def parse_iso_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd (after trimming), else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_label_date(c: str | Column) -> Column:
    """Ledger date labels such as 4-Mar-2026 or 04-MAR-2026, else NULL."""
    t = F.initcap(F.lower(trimmed(c)))
    return F.try_to_date(t, "d-MMM-yyyy")


def round_half_up(c: str | Column, places: int) -> Column:
    """Decimal rounding away from zero on ties (BigDecimal HALF_UP)."""
    return F.round(_col(c), places)


def ratio_half_up(num: Column, den: Column, places: int, scale: int) -> Column:
    """round_half_up(num / den, places) computed exactly.

    ``num`` and ``den`` are decimals with at most ``scale`` fraction digits.
    Spark's decimal division keeps only a few fraction digits before a later
    rounding, which can round twice; this form works on the unscaled integers
    instead: ``q = (2 * |n| * 10^places + |d|) div (2 * |d|)``. NULL when
    ``den`` is 0.
    """
    factor = F.lit(10**scale).cast("decimal(38,0)")
    n = (num * factor).cast("decimal(38,0)")
    d = (den * factor).cast("decimal(38,0)")
    top = (F.abs(n) * F.lit(2 * 10**places) + F.abs(d)).cast("decimal(38,0)")
    q = F.call_function("div", top, (F.abs(d) * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(10**places)
    return F.when(d != 0, value.cast(f"decimal(38,{places})"))
