"""Product sales: totals per product, and the first and last rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.parsing import WIDE_MONEY


def totals_by_product(sales: DataFrame) -> DataFrame:
    """Sales, returns and net amount per product; names count alike in any case and without outer spaces.

    Returns are negative amounts. Sales without a product have a row of their
    own with a null product; sales without an amount count as sales of nothing.
    """
    amount = F.coalesce("amount", F.lit(0))
    return sales.groupBy(F.lower(F.trim("product")).alias("product")).agg(
        F.count(F.when(amount >= 0, 1)).alias("sales"), F.count(F.when(amount < 0, 1)).alias("returns"),
        F.sum(amount).cast(WIDE_MONEY).alias("net_amount"))


def head_and_tail(table: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The first and the last ``n`` rows by ``order_by``, both in that order: part (HEAD or TAIL), position and all columns.

    Each task keeps its own first and last rows, and only those are merged.
    """
    def numbered(part: str, first: DataFrame) -> DataFrame:
        return first.select(F.lit(part).alias("part"), F.row_number().over(Window.orderBy(order_by)).alias("position"), *table.columns)

    return numbered("HEAD", table.orderBy(order_by).limit(n)).unionByName(numbered("TAIL", table.orderBy(F.desc(order_by)).limit(n)))
