"""Product sales jobs over a data folder holding ``product_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import sales
from tradeloom.session import new_run_dir
from tradeloom.sources.sinks import deliver_csv
from tradeloom.sources.tables import read_table

HEADER = {"sale_id": "ID", "product": "Product", "amount": "Amount"}


def sales_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the sales as CSV files, check what arrived, and preview its first and last rows."""
    table = read_table(spark, data_dir, "product_sales").select(*HEADER)
    return sales.head_and_tail(deliver_csv(table, f"{new_run_dir(spark, 'sales')}/product_sales", HEADER), "sale_id")


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.totals_by_product(read_table(spark, data_dir, "product_sales"))


PRODUCT_SALES_TOTALS_SQL = """
SELECT lower(trim(product)) AS product, count(*) FILTER (WHERE coalesce(amount, 0) >= 0) AS sales,
       count(*) FILTER (WHERE amount < 0) AS returns, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_amount
FROM product_sales GROUP BY lower(trim(product))
"""
