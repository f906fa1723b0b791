"""Stock ETL jobs over a data folder holding ``price_bars``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that load
tables write them into a fresh folder under the session's shared folder and
return what they read back, so the returned plan starts at the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import market
from tradeloom.session import new_run_dir
from tradeloom.sources.sinks import append_table, idempotent_append
from tradeloom.sources.tables import read_table

log = logging.getLogger(__name__)


def stock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded stock table: one enriched row per distinct parsed bar_id."""
    return market.stock_etl(read_table(spark, data_dir, "price_bars")).dropDuplicates(["trade_id"])


def load_stock_table(spark: SparkSession, bars: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append every parsed bar to the stock table and quarantine the rest.

    Extracted and loaded counts are logged; both come from Parquet footers
    (the delivered bars and the written tables), so they cost no extra pass
    over the data. Returns the table read back.
    """
    append_table(market.stock_etl(bars), table_path)
    append_table(market.bar_quarantine(bars), quarantine_path)
    table = spark.read.parquet(table_path)
    log.info("stock ETL: extracted %d records, loaded %d, quarantined %d",
             bars.count(), table.count(), spark.read.parquet(quarantine_path).count())
    return table


def stock_etl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stock_etl_load")
    bars = read_table(spark, data_dir, "price_bars")
    return load_stock_table(spark, bars, f"{run}/stock_table", f"{run}/bar_quarantine").select(*market.STOCK_COLUMNS)


def stock_etl_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock table twice with the keyed, retrying loader; the second run adds nothing."""
    run = new_run_dir(spark, "stock_etl_rerun")
    target = f"{run}/stock_table"
    enriched = market.stock_etl(read_table(spark, data_dir, "price_bars"))
    for _ in range(2):
        idempotent_append(enriched, target, ["trade_id"])
    return spark.read.parquet(target).select(*market.STOCK_COLUMNS)


def stock_bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.bar_quarantine(read_table(spark, data_dir, "price_bars"))


def stock_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.preview(stock_table(spark, data_dir), ["trade_date", "trade_id"], 10)


def top_return_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_return_bars(stock_table(spark, data_dir), 10)


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_daily_summary(stock_table(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their own names),
# kept as an independent statement of what the stock jobs return.

PARSED_BARS_SQL = """
WITH raw AS (
    SELECT bar_id, company, sector, trim(trade_date) AS d, trim(open_price) AS o, trim(close_price) AS c,
           trim(volume) AS v
    FROM price_bars
), ok AS (
    SELECT bar_id, company, sector,
           CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS trade_date,
           CAST(o AS DECIMAL(30,12)) AS o, CAST(c AS DECIMAL(30,12)) AS c, CAST(v AS BIGINT) AS volume
    FROM raw
    WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(o, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(c, '-?[0-9]+(\\.[0-9]+)?')
      AND regexp_full_match(v, '[0-9]+')
), cents AS (
    SELECT *, CAST(round((c - o) * 1000000) AS HUGEINT) AS dd, CAST(round(o * 1000000) AS HUGEINT) AS oo FROM ok
)
SELECT bar_id AS trade_id, company, sector, trade_date,
       CAST(round(o, 2) AS DECIMAL(18,2)) AS open_price,
       CAST(round(c, 2) AS DECIMAL(18,2)) AS close_price,
       volume,
       CAST(round(c - o, 2) AS DECIMAL(18,2)) AS price_change,
       CASE WHEN oo = 0 THEN NULL
            ELSE CAST(sign(dd) * sign(oo) * ((abs(dd) * 20000 + abs(oo)) // (2 * abs(oo))) AS DECIMAL(38,0)) / 100
       END::DECIMAL(18,2) AS return_percentage,
       CASE WHEN volume > 100000 THEN 'HIGH' ELSE 'NORMAL' END AS volume_category
FROM cents
"""

STOCK_ETL_LOAD_SQL = PARSED_BARS_SQL

STOCK_TABLE_SQL = f"SELECT DISTINCT * FROM ({PARSED_BARS_SQL})"

STOCK_BAR_QUARANTINE_SQL = """
WITH r AS (
    SELECT bar_id, list_sort(list_filter([
        CASE WHEN NOT (regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(trim(trade_date), '%Y-%m-%d') IS NOT NULL) THEN 'BAD_DATE' END,
        CASE WHEN NOT regexp_full_match(trim(open_price), '-?[0-9]+(\\.[0-9]+)?') THEN 'BAD_OPEN' END,
        CASE WHEN NOT regexp_full_match(trim(close_price), '-?[0-9]+(\\.[0-9]+)?') THEN 'BAD_CLOSE' END,
        CASE WHEN volume IS NULL OR NOT regexp_full_match(trim(volume), '[0-9]+') THEN 'BAD_VOLUME' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM price_bars
)
SELECT bar_id, reasons FROM r WHERE len(reasons) > 0
"""

SECTOR_DAILY_SUMMARY_SQL = f"""
SELECT sector, trade_date, count(*) AS bars,
       count(*) FILTER (WHERE volume_category = 'HIGH') AS high_volume_bars,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       avg(CAST(return_percentage AS DOUBLE)) AS avg_return
FROM ({STOCK_TABLE_SQL}) GROUP BY sector, trade_date
"""

STOCK_TABLE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trade_date, trade_id) AS INT) AS row_number, *
FROM ({STOCK_TABLE_SQL}) ORDER BY trade_date, trade_id LIMIT 10
"""

TOP_RETURN_BARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY return_percentage DESC, trade_id) AS INT) AS rank,
       trade_id, company, trade_date, return_percentage
FROM ({STOCK_TABLE_SQL}) WHERE return_percentage IS NOT NULL
ORDER BY return_percentage DESC, trade_id LIMIT 10
"""


def stock_table_jdbc_round_trip(spark: SparkSession, data_dir: str, url: str, table: str,
                                properties: dict[str, str], partitions: int = 8) -> DataFrame:
    """Load the stock table into a database over JDBC and read it back in parallel.

    Connection settings come from the caller. The target table is created
    when absent; rows whose trade_id the table already holds are not written
    again, so reruns add nothing. Inserts are batched, and the read-back
    splits the trade_id range over ``partitions`` queries.
    """
    from tradeloom.sources.sinks import jdbc_idempotent_append, jdbc_scan

    rows = stock_table(spark, data_dir)
    jdbc_idempotent_append(rows, url, table, properties, ["trade_id"])
    bounds = rows.agg(F.min("trade_id"), F.max("trade_id")).first()
    return jdbc_scan(spark, url, table, properties, "trade_id", int(bounds[0] or 0), int(bounds[1] or 0) + 1, partitions)
