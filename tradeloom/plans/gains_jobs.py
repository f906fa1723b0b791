"""FIFO, capital gains and tax jobs over a data folder.

The folder holds ``trades``, ``investors``, ``opening_holdings``,
``tax_rules`` and ``price_bars``. Accepted trades come from the trade
validation; jobs that use them more than once write them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import lots, market, tax, validation
from tradeloom.plans.trade_jobs import ACCEPTED_SQL, accepted
from tradeloom.session import cut_lineage, new_run_dir
from tradeloom.sources.bucketed import BucketedTable
from tradeloom.sources.tables import read_table

AS_OF = validation.DEFAULT_AS_OF


def accepted_table(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """What matching needs of accepted trades, and ``more`` columns, written once to the shared folder: FIFO reads them more than once."""
    return cut_lineage(accepted(spark, data_dir).select(*lots.KEYS, "trade_id", "trade_date", "side", "quantity", "price", *more))


def fifo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.fifo_matches(accepted_table(spark, data_dir))


def unmatched_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.unmatched_sells(accepted_table(spark, data_dir))


def fifo_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.fifo_open_lots(accepted_table(spark, data_dir))


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.realized_gains(lots.fifo_matches(accepted_table(spark, data_dir)))


def _tax(spark: SparkSession, data_dir: str, gains: DataFrame) -> DataFrame:
    return tax.tax_computation(gains, read_table(spark, data_dir, "tax_rules"))


def tax_computation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tax(spark, data_dir, tax.realized_gains(lots.fifo_matches(accepted_table(spark, data_dir))))


def tax_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation, FIFO, gains, tax and the per-year report, as one plan."""
    return tax.tax_report(_tax(spark, data_dir, tax.realized_gains(lots.fifo_matches(accepted_table(spark, data_dir)))))


def tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax report, loaded into the reporting store and read back."""
    report = tax_report_frame(spark, data_dir)
    path = f"{new_run_dir(spark, 'reports')}/tax_report"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def investor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per investor, written for distribution and read back."""
    trades = accepted_table(spark, data_dir)
    # The statements and the tax report need sums only, so the single gains are not kept.
    gains = cut_lineage(tax.summed_gains(tax.realized_gains(lots.fifo_matches(trades))))
    report = tax.tax_report(_tax(spark, data_dir, gains))
    statements = tax.investor_statements(
        read_table(spark, data_dir, "investors"), lots.fifo_open_lots(trades), gains, report
    )
    path = f"{new_run_dir(spark, 'statements')}/investor_statements"
    statements.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unrealized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = market.latest_close(read_table(spark, data_dir, "price_bars"), AS_OF)
    return tax.unrealized_gains(lots.fifo_open_lots(accepted_table(spark, data_dir)), closes)


def carry_holdings_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.carry_fifo_matches(read_table(spark, data_dir, "opening_holdings"), accepted_table(spark, data_dir))


HOLDINGS_COLUMNS = ["lot_source", "lot_id", "investor_id", "isin", "acquired", "quantity", "total_cost"]
# Folders of the holdings table. More of them make a merge more selective, but its files smaller.
HOLDINGS_BUCKETS = 32


def holdings_table(opening: DataFrame) -> DataFrame:
    """The holdings table as carried lots: source LOT, keyed by lot_id."""
    return opening.select(
        F.lit("LOT").alias("lot_source"), "lot_id", "investor_id", "isin", "acquired",
        F.col("quantity").cast("decimal(18,4)").alias("quantity"), F.col("total_cost").cast("decimal(18,2)").alias("total_cost"),
    ).where(F.col("quantity") > 0)


def apply_run(target: DataFrame, considered: DataFrame) -> DataFrame:
    """Holdings after merging one run: consumed lots shrink or go, new open buys are inserted.

    ``considered`` has all lots and buys of the run with the shares left of them.
    """
    return lots.merge_holdings(target.select(*HOLDINGS_COLUMNS), considered.where(F.col("quantity") > 0), considered)


def merge_run(table: BucketedTable, opening: DataFrame, trades: DataFrame, times: int = 1) -> list[int]:
    """Merge one run into the stored holdings, ``times`` times over, and return the buckets that the last merge changed.

    Lots of investors without trades stay as they are, so only the buckets of
    those who traded are read and matched, and only changed ones are written.
    The run is matched once, however often it is merged.
    """
    buckets = table.buckets_of(trades)
    considered = cut_lineage(lots.carry_open_lots(opening.where(table.bucket().isin(buckets)), trades, sold_out=True).select(*HOLDINGS_COLUMNS))
    changed = []
    for _ in range(times):
        changed = table.replace(buckets, apply_run(table.read(buckets), considered))
    return changed


def holdings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run into the holdings table twice; the second merge must change nothing."""
    opening = read_table(spark, data_dir, "opening_holdings")
    trades = accepted_table(spark, data_dir)
    first = holdings_table(opening)
    table = BucketedTable(spark, f"{new_run_dir(spark, 'holdings')}/holdings", first.schema, "investor_id", HOLDINGS_BUCKETS)
    table.create(first)
    if again := merge_run(table, opening, trades, times=2):
        raise RuntimeError(f"merging the same run again changed buckets {again} of {table.path}")
    return table.read()


# FIFO and tax in DuckDB SQL. The matching is written as a join of buy and
# sell intervals on the axis of bought shares, which states the same result
# as the sweep the jobs run.

FIFO_POSITIONS_SQL = f"""
WITH a AS (SELECT investor_id, isin, trade_id, trade_date, side, quantity, price FROM ({ACCEPTED_SQL})),
w AS (
    SELECT *, sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) OVER k AS b,
              sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) OVER k AS s
    FROM a WINDOW k AS (PARTITION BY investor_id, isin ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING)
), u AS (
    SELECT *, s - greatest(0, max(s - b) OVER k) AS e
    FROM w WINDOW k AS (PARTITION BY investor_id, isin ORDER BY trade_date, trade_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, coalesce(lag(e) OVER (PARTITION BY investor_id, isin ORDER BY trade_date, trade_id), 0) AS e_prev,
       max(e) OVER (PARTITION BY investor_id, isin) AS e_total
FROM u
"""

FIFO_MATCHES_SQL = f"""
WITH p AS ({FIFO_POSITIONS_SQL}),
buys AS (SELECT *, b - quantity AS lo, b AS hi FROM p WHERE side = 'BUY'),
sells AS (SELECT *, e_prev AS lo, e AS hi FROM p WHERE side = 'SELL' AND e > e_prev)
SELECT x.trade_id AS buy_trade_id, y.trade_id AS sell_trade_id, x.investor_id, x.isin,
       x.trade_date AS buy_date, y.trade_date AS sell_date,
       CAST(least(x.hi, y.hi) - greatest(x.lo, y.lo) AS BIGINT) AS quantity,
       CAST((least(x.hi, y.hi) - greatest(x.lo, y.lo)) * x.price AS DECIMAL(38,2)) AS cost,
       CAST((least(x.hi, y.hi) - greatest(x.lo, y.lo)) * y.price AS DECIMAL(38,2)) AS proceeds
FROM buys x JOIN sells y ON x.investor_id = y.investor_id AND x.isin = y.isin AND x.lo < y.hi AND y.lo < x.hi
"""

UNMATCHED_SELLS_SQL = f"""
SELECT trade_id AS sell_trade_id, investor_id, isin, trade_date AS sell_date, quantity,
       CAST(quantity - (e - e_prev) AS BIGINT) AS unmatched_quantity
FROM ({FIFO_POSITIONS_SQL}) WHERE side = 'SELL' AND quantity > e - e_prev
"""

FIFO_OPEN_LOTS_SQL = f"""
SELECT trade_id AS buy_trade_id, investor_id, isin, trade_date AS acquired,
       CAST(least(quantity, greatest(b - e_total, 0)) AS BIGINT) AS remaining_quantity,
       CAST(least(quantity, greatest(b - e_total, 0)) * price AS DECIMAL(38,2)) AS remaining_cost
FROM ({FIFO_POSITIONS_SQL}) WHERE side = 'BUY' AND least(quantity, greatest(b - e_total, 0)) > 0
"""

REALIZED_GAINS_SQL = f"""
SELECT buy_trade_id, sell_trade_id, investor_id, isin, quantity, CAST(proceeds - cost AS DECIMAL(38,2)) AS gain,
       CASE WHEN sell_date > buy_date + INTERVAL 12 MONTH THEN 'LTCG' ELSE 'STCG' END AS term,
       CAST(CASE WHEN month(sell_date) >= 4 THEN year(sell_date) ELSE year(sell_date) - 1 END AS INT) AS tax_year
FROM ({FIFO_MATCHES_SQL})
"""

TAX_COMPUTATION_SQL = f"""
WITH n AS (
    SELECT investor_id, tax_year, term, CAST(sum(gain) AS DECIMAL(38,2)) AS net_gain
    FROM ({REALIZED_GAINS_SQL}) GROUP BY investor_id, tax_year, term
)
SELECT n.investor_id, n.tax_year, n.term, n.net_gain, r.rate, CAST(r.exemption AS DECIMAL(18,2)) AS exemption,
       CASE WHEN r.exemption IS NOT NULL THEN CAST(greatest(n.net_gain - r.exemption, 0) AS DECIMAL(38,2)) END AS taxable,
       CAST(round(CASE WHEN r.exemption IS NOT NULL THEN greatest(n.net_gain - r.exemption, 0) END * r.rate, 2) AS DECIMAL(38,2)) AS tax
FROM n LEFT JOIN tax_rules r ON r.term = n.term AND n.tax_year BETWEEN r.from_year AND r.to_year
"""

TAX_REPORT_SQL = f"""
SELECT investor_id, tax_year,
       CAST(coalesce(sum(net_gain) FILTER (WHERE term = 'STCG'), 0) AS DECIMAL(38,2)) AS stcg,
       CAST(coalesce(sum(net_gain) FILTER (WHERE term = 'LTCG'), 0) AS DECIMAL(38,2)) AS ltcg,
       CAST(coalesce(sum(coalesce(tax, 0)), 0) AS DECIMAL(38,2)) AS tax_due
FROM ({TAX_COMPUTATION_SQL}) GROUP BY investor_id, tax_year
"""

UNREALIZED_GAINS_SQL = f"""
WITH pos AS (
    SELECT investor_id, isin, CAST(sum(remaining_quantity) AS BIGINT) AS open_quantity,
           CAST(sum(remaining_cost) AS DECIMAL(38,2)) AS open_cost
    FROM ({FIFO_OPEN_LOTS_SQL}) GROUP BY investor_id, isin
), bars AS (
    SELECT isin, bar_id, CAST(try_strptime(trim(trade_date), '%Y-%m-%d') AS DATE) AS d,
           CAST(round(CAST(trim(close_price) AS DECIMAL(30,12)), 2) AS DECIMAL(18,2)) AS close
    FROM price_bars
    WHERE isin IS NOT NULL
      AND regexp_full_match(trim(trade_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(trim(trade_date), '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(open_price), '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(trim(close_price), '-?[0-9]+(\\.[0-9]+)?')
      AND regexp_full_match(trim(volume), '[0-9]+')
), latest AS (
    SELECT isin, close FROM (
        SELECT *, row_number() OVER (PARTITION BY isin ORDER BY d DESC, bar_id DESC) AS r FROM bars WHERE d <= DATE '2026-12-31'
    ) WHERE r = 1
)
SELECT p.investor_id, p.isin, p.open_quantity, p.open_cost, l.close AS last_close,
       CAST(p.open_quantity * l.close AS DECIMAL(38,2)) AS market_value,
       CAST(p.open_quantity * l.close - p.open_cost AS DECIMAL(38,2)) AS unrealized_gain
FROM pos p LEFT JOIN latest l ON l.isin = p.isin
"""

CARRY_HOLDINGS_FIFO_SQL = f"""
WITH ev AS (
    SELECT investor_id, isin, 'TRADE' AS source, 1 AS source_order, trade_id AS id, trade_date AS d, side,
           CAST(quantity AS DECIMAL(38,4)) AS q, CAST(NULL AS DECIMAL(18,2)) AS lot_cost, price
    FROM ({ACCEPTED_SQL})
    UNION ALL
    SELECT investor_id, isin, 'LOT', 0, lot_id, acquired, 'BUY', CAST(quantity AS DECIMAL(38,4)), total_cost, NULL
    FROM opening_holdings
), w AS (
    SELECT *, sum(CASE WHEN side = 'BUY' THEN q ELSE 0 END) OVER k AS b,
              sum(CASE WHEN side = 'SELL' THEN q ELSE 0 END) OVER k AS s
    FROM ev WINDOW k AS (PARTITION BY investor_id, isin ORDER BY d, source_order, id ROWS UNBOUNDED PRECEDING)
), u AS (
    SELECT *, s - greatest(0, max(s - b) OVER k) AS e
    FROM w WINDOW k AS (PARTITION BY investor_id, isin ORDER BY d, source_order, id ROWS UNBOUNDED PRECEDING)
), p AS (
    SELECT *, coalesce(lag(e) OVER (PARTITION BY investor_id, isin ORDER BY d, source_order, id), 0) AS e_prev FROM u
), m AS (
    SELECT x.source AS buy_source, x.id AS buy_id, y.id AS sell_trade_id, x.investor_id, x.isin,
           x.d AS buy_date, y.d AS sell_date, least(x.b, y.e) - greatest(x.b - x.q, y.e_prev) AS qty,
           x.q AS lot_q, x.lot_cost, x.price AS buy_price, y.price AS sell_price
    FROM (SELECT * FROM p WHERE side = 'BUY') x
    JOIN (SELECT * FROM p WHERE side = 'SELL' AND e > e_prev) y
      ON x.investor_id = y.investor_id AND x.isin = y.isin AND x.b - x.q < y.e AND y.e_prev < x.b
)
SELECT buy_source, buy_id, sell_trade_id, investor_id, isin, buy_date, sell_date,
       CAST(qty AS DECIMAL(18,4)) AS quantity,
       CASE WHEN buy_source = 'LOT' THEN CAST(CAST(
                (2 * CAST(round(lot_cost * 100) AS HUGEINT) * CAST(round(qty * 10000) AS HUGEINT) + CAST(round(lot_q * 10000) AS HUGEINT))
                // (2 * CAST(round(lot_q * 10000) AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
            ELSE CAST(qty * buy_price AS DECIMAL(38,2)) END AS cost,
       CAST(qty * sell_price AS DECIMAL(38,2)) AS proceeds
FROM m
"""

HOLDINGS_UPSERT_SQL = f"""
WITH ev AS (
    SELECT investor_id, isin, 'TRADE' AS source, 1 AS source_order, trade_id AS id, trade_date AS d, side,
           CAST(quantity AS DECIMAL(38,4)) AS q, CAST(NULL AS DECIMAL(18,2)) AS lot_cost, price
    FROM ({ACCEPTED_SQL})
    UNION ALL
    SELECT investor_id, isin, 'LOT', 0, lot_id, acquired, 'BUY', CAST(quantity AS DECIMAL(38,4)), total_cost, NULL
    FROM opening_holdings
), w AS (
    SELECT *, sum(CASE WHEN side = 'BUY' THEN q ELSE 0 END) OVER k AS b,
              sum(CASE WHEN side = 'SELL' THEN q ELSE 0 END) OVER k AS s
    FROM ev WINDOW k AS (PARTITION BY investor_id, isin ORDER BY d, source_order, id ROWS UNBOUNDED PRECEDING)
), u AS (
    SELECT *, s - greatest(0, max(s - b) OVER k) AS e
    FROM w WINDOW k AS (PARTITION BY investor_id, isin ORDER BY d, source_order, id ROWS UNBOUNDED PRECEDING)
), r AS (
    SELECT *, least(q, greatest(b - max(e) OVER (PARTITION BY investor_id, isin), 0)) AS remaining FROM u
)
SELECT source AS lot_source, id AS lot_id, investor_id, isin, d AS acquired, CAST(remaining AS DECIMAL(18,4)) AS quantity,
       CASE WHEN source = 'LOT' THEN CAST(CAST(
                (2 * CAST(round(lot_cost * 100) AS HUGEINT) * CAST(round(remaining * 10000) AS HUGEINT) + CAST(round(q * 10000) AS HUGEINT))
                // (2 * CAST(round(q * 10000) AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
            ELSE CAST(remaining * price AS DECIMAL(18,2)) END AS total_cost
FROM r WHERE side = 'BUY' AND remaining > 0
"""

INVESTOR_STATEMENTS_SQL = f"""
WITH o AS (SELECT investor_id, sum(remaining_cost) AS open_cost FROM ({FIFO_OPEN_LOTS_SQL}) GROUP BY investor_id),
g AS (
    SELECT investor_id, sum(gain) FILTER (WHERE term = 'STCG') AS stcg, sum(gain) FILTER (WHERE term = 'LTCG') AS ltcg
    FROM ({REALIZED_GAINS_SQL}) GROUP BY investor_id
),
t AS (SELECT investor_id, sum(tax_due) AS tax_due FROM ({TAX_REPORT_SQL}) GROUP BY investor_id),
ids AS (SELECT investor_id FROM o UNION SELECT investor_id FROM g UNION SELECT investor_id FROM t)
SELECT ids.investor_id, trim(i.name) AS name,
       CAST(coalesce(o.open_cost, 0) AS DECIMAL(38,2)) AS open_cost, CAST(coalesce(g.stcg, 0) AS DECIMAL(38,2)) AS stcg,
       CAST(coalesce(g.ltcg, 0) AS DECIMAL(38,2)) AS ltcg, CAST(coalesce(t.tax_due, 0) AS DECIMAL(38,2)) AS tax_due
FROM ids LEFT JOIN o ON o.investor_id = ids.investor_id LEFT JOIN g ON g.investor_id = ids.investor_id
LEFT JOIN t ON t.investor_id = ids.investor_id LEFT JOIN investors i ON i.investor_id = ids.investor_id
"""
