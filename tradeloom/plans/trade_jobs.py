"""Trade validation and trade reporting jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The data
folder holds ``trades``, ``investors`` and ``securities`` as Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import trade_stats, validation
from tradeloom.session import new_run_dir
from tradeloom.sources.sinks import write_key_value_text
from tradeloom.sources.tables import read_table

log = logging.getLogger(__name__)


def validated_trades(spark: SparkSession, data_dir: str, as_of=validation.DEFAULT_AS_OF) -> DataFrame:
    return validation.validate_trades(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "investors"), as_of)


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trades of the validation, typed."""
    return validation.accepted_trades(validated_trades(spark, data_dir))


def write_validated(validated: DataFrame, path: str) -> DataFrame:
    """Write every validated row once, partitioned by ``accepted``, and read it back.

    The accepted partition is the typed trade table later stages read; the
    rejected partition is the quarantine with its reasons. Both are counted
    for the log while they are written, without reading the table again.
    """
    counts = Observation("trade validation")
    counted = validated.observe(counts, F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    counted.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    log.info("trade validation: %d accepted, %d rejected", counts.get["accepted"], counts.get["rejected"])
    return validated.sparkSession.read.schema(validated.schema).parquet(path)


def trade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "trade_validation")
    table = write_validated(validated_trades(spark, data_dir), f"{run}/validated")
    return validation.validation_outcome(table)


def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_quantity(read_table(spark, data_dir, "trades"))


def check_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_price(read_table(spark, data_dir, "trades"))


def check_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_trade_date(read_table(spark, data_dir, "trades"))


def check_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_future_date(read_table(spark, data_dir, "trades"))


def check_settlement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_settlement_date(read_table(spark, data_dir, "trades"))


def check_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_isin(read_table(spark, data_dir, "trades"))


def check_pan(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_pan(read_table(spark, data_dir, "trades"))


def check_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_investor(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "investors"))


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.duplicate_trade_ids(read_table(spark, data_dir, "trades"))


def trade_totals_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per raw security symbol, also written as ``security<TAB>trades<TAB>quantity<TAB>value`` files."""
    totals = trade_stats.trade_totals(read_table(spark, data_dir, "trades"), ["security"])
    path = f"{new_run_dir(spark, 'trade_totals')}/by_security"
    write_key_value_text(totals, path, "security", ["trades", "quantity", "value"])
    return totals


def broker_side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.broker_side_totals(accepted(spark, data_dir))


def security_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.security_daily_turnover(accepted(spark, data_dir), read_table(spark, data_dir, "trades").count())


def top_traded_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.top_traded_securities(accepted(spark, data_dir), read_table(spark, data_dir, "securities"))


def investor_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.investor_monthly_activity(accepted(spark, data_dir))


def approx_distinct_investors_per_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.approx_distinct_investors(accepted(spark, data_dir))


def approx_trade_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.approx_quantity_quantiles(accepted(spark, data_dir))


def hot_investor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.hot_investor_share(accepted(spark, data_dir))


def security_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.security_alias_map(accepted(spark, data_dir))


def trade_rejections_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.rejections_by_broker(validated_trades(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_stats.ingest_reconciliation(validated_trades(spark, data_dir))


def land_partitioned(accepted_trades: DataFrame, path: str) -> DataFrame:
    """Write accepted trades partitioned by trade_date, re-read and reconcile per date.

    Raises when any date's re-read count differs from what was written.
    """
    spark = accepted_trades.sparkSession
    # Range partitioning keeps each task on a contiguous run of dates, so a
    # date gets one or a few files and large dates still spread over tasks.
    ordered = accepted_trades.repartitionByRange("trade_date", "trade_id")
    ordered.write.mode("errorifexists").partitionBy("trade_date").parquet(path)
    written = accepted_trades.groupBy("trade_date").agg(F.count(F.lit(1)).alias("written"))
    # One listing task per date folder would schedule thousands of tiny tasks;
    # the cluster's parallelism lists them in a few, each taking many folders.
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        landed = spark.read.schema(accepted_trades.schema).parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    read_back = landed.groupBy("trade_date").agg(F.count(F.lit(1)).alias("read_back"))
    report = written.join(read_back, "trade_date", "full").select(
        "trade_date",
        F.coalesce("written", F.lit(0)).alias("written"),
        F.coalesce("read_back", F.lit(0)).alias("read_back"),
    ).withColumn("matched", F.col("written") == F.col("read_back"))
    bad = report.where(~F.col("matched")).limit(1).count()
    if bad:
        raise RuntimeError(f"landed trades at {path} do not reconcile with the source")
    return report


def land_trades_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "land_trades")
    table = write_validated(validated_trades(spark, data_dir), f"{run}/validated")
    accepted_table = validation.accepted_trades(table.where("accepted"))
    return land_partitioned(accepted_table, f"{run}/trades_by_date")


def broker_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker files mapped onto one trade schema; bad lines go to a quarantine table."""
    from tradeloom.sources import broker_files

    trades, quarantine = broker_files.ingest(read_table(spark, data_dir, "trade_file_lines"))
    quarantine.write.mode("errorifexists").parquet(f"{new_run_dir(spark, 'broker_ingest')}/quarantine")
    return trades


def daily_trade_files_union(spark: SparkSession, data_dir: str, layout: str = "kestrel") -> DataFrame:
    """All daily files of one layout read together as one table, tagged by file name."""
    from tradeloom.sources import broker_files

    layouts = broker_files.load_layouts()
    lines = read_table(spark, data_dir, "trade_file_lines").where(F.col("broker") == layout)
    trades, _ = broker_files.ingest(lines, {layout: layouts[layout]})
    return trades.drop("broker")


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tradeloom.sources import broker_files

    return broker_files.file_record_counts(read_table(spark, data_dir, "trade_file_lines"))


# Reference SQL (DuckDB dialect) for the row checks and the raw totals.

CHECK_QUANTITY_SQL = "SELECT ingest_seq, coalesce(quantity > 0, false) AS passed FROM trades"
CHECK_PRICE_SQL = "SELECT ingest_seq, coalesce(price >= 0, false) AS passed FROM trades"
CHECK_PAN_SQL = "SELECT ingest_seq, coalesce(trim(pan) <> '', false) AS passed FROM trades"
CHECK_TRADE_DATE_SQL = """
SELECT ingest_seq,
       coalesce(regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(trim(trade_date), '%Y-%m-%d') IS NOT NULL, false) AS passed
FROM trades
"""
CHECK_INVESTOR_SQL = """
SELECT t.ingest_seq, t.investor_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM investors i WHERE i.investor_id = t.investor_id) AS passed
FROM trades t
"""
DUPLICATE_TRADE_IDS_SQL = """
SELECT ingest_seq, trade_id, ingest_seq = min(ingest_seq) OVER (PARTITION BY trade_id) AS passed FROM trades
"""
TRADE_TOTALS_BY_SECURITY_SQL = """
SELECT security, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS value
FROM trades GROUP BY security
"""

# Validation and the accepted-trade reports, in DuckDB SQL.

VALIDATED_SQL = """
WITH p AS (
    SELECT t.*,
           CASE WHEN regexp_full_match(trim(t.trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(t.trade_date), '%Y-%m-%d') AS DATE) END AS tday,
           CASE WHEN regexp_full_match(trim(t.settlement_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(t.settlement_date), '%Y-%m-%d') AS DATE) END AS sday,
           upper(trim(t.side)) AS side_code,
           t.ingest_seq = min(t.ingest_seq) OVER (PARTITION BY t.trade_id) AS first_arrival,
           t.investor_id IN (SELECT investor_id FROM investors) AS known,
           coalesce(regexp_full_match(t.isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]'), false) AS shaped
    FROM trades t
), d AS (
    SELECT *, CASE WHEN shaped THEN list_sum(list_transform(
                  string_split(reverse(array_to_string(list_transform(string_split(isin, ''),
                      lambda c: CASE WHEN c BETWEEN 'A' AND 'Z' THEN CAST(ascii(c) - 55 AS VARCHAR) ELSE c END), '')), ''),
                  lambda ch, i: CASE WHEN i % 2 = 0 THEN (CAST(ch AS INT) * 2) // 10 + (CAST(ch AS INT) * 2) % 10
                                     ELSE CAST(ch AS INT) END)) % 10 = 0 ELSE false END AS isin_ok
    FROM p
)
SELECT *, list_sort(list_filter([
        CASE WHEN NOT first_arrival THEN 'DUPLICATE_TRADE' END,
        CASE WHEN side_code IS NULL OR side_code NOT IN ('BUY', 'SELL') THEN 'BAD_SIDE' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'BAD_QUANTITY' END,
        CASE WHEN price IS NULL OR price < 0 THEN 'BAD_PRICE' END,
        CASE WHEN tday IS NULL THEN 'BAD_TRADE_DATE' END,
        CASE WHEN tday > DATE '2026-12-31' THEN 'FUTURE_TRADE_DATE' END,
        CASE WHEN sday IS NULL OR (tday IS NOT NULL AND sday < tday) THEN 'BAD_SETTLEMENT_DATE' END,
        CASE WHEN NOT isin_ok THEN 'BAD_ISIN' END,
        CASE WHEN pan IS NULL OR trim(pan) = '' THEN 'MISSING_PAN' END,
        CASE WHEN investor_id IS NULL OR NOT coalesce(known, false) THEN 'UNKNOWN_INVESTOR' END
    ], lambda x: x IS NOT NULL)) AS reasons
FROM d
"""

TRADE_VALIDATION_SQL = f"SELECT ingest_seq, trade_id, len(reasons) = 0 AS accepted, reasons FROM ({VALIDATED_SQL})"

ACCEPTED_SQL = f"""
SELECT ingest_seq, trade_id, investor_id, tday AS trade_date, sday AS settlement_date, isin, security,
       side_code AS side, quantity, price, broker, pan, file_name, received_at
FROM ({VALIDATED_SQL}) WHERE len(reasons) = 0
"""

CHECK_ISIN_SQL = f"SELECT ingest_seq, isin_ok AS passed FROM ({VALIDATED_SQL})"

BROKER_SIDE_TOTALS_SQL = f"""
SELECT broker, side, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS value
FROM ({ACCEPTED_SQL}) GROUP BY broker, side
"""

SECURITY_DAILY_TURNOVER_SQL = f"""
SELECT isin, trade_date, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS value,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0) AS BIGINT) AS buy_quantity,
       count(DISTINCT investor_id) AS investors
FROM ({ACCEPTED_SQL}) GROUP BY isin, trade_date
"""

INVESTOR_MONTHLY_ACTIVITY_SQL = f"""
SELECT investor_id, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       count(*) FILTER (WHERE side = 'BUY') AS buys, count(*) FILTER (WHERE side = 'SELL') AS sells,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(38,2)) AS bought_value,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(38,2)) AS sold_value
FROM ({ACCEPTED_SQL}) GROUP BY investor_id, month
"""

SECURITY_ALIAS_MAP_SQL = f"""
SELECT security, isin, count(DISTINCT broker) AS brokers, count(*) AS trades,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({ACCEPTED_SQL}) GROUP BY security, isin
"""

TOP_TRADED_SECURITIES_SQL = f"""
WITH v AS (
    SELECT isin, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS value, count(*) AS trades
    FROM ({ACCEPTED_SQL}) GROUP BY isin
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY value DESC, isin) AS INT) AS rank FROM v)
SELECT r.rank, r.isin, s.company, r.value, r.trades FROM r LEFT JOIN securities s ON s.isin = r.isin WHERE r.rank <= 20
"""

TRADE_REJECTIONS_BY_BROKER_SQL = f"""
SELECT broker, reason, count(*) AS rejected_rows
FROM (SELECT broker, unnest(reasons) AS reason FROM ({VALIDATED_SQL}) WHERE len(reasons) > 0)
GROUP BY broker, reason
"""

INGEST_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) AS received, count(*) FILTER (WHERE len(reasons) = 0) AS accepted,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - tday > 3) AS late
FROM ({VALIDATED_SQL}) GROUP BY file_name
"""

HOT_INVESTOR_SHARE_SQL = f"""
WITH a AS ({ACCEPTED_SQL}), v AS (
    SELECT investor_id, count(*) AS trades, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS value FROM a GROUP BY investor_id
)
SELECT CAST(row_number() OVER (ORDER BY trades DESC, investor_id) AS INT) AS rank, investor_id, trades,
       trades / (SELECT count(*) FROM a) AS trade_share, value
FROM v ORDER BY rank LIMIT 50
"""

# Broker files in DuckDB SQL, with the shipped layouts' column positions
# (kestrel and ortolan have seven fields, tamarind five).

BROKER_FILE_INGEST_SQL = """
WITH c AS (
    SELECT line_id, file_name, broker, line_no, regexp_replace(line, '\\r$', '') AS text FROM trade_file_lines
), d AS (
    SELECT *, string_split(text, ',') AS f FROM c WHERE line_no > 1 AND trim(text) <> ''
), m AS (
    SELECT line_id, file_name, broker, f[1] AS trade_id,
           CASE broker WHEN 'ortolan' THEN f[4] ELSE f[2] END AS investor_id,
           CASE broker WHEN 'kestrel' THEN f[3] WHEN 'ortolan' THEN f[2] END AS trade_date,
           CASE broker WHEN 'kestrel' THEN f[4] WHEN 'ortolan' THEN f[3] END AS isin,
           CASE broker WHEN 'tamarind' THEN f[3] ELSE f[5] END AS side,
           CASE broker WHEN 'tamarind' THEN f[4] ELSE f[6] END AS quantity,
           CASE broker WHEN 'tamarind' THEN f[5] ELSE f[7] END AS price
    FROM d WHERE len(f) = CASE broker WHEN 'tamarind' THEN 5 ELSE 7 END
)
SELECT line_id, file_name, broker, TRY_CAST(trim(trade_id) AS BIGINT) AS trade_id, investor_id, trade_date, isin,
       CASE side WHEN 'B' THEN 'BUY' WHEN 'S' THEN 'SELL' ELSE side END AS side,
       TRY_CAST(trim(quantity) AS BIGINT) AS quantity, TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price
FROM m
"""

DAILY_TRADE_FILES_UNION_SQL = f"""
SELECT line_id, file_name, trade_id, investor_id, trade_date, isin, side, quantity, price
FROM ({BROKER_FILE_INGEST_SQL}) WHERE broker = 'kestrel'
"""

FILE_RECORD_COUNTS_SQL = """
WITH c AS (
    SELECT file_name, broker, line_no, regexp_replace(line, '\\r$', '') AS text FROM trade_file_lines
), d AS (
    SELECT file_name, line_no > 1 AND trim(text) <> '' AS is_data,
           len(string_split(text, ',')) = CASE broker WHEN 'tamarind' THEN 5 ELSE 7 END AS fits
    FROM c
)
SELECT file_name, count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND fits) AS loaded, count(*) FILTER (WHERE is_data AND NOT fits) AS quarantined
FROM d GROUP BY ROLLUP (file_name)
"""

FIRST_DELIVERY_SQL = f"""
SELECT i.* FROM ({BROKER_FILE_INGEST_SQL}) i
WHERE i.line_id IN (SELECT min(line_id) FROM trade_file_lines GROUP BY file_name, line_no)
"""

CHECK_FUTURE_DATE_SQL = f"""
SELECT ingest_seq, tday <= DATE '2026-12-31' AS passed FROM ({VALIDATED_SQL}) WHERE tday IS NOT NULL
"""

CHECK_SETTLEMENT_DATE_SQL = f"""
SELECT ingest_seq, sday IS NOT NULL AND (tday IS NULL OR sday >= tday) AS passed FROM ({VALIDATED_SQL})
"""

LAND_TRADES_PARTITIONED_SQL = f"""
SELECT trade_date, count(*) AS written, count(*) AS read_back, true AS matched FROM ({ACCEPTED_SQL}) GROUP BY trade_date
"""
