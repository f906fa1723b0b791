"""Streams equal their batch jobs, across a stop and restart part-way through."""

import uuid
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from tradeloom.operators import ledger, validation
from tradeloom.plans import stream_jobs
from tradeloom.session import shared_dir
from tradeloom.sources.tables import read_table
from tradeloom.streaming import ledger_stream, trade_stream
from tradeloom.streaming.state import STATE_STORE_KEY, start_with_rocksdb


def arriving_files(spark, df, order_col, parts):
    """Write ``df`` in ``parts`` files by ``order_col`` order under a fresh folder; return (folder, paths)."""
    base = f"{shared_dir(spark)}/test-arrivals-{uuid.uuid4().hex[:8]}"
    bounds = df.select(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        path = f"{base}/staged/part-{i:03d}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return base, paths


def feed(spark, base, paths, schema, upto):
    """Copy staged parts into the watched folder up to ``upto`` (exclusive) and watch it."""
    for i, path in enumerate(paths[:upto]):
        target = f"{base}/incoming/part-{i:03d}"
        spark.read.schema(schema).parquet(path).coalesce(1).write.mode("ignore").parquet(target)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/incoming/*")


def test_stream_ledger_survives_restart(spark, small_dir):
    accounts = read_table(spark, small_dir, "bank_accounts")
    requests = read_table(spark, small_dir, "bank_requests")
    base, paths = arriving_files(spark, requests, "seq", 4)
    run = f"{base}/run"
    stream_jobs.run_ledger_stream(spark, feed(spark, base, paths, requests.schema, 2), accounts, run)
    stream_jobs.run_ledger_stream(spark, feed(spark, base, paths, requests.schema, 4), accounts, run)
    got = {r["seq"]: (r["status"], r["balance_after"]) for r in stream_jobs.ledger_stream_outcomes(spark, run).collect()}
    expected = {r["seq"]: (r["status"], r["balance_after"]) for r in ledger.outcomes(ledger.replay(accounts, requests)).collect()}
    assert got == expected
    alerts = {r["seq"] for r in spark.read.parquet(f"{run}/out/alerts").collect()}
    posted = ledger.postings(ledger.replay(accounts, requests))
    assert alerts == {r["seq"] for r in posted.where(F.abs("signed_amount") > 50000).collect()}


def test_stream_ledger_folds_a_busy_account_in_pieces(spark):
    """One account's shuffled requests, made up for this test, against a request-by-request model over two batches."""
    accounts = spark.createDataFrame([(7, "A", "10.00"), (8, "B", "0.00")], "account_no long, name string, opening_balance string").withColumn(
        "opening_balance", F.col("opening_balance").cast("decimal(18,2)"))
    fields = "seq long, account_no_text string, kind string, amount_text string, date_text string, method string, requested_at timestamp"
    n = 40_000
    rows = [(s, "7", "WITHDRAW" if s % 3 else "DEPOSIT", None if s % 101 == 0 else str(s * 7919 % 500), None, None, None) for s in range(1, n + 1)]
    # A repeated seq, an unknown account, and an amount that floating point could not hold.
    rows += [rows[4], (n + 1, "9", "DEPOSIT", "5", None, None, None),
             (n + 2, "8", "DEPOSIT", "90071992547409.93", None, None, None), (n + 3, "8", "DEPOSIT", None, None, None, None)]
    requests = spark.createDataFrame(rows, fields)
    base, paths = arriving_files(spark, requests.withColumn("part", (F.col("seq") > n // 2).cast("int")), "part", 2)
    run = f"{base}/run"
    shuffled = feed(spark, base, paths, requests.schema, 2)
    setting = spark.conf.get(STATE_STORE_KEY, None)
    stream_jobs.run_ledger_stream(spark, shuffled, accounts, run)
    assert spark.conf.get(STATE_STORE_KEY, None) == setting
    outcomes = stream_jobs.ledger_stream_outcomes(spark, run)
    expected = {r["seq"]: (r["status"], r["balance_after"]) for r in ledger.outcomes(ledger.replay(accounts, requests.distinct())).collect()}
    got = outcomes.where("status != 'LATE'").collect()
    assert {r["seq"]: (r["status"], r["balance_after"]) for r in got} == expected and len(got) == len(expected)
    assert [r["seq"] for r in outcomes.where("status = 'LATE'").collect()] == [5]


def test_one_call_folds_the_requests_of_many_accounts():
    """Two batches of made-up deposits and debits of three accounts, of which one is unknown."""
    class Stored:
        value = None

        def exists(self):
            return self.value is not None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    state = Stored()
    accounts = ledger_stream.AccountLedger()
    accounts.init(SimpleNamespace(getValueState=lambda name, schema: state))

    def fold(rows):
        frame = pd.DataFrame(rows, columns=["account_no", "seq", "check_code", "is_debit", "amount_cents", "opening_cents"]).assign(kind="X", has_amount=True)
        done = pd.concat(accounts.handleInputRows((0,), iter([frame[:2], frame[2:]]), None))
        return {(r.account_no, r.seq): (r.status, None if pd.isna(r.balance_cents) else r.balance_cents) for r in done.itertuples()}

    assert fold([(7, 4, 0, True, 60, 100), (7, 2, 0, True, 50, 100), (3, 1, 0, False, 5, 0), (9, 3, 4, False, 5, 0)]) == {
        (7, 2): ("OK", 50), (7, 4): ("INSUFFICIENT_BALANCE", 50), (3, 1): ("OK", 5), (9, 3): ("CUSTOMER_NOT_FOUND", None)}
    assert fold([(5, 6, 0, True, 1, 1), (7, 3, 0, False, 9, 100), (7, 5, 0, True, 50, 100)]) == {
        (5, 6): ("OK", 0), (7, 3): ("LATE", 50), (7, 5): ("OK", 0)}
    assert fold([(3, 7, 0, True, 5, 0)]) == {(3, 7): ("OK", 0)}


def test_stream_validation_catches_duplicates_across_batches(spark, small_dir):
    trades = read_table(spark, small_dir, "trades")
    investors = read_table(spark, small_dir, "investors")
    base, paths = arriving_files(spark, trades, "ingest_seq", 3)
    run = f"{base}/run"
    stream_jobs.run_validation_stream(spark, feed(spark, base, paths, trades.schema, 1), investors, run)
    got_df = stream_jobs.run_validation_stream(spark, feed(spark, base, paths, trades.schema, 3), investors, run)
    got = {r["ingest_seq"]: (r["accepted"], list(r["reasons"])) for r in got_df.collect()}
    batch = validation.validation_outcome(validation.validate_trades(trades, investors))
    assert got == {r["ingest_seq"]: (r["accepted"], list(r["reasons"])) for r in batch.collect()}


def test_stream_trade_files_skip_redelivered_lines(spark):
    """Files sent twice, in part and with other content; the lines are made up for this test."""
    schema = "line_id long, file_name string, broker string, line_no long, line string"
    first = [(k, "a.csv", "x", k, f"line {k}") for k in range(1, 5001)] + [(6000, None, "x", 1, "no name"), (6001, "b.csv", "x", None, "no number")]
    again = [(7000 + k, "a.csv", "x", k, "sent again") for k in range(4000, 5003)] + [(9001, "b.csv", "x", 1, "late"), (9000, "b.csv", "x", 1, "first"), (9002, "b.csv", "x", None, "sent again")]
    lines = spark.createDataFrame(first + again, schema)
    base, paths = arriving_files(spark, lines.withColumn("part", (F.col("line_id") > 6500).cast("int")), "part", 2)
    run = f"{base}/run"
    for upto in (1, 2):
        delivered = trade_stream.first_deliveries(feed(spark, base, paths, lines.schema, upto))
        writer = delivered.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
        start_with_rocksdb(spark, writer).awaitTermination()
    passed = [r["line_id"] for r in spark.read.parquet(f"{run}/out").collect()]
    assert sorted(passed) == [*range(1, 5001), 6000, 6001, 9000, 12001, 12002]


def test_stream_broker_totals(spark, small_dir):
    trades = read_table(spark, small_dir, "trades")
    base, paths = arriving_files(spark, trades, "ingest_seq", 3)
    run = f"{base}/run"
    stream_jobs.run_broker_totals_stream(spark, feed(spark, base, paths, trades.schema, 2), run)
    got = stream_jobs.run_broker_totals_stream(spark, feed(spark, base, paths, trades.schema, 3), run)
    expected = trades.groupBy("broker", F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == {(r[0], r[1]): (r[2], r[3]) for r in expected.collect()}
