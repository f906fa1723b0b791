"""Bank ledger jobs over a data folder holding ``bank_accounts``, ``bank_requests``
and ``account_applications``.

The replay is the one step that runs Python (the overdraft fold). Jobs that
derive several things from it write its outcomes to the shared folder first
(a reliable checkpoint), so the fold runs once and later plans start from
the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import ledger
from tradeloom.session import cut_lineage, new_run_dir
from tradeloom.sources.sinks import append_table
from tradeloom.sources.tables import read_table

log = logging.getLogger(__name__)


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_requests")


def replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay's outcomes, checkpointed to the shared folder."""
    return cut_lineage(ledger.replay(_accounts(spark, data_dir), _requests(spark, data_dir)))


def posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.postings(replayed(spark, data_dir))


def run_ledger(accounts: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """The ledger run: write outcomes, postings and closing balances; append audit events.

    Returns the outcomes read back from their table.
    """
    spark = accounts.sparkSession
    ledger.replay(accounts, requests).write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    outcome_table = spark.read.parquet(f"{out_dir}/outcomes")
    ledger.postings(outcome_table).write.mode("errorifexists").parquet(f"{out_dir}/postings")
    posting_table = spark.read.parquet(f"{out_dir}/postings")
    ledger.closing_balances(accounts, posting_table).write.mode("errorifexists").parquet(f"{out_dir}/closing_balances")
    append_table(ledger.audit_events(outcome_table), f"{out_dir}/audit_events")
    return outcome_table


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ledger")
    return ledger.outcomes(run_ledger(_accounts(spark, data_dir), _requests(spark, data_dir), run))


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return posted(spark, data_dir).select("transaction_id", "seq", "account_no", "date_text", "signed_amount")


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.closing_balances(_accounts(spark, data_dir), posted(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.running_balance(posted(spark, data_dir))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.transaction_history(posted(spark, data_dir))


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.inactive_accounts(_accounts(spark, data_dir), posted(spark, data_dir))


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.fraud_transactions(posted(spark, data_dir))


def cashback_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.cashback_preview(posted(spark, data_dir))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events of the replay, appended to the audit table and read back."""
    path = f"{new_run_dir(spark, 'audit')}/audit_events"
    append_table(ledger.audit_events(replayed(spark, data_dir)), path)
    return spark.read.parquet(path)


def balance_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.balance_inquiries(replayed(spark, data_dir))


def overdraft_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.overdraft_attempts(replayed(spark, data_dir))


def payment_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.payment_method_totals(replayed(spark, data_dir))


def request_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.request_status_daily(replayed(spark, data_dir))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.approx_daily_active_accounts(_requests(spark, data_dir))


def post_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.post_deposits(_accounts(spark, data_dir), _requests(spark, data_dir))


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.resolve_accounts(_requests(spark, data_dir), _accounts(spark, data_dir))


def parse_request_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.parse_request_amounts(_requests(spark, data_dir))


def settle_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.settle_payments(_accounts(spark, data_dir), _requests(spark, data_dir))


def open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application outcomes; opened accounts are appended to a new version of the master.

    Every application for a taken number is written to a warnings table beside it.
    """
    accounts = _accounts(spark, data_dir)
    applications = read_table(spark, data_dir, "account_applications")
    result = cut_lineage(ledger.open_accounts(accounts, applications))
    opened = result.where(F.col("status") == "OPENED").join(applications.select("seq", "applied_at"), "seq").select(
        "account_no", "name", "opening_balance", F.lit(None).cast("string").alias("address"),
        F.col("applied_at").cast(accounts.schema["opened_at"].dataType).alias("opened_at"),
    )
    run = new_run_dir(spark, "accounts")
    master = f"{run}/bank_accounts"
    append_table(accounts.select("account_no", "name", "opening_balance", "address", "opened_at"), master)
    append_table(opened, master)
    taken = f"{run}/warnings"
    result.where(F.col("status") == "DUPLICATE_ACCOUNT").select("seq", "account_no", "name").write.parquet(taken)
    log.warning("%s applications for account numbers already taken, listed in %s", spark.read.parquet(taken).count(), taken)
    return result


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.monthly_statements(_accounts(spark, data_dir), replayed(spark, data_dir))


def counter_session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of a counter session; the accounts with their closing balances are written beside them.

    Requests for taken numbers and refused withdrawals go to a warnings table.
    """
    accounts, reserved, requests = (read_table(spark, data_dir, t) for t in ("bank_accounts", "reserved_accounts", "counter_requests"))
    session = cut_lineage(ledger.counter_session(accounts, reserved, requests))
    run = new_run_dir(spark, "counter")
    ledger.session_accounts(accounts, session).write.mode("errorifexists").parquet(f"{run}/accounts")
    warned = session.where(F.col("status").isin(ledger.DUPLICATE_ACCOUNT, ledger.fold.STATUS_INSUFFICIENT))
    warned.write.mode("errorifexists").parquet(f"{run}/warnings")
    for r in spark.read.parquet(f"{run}/warnings").groupBy("status").count().collect():
        log.warning("%s counter requests ended in %s, listed in %s/warnings", r["count"], r["status"], run)
    return session


def fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores of money requests; the held-out AUC is logged and written beside them."""
    from tradeloom.operators import models

    scores, auc = models.fraud_risk(_requests(spark, data_dir), _accounts(spark, data_dir))
    run = new_run_dir(spark, "fraud_model")
    spark.createDataFrame([(float(auc),)], "heldout_auc double").write.parquet(f"{run}/metrics")
    return scores


# Reference SQL (DuckDB dialect) for the stateless request checks.

RESOLVE_ACCOUNTS_SQL = """
WITH p AS (
    SELECT seq, CASE WHEN regexp_full_match(trim(account_no_text), '[0-9]+')
                     THEN TRY_CAST(trim(account_no_text) AS BIGINT) END AS account_no
    FROM bank_requests
)
SELECT p.seq, p.account_no,
       CASE WHEN p.account_no IS NULL THEN 'INVALID_INPUT'
            WHEN a.account_no IS NULL THEN 'CUSTOMER_NOT_FOUND' ELSE 'FOUND' END AS resolution
FROM p LEFT JOIN bank_accounts a ON a.account_no = p.account_no
"""

PARSE_REQUEST_AMOUNTS_SQL = """
WITH p AS (
    SELECT seq, amount_text,
           CASE WHEN regexp_full_match(trim(amount_text), '-?[0-9]+(\\.[0-9]{1,2})?')
                THEN CAST(trim(amount_text) AS DECIMAL(18,2)) END AS amount
    FROM bank_requests
)
SELECT seq, amount, amount_text IS NOT NULL AND amount IS NULL AS invalid_input FROM p
"""


def _replay_sql(kinds: str | None = None) -> str:
    """The ledger replay as a DuckDB recursive CTE stepping each account by row number.

    ``kinds`` optionally restricts the requests (for example to payments).
    """
    only = f"WHERE kind IN ({kinds})" if kinds else ""
    return f"""
WITH RECURSIVE req AS (
    SELECT seq, kind,
           CASE WHEN regexp_full_match(trim(account_no_text), '[0-9]+') THEN TRY_CAST(trim(account_no_text) AS BIGINT) END AS account_no,
           CASE WHEN regexp_full_match(trim(amount_text), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN CAST(trim(amount_text) AS DECIMAL(18,2)) END AS amount
    FROM bank_requests {only}
), steps AS (
    SELECT r.*, CAST(a.opening_balance AS DECIMAL(18,2)) AS opening,
           row_number() OVER (PARTITION BY r.account_no ORDER BY r.seq) AS n,
           CASE WHEN r.kind = 'BALANCE' THEN 'OK'
                WHEN r.kind IS NULL OR r.kind NOT IN ('DEPOSIT', 'WITHDRAW', 'PAYMENT') THEN 'INVALID_INPUT'
                WHEN r.amount IS NULL THEN 'INVALID_INPUT'
                WHEN r.amount <= 0 THEN 'INVALID_AMOUNT' END AS pre
    FROM req r JOIN bank_accounts a ON a.account_no = r.account_no
), fold(account_no, n, seq, kind, amount, status, balance) AS (
    SELECT account_no, n, seq, kind, amount,
           coalesce(pre, CASE WHEN kind <> 'DEPOSIT' AND amount > opening THEN 'INSUFFICIENT_BALANCE' ELSE 'OK' END),
           CAST(CASE WHEN pre IS NOT NULL THEN opening WHEN kind = 'DEPOSIT' THEN opening + amount
                     WHEN amount > opening THEN opening ELSE opening - amount END AS DECIMAL(18,2))
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.account_no, s.n, s.seq, s.kind, s.amount,
           coalesce(s.pre, CASE WHEN s.kind <> 'DEPOSIT' AND s.amount > f.balance THEN 'INSUFFICIENT_BALANCE' ELSE 'OK' END),
           CAST(CASE WHEN s.pre IS NOT NULL THEN f.balance WHEN s.kind = 'DEPOSIT' THEN f.balance + s.amount
                     WHEN s.amount > f.balance THEN f.balance ELSE f.balance - s.amount END AS DECIMAL(18,2))
    FROM fold f JOIN steps s ON s.account_no = f.account_no AND s.n = f.n + 1
)
SELECT seq, account_no, kind, amount, status, balance AS balance_after FROM fold
UNION ALL
SELECT seq, account_no, kind, amount,
       CASE WHEN account_no IS NULL THEN 'INVALID_INPUT' ELSE 'CUSTOMER_NOT_FOUND' END AS status,
       CAST(NULL AS DECIMAL(18,2)) AS balance_after
FROM req WHERE account_no IS NULL OR account_no NOT IN (SELECT account_no FROM bank_accounts)
"""


LEDGER_REPLAY_SQL = _replay_sql()

POSTINGS_WITH_BALANCE_SQL = f"""
WITH o AS ({LEDGER_REPLAY_SQL})
SELECT CAST(1000 + row_number() OVER (ORDER BY o.seq) AS BIGINT) AS transaction_id, o.seq, o.account_no, r.date_text,
       CAST(CASE WHEN o.kind = 'DEPOSIT' THEN o.amount ELSE -o.amount END AS DECIMAL(18,2)) AS signed_amount,
       o.balance_after
FROM o JOIN bank_requests r ON r.seq = o.seq
WHERE o.status = 'OK' AND o.kind IN ('DEPOSIT', 'WITHDRAW', 'PAYMENT')
"""

LEDGER_POSTINGS_SQL = f"SELECT transaction_id, seq, account_no, date_text, signed_amount FROM ({POSTINGS_WITH_BALANCE_SQL})"

CLOSING_BALANCES_SQL = f"""
SELECT a.account_no, a.name, a.opening_balance, count(p.transaction_id) AS postings,
       CAST(a.opening_balance + coalesce(sum(p.signed_amount), 0) AS DECIMAL(18,2)) AS closing_balance
FROM bank_accounts a LEFT JOIN ({LEDGER_POSTINGS_SQL}) p ON p.account_no = a.account_no
GROUP BY a.account_no, a.name, a.opening_balance
"""

RUNNING_BALANCE_SQL = f"""
SELECT transaction_id, account_no, signed_amount, balance_after AS balance FROM ({POSTINGS_WITH_BALANCE_SQL})
"""

TRANSACTION_HISTORY_SQL = f"""
SELECT account_no, CAST(row_number() OVER (PARTITION BY account_no ORDER BY seq) AS INT) AS line_no, transaction_id,
       date_text, CASE WHEN signed_amount > 0 THEN 'Deposit' ELSE 'Withdrawal' END AS type,
       CAST(abs(signed_amount) AS DECIMAL(18,2)) AS amount
FROM ({LEDGER_POSTINGS_SQL})
"""

INACTIVE_ACCOUNTS_SQL = f"""
SELECT account_no, name, opening_balance FROM bank_accounts
WHERE account_no NOT IN (SELECT account_no FROM ({LEDGER_POSTINGS_SQL}))
"""

FRAUD_TRANSACTIONS_SQL = f"SELECT transaction_id, account_no, date_text, signed_amount FROM ({LEDGER_POSTINGS_SQL}) WHERE abs(signed_amount) > 50000"

CASHBACK_PREVIEW_SQL = f"""
SELECT transaction_id, account_no, signed_amount, CAST(signed_amount + 100 AS DECIMAL(18,2)) AS preview_amount FROM ({LEDGER_POSTINGS_SQL})
"""

BALANCE_INQUIRIES_SQL = f"""
SELECT o.seq, o.account_no, a.name, o.balance_after AS balance
FROM ({LEDGER_REPLAY_SQL}) o JOIN bank_accounts a ON a.account_no = o.account_no
WHERE o.kind = 'BALANCE' AND o.status = 'OK'
"""

OVERDRAFT_ATTEMPTS_SQL = f"""
SELECT account_no, count(*) AS refused, CAST(sum(amount) AS DECIMAL(38,2)) AS refused_amount, min(seq) AS first_seq
FROM ({LEDGER_REPLAY_SQL}) WHERE status = 'INSUFFICIENT_BALANCE' GROUP BY account_no
"""

PAYMENT_METHOD_TOTALS_SQL = f"""
SELECT upper(trim(r.method)) AS method, count(*) AS payments, CAST(sum(o.amount) AS DECIMAL(38,2)) AS amount
FROM ({LEDGER_REPLAY_SQL}) o JOIN bank_requests r ON r.seq = o.seq
WHERE o.kind = 'PAYMENT' AND o.status = 'OK' GROUP BY upper(trim(r.method))
"""

REQUEST_STATUS_DAILY_SQL = f"""
SELECT CAST(r.requested_at AS DATE) AS day, o.kind, o.status, count(*) AS requests
FROM ({LEDGER_REPLAY_SQL}) o JOIN bank_requests r ON r.seq = o.seq GROUP BY ALL
"""

POST_DEPOSITS_SQL = f"""
WITH d AS (SELECT * FROM ({_replay_sql("'DEPOSIT'")}))
SELECT seq, account_no, amount, status, CASE WHEN status = 'OK' THEN amount END AS signed_amount FROM d
"""

SETTLE_PAYMENTS_SQL = f"""
SELECT o.seq, o.account_no, o.amount, upper(trim(r.method)) AS method, o.status, o.balance_after
FROM ({_replay_sql("'PAYMENT'")}) o JOIN bank_requests r ON r.seq = o.seq
"""

STREAM_FRAUD_ALERTS_SQL = f"SELECT seq, account_no, signed_amount FROM ({LEDGER_POSTINGS_SQL}) WHERE abs(signed_amount) > 50000"

OPEN_ACCOUNTS_SQL = """
WITH a AS (
    SELECT seq, account_no, name,
           CASE WHEN regexp_full_match(trim(opening_balance_text), '-?[0-9]+(\\.[0-9]+)?')
                THEN CAST(round(CAST(trim(opening_balance_text) AS DECIMAL(30,12)), 2) AS DECIMAL(18,2)) END AS opening_balance
    FROM account_applications
), v AS (SELECT *, account_no IS NOT NULL AND opening_balance IS NOT NULL AS valid FROM a),
f AS (SELECT account_no, min(seq) AS first_seq FROM v WHERE valid GROUP BY account_no)
SELECT v.seq, v.account_no, v.name, v.opening_balance,
       CASE WHEN NOT v.valid THEN 'INVALID_INPUT'
            WHEN v.account_no IN (SELECT account_no FROM bank_accounts) THEN 'DUPLICATE_ACCOUNT'
            WHEN v.seq = f.first_seq THEN 'OPENED' ELSE 'DUPLICATE_ACCOUNT' END AS status
FROM v LEFT JOIN f ON f.account_no = v.account_no
"""
