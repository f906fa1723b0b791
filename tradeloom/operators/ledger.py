"""Bank ledger: resolve accounts, replay requests with the overdraft guard, derive postings.

Requests arrive as text in arrival order (``seq``). The replay parses them
natively, joins the account master, shuffles once by account_no, sorts each
partition by (account_no, seq) and folds it with ``ledger_fold`` in the
Python workers over Arrow batches. Requests of very active accounts are cut
into blocks, and only blocks in which a debit can be refused are folded.
Everything downstream (postings, balances, history, audit events, reports) is
native DataFrame work over the replay's outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions.parsing import MONEY, WIDE_MONEY, is_plain_decimal, parse_digits, parse_money, trimmed
from tradeloom.operators import ledger_fold as fold
from tradeloom.session import cut_lineage

MONEY_KINDS = ["DEPOSIT", "WITHDRAW", "PAYMENT"]
DEBIT_KINDS = ["WITHDRAW", "PAYMENT"]
FIRST_TRANSACTION_ID = 1001
FRAUD_THRESHOLD = 50000
CASHBACK = 100
# Width, in seq values, of the buckets that number postings without gaps.
ID_BUCKET_WIDTH = 1 << 20

# Accounts with more requests than this are cut into blocks of at most so many.
BLOCK_REQUESTS = 1 << 18

OUTCOME_COLUMNS = ["seq", "account_no", "kind", "amount", "status", "balance_after"]


def cents(c: Column) -> Column:
    return (c * F.lit(100)).cast("bigint")


def from_cents(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with account_no and amount parsed from text (NULL when unparsable)."""
    return requests.select(
        "seq",
        parse_digits("account_no_text").alias("account_no"),
        "kind",
        parse_money("amount_text").alias("amount"),
        F.col("amount_text").isNotNull().alias("has_amount_text"),
        "date_text",
        "method",
        "requested_at",
    )


def parse_request_amounts(requests: DataFrame) -> DataFrame:
    """seq, amount parsed from text, and whether a present text failed to parse."""
    amount = parse_money("amount_text")
    return requests.select(
        "seq", amount.alias("amount"), (F.col("amount_text").isNotNull() & amount.isNull()).alias("invalid_input")
    )


def _account_master(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_no", "name", "opening_balance", F.lit(True).alias("known"))


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """seq, parsed account_no and FOUND, CUSTOMER_NOT_FOUND or INVALID_INPUT."""
    parsed = requests.select("seq", parse_digits("account_no_text").alias("account_no"))
    ids = accounts.select("account_no", F.lit(True).alias("known"))
    joined = parsed.join(ids, "account_no", "left")
    resolution = (
        F.when(F.col("account_no").isNull(), F.lit(fold.STATUS_INPUT))
        .when(F.col("known").isNull(), F.lit(fold.STATUS_NOT_FOUND))
        .otherwise(F.lit("FOUND"))
    )
    return joined.select("seq", "account_no", resolution.alias("resolution"))


def _check_code() -> Column:
    kind = F.col("kind")
    amount = F.col("amount")
    return (
        F.when(F.col("known").isNull(), F.lit(fold.NOT_FOUND))
        .when(kind == "BALANCE", F.lit(fold.BALANCE_OK))
        .when(~F.coalesce(kind.isin(*MONEY_KINDS), F.lit(False)), F.lit(fold.REJECT_INPUT))
        .when(amount.isNull(), F.lit(fold.REJECT_INPUT))
        .when(amount <= 0, F.lit(fold.REJECT_AMOUNT))
        .otherwise(F.lit(fold.PENDING))
    )


def fold_input(parsed_known: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parsed requests with a parsed account number, checked and ready for the fold."""
    joined = parsed_known.join(_account_master(accounts), "account_no", "left")
    return joined.select(
        "account_no", "seq", "kind", "amount", "date_text", "method", "requested_at", "name",
        _check_code().cast("int").alias("check_code"),
        F.coalesce(F.col("kind").isin(*DEBIT_KINDS), F.lit(False)).alias("is_debit"),
        cents(F.col("amount")).alias("amount_cents"),
        cents(F.col("opening_balance")).alias("opening_cents"),
    )


FOLDED = [("status", T.StringType()), ("balance_cents", T.LongType()), ("posting_no", T.LongType())]


def fold_accounts(rows: DataFrame) -> DataFrame:
    """Outcomes of checked requests, each account folded in one task."""
    kept = [f for f in rows.schema.fields if f.name not in fold.FOLD_INPUTS or f.name == "account_no"]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in FOLDED])
    return rows.repartition("account_no").sortWithinPartitions("account_no", "seq").mapInArrow(fold.fold_partition, schema)


def fold_blocks(rows: DataFrame, block_requests: int) -> DataFrame:
    """The same outcomes for known accounts, spread over blocks of consecutive seq.

    Refusals only ever raise later balances. A block therefore refuses nothing
    if its lowest balance after a debit stays above zero with every earlier
    debit paid out, which block totals tell. Only the other blocks are folded,
    for the debits they refuse; all balances are then sums.
    """
    pending = F.col("check_code") == fold.PENDING
    delta = F.when(pending, F.when(F.col("is_debit"), -F.col("amount_cents")).otherwise(F.col("amount_cents"))).otherwise(F.lit(0))
    within = Window.partitionBy("account_no", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("account_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(c: str) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    rows = cut_lineage(rows.withColumn("block", F.expr(f"seq div {block_requests}")).withColumn("sum_cents", F.sum(delta).over(within)))
    totals = rows.groupBy("account_no", "block").agg(
        F.sum(delta).alias("total"), F.min(F.when(pending & F.col("is_debit"), F.col("sum_cents"))).alias("lowest"), F.first("opening_cents").alias("opening_cents"))
    blocks = cut_lineage(totals.withColumn("before_cents", F.col("opening_cents") + before("total")).drop("opening_cents"))
    doubtful = blocks.where(F.col("before_cents") + F.col("lowest") < 0).select("account_no", "block", "before_cents")
    looked_at = rows.select("account_no", "seq", "block", "check_code", "is_debit", "amount_cents").join(doubtful, ["account_no", "block"])
    refused = cut_lineage(looked_at.repartition("account_no").sortWithinPartitions("account_no", "seq").mapInArrow(
        fold.refused_debits, "seq bigint, account_no bigint, block bigint, amount_cents bigint"))

    marked = rows.join(refused.select("account_no", "block", "seq", F.lit(True).alias("refused")), ["account_no", "block", "seq"], "left")
    posted = (pending & F.col("refused").isNull()).cast("bigint")
    marked = marked.withColumn("back", F.sum(F.when(F.col("refused"), F.col("amount_cents")).otherwise(0)).over(within)).withColumn("nth", F.sum(posted).over(within))
    valid = rows.groupBy("account_no", "block").agg(F.sum(pending.cast("bigint")).alias("valid"))
    given_back = refused.groupBy("account_no", "block").agg(F.sum("amount_cents").alias("kept"), F.count("*").alias("n"))
    offsets = blocks.join(valid, ["account_no", "block"]).join(given_back, ["account_no", "block"], "left").fillna(0, ["kept", "n"]).select(
        "account_no", "block", (F.col("before_cents") + before("kept")).alias("start"), (before("valid") - before("n")).alias("earlier_postings"))
    status = F.when(F.col("refused"), fold.STATUS_INSUFFICIENT)
    for code, name in ((fold.PENDING, fold.STATUS_OK), (fold.BALANCE_OK, fold.STATUS_OK), (fold.REJECT_AMOUNT, fold.STATUS_AMOUNT)):
        status = status.when(F.col("check_code") == code, name)
    kept = [c for c in rows.columns if c not in (*fold.FOLD_INPUTS, "block", "sum_cents") or c == "account_no"]
    return marked.join(offsets, ["account_no", "block"]).select(
        *kept, status.otherwise(fold.STATUS_INPUT).alias("status"), (F.col("start") + F.col("sum_cents") + F.col("back")).alias("balance_cents"),
        F.when(posted == 1, F.col("earlier_postings") + F.col("nth")).alias("posting_no"))


def fold_requests(rows: DataFrame, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """Outcomes of checked requests: status, balance_cents after each and posting_no; other columns stay."""
    busy = rows.where(F.col("check_code") != fold.NOT_FOUND).groupBy("account_no").count().where(F.col("count") > block_requests).select("account_no")
    busy = cut_lineage(busy)
    if busy.isEmpty():
        return fold_accounts(rows)
    calm = fold_accounts(rows.join(busy, "account_no", "left_anti"))
    return calm.unionByName(fold_blocks(rows.join(busy, "account_no", "left_semi"), block_requests))


def replay(accounts: DataFrame, requests: DataFrame, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """Outcome of every request: status and the balance after it.

    Columns: seq, account_no, kind, amount, status, balance_after, and
    date_text, method, requested_at, name, posting_no (the account's running
    count of accepted money movements) for later reports.
    """
    parsed = parse_requests(requests)
    unparsable = parsed.where(F.col("account_no").isNull())
    known = parsed.where(F.col("account_no").isNotNull())
    folded = fold_requests(fold_input(known, accounts), block_requests).select(
        "seq", "account_no", "kind", "amount", "status",
        from_cents(F.col("balance_cents")).alias("balance_after"),
        "date_text", "method", "requested_at", "name", "posting_no",
    )
    rejected = unparsable.select(
        "seq", "account_no", "kind", "amount", F.lit(fold.STATUS_INPUT).alias("status"),
        F.lit(None).cast(MONEY).alias("balance_after"),
        "date_text", "method", "requested_at", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("bigint").alias("posting_no"),
    )
    return folded.unionByName(rejected)


def outcomes(replayed: DataFrame) -> DataFrame:
    return replayed.select(*OUTCOME_COLUMNS)


def gapless_ids(df: DataFrame, order_col: str, start: int, id_col: str, width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Number rows start, start+1, ... in ``order_col`` order without a global sort.

    Rows are bucketed by ``order_col div width``; bucket sizes are counted,
    a running sum over the small bucket table gives each bucket's offset,
    and ``row_number`` within a bucket (at most ``width`` rows, as the order
    column is unique) completes the id. The offsets join is left to adaptive
    execution, which broadcasts it when its measured size is small.
    """
    bucket = F.expr(f"{order_col} div {width}")
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = with_bucket.join(offsets, "_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def postings(replayed: DataFrame, start: int = FIRST_TRANSACTION_ID) -> DataFrame:
    """Accepted money movements with one gapless transaction id sequence in seq order.

    Columns: transaction_id, seq, account_no, date_text, signed_amount, and
    balance (after the posting), line_no (per account) and method, kind.
    """
    money = replayed.where((F.col("status") == fold.STATUS_OK) & F.col("kind").isin(*MONEY_KINDS))
    signed = F.when(F.col("kind") == "DEPOSIT", F.col("amount")).otherwise(-F.col("amount")).cast(MONEY)
    rows = money.select(
        "seq", "account_no", "date_text", signed.alias("signed_amount"),
        F.col("balance_after").alias("balance"), F.col("posting_no").cast("int").alias("line_no"),
        "kind", "method",
    )
    return gapless_ids(rows, "seq", start, "transaction_id").select(
        "transaction_id", "seq", "account_no", "date_text", "signed_amount", "balance", "line_no", "kind", "method"
    )


def closing_balances(accounts: DataFrame, posted: DataFrame) -> DataFrame:
    """Opening balance plus all signed amounts, idle accounts included."""
    per_account = posted.groupBy("account_no").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("signed_amount").alias("_total")
    )
    return accounts.join(per_account, "account_no", "left").select(
        "account_no", "name", "opening_balance",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        (F.col("opening_balance") + F.coalesce("_total", F.lit(0))).cast(MONEY).alias("closing_balance"),
    )


def running_balance(posted: DataFrame) -> DataFrame:
    """Balance after each posting; the replay already carries it, so no window is needed."""
    return posted.select("transaction_id", "account_no", "signed_amount", "balance")


def transaction_history(posted: DataFrame) -> DataFrame:
    """Statement lines per account in seq order, Deposit or Withdrawal with the absolute amount."""
    kind = F.when(F.col("signed_amount") > 0, F.lit("Deposit")).otherwise(F.lit("Withdrawal"))
    return posted.select(
        "account_no", "line_no", "transaction_id", "date_text", kind.alias("type"),
        F.abs("signed_amount").cast(MONEY).alias("amount"),
    )


def monthly_statements(accounts: DataFrame, replayed: DataFrame) -> DataFrame:
    """Opening balance, money in and out and closing balance of every account and month, idle ones included.

    Months run from the first to the last with a posting of any account; a
    posting belongs to the month it was requested in. Amounts are summed per
    account and month first, so the calendar only meets those sums.
    """
    kinds = {"deposits": "DEPOSIT", "withdrawals": "WITHDRAW", "payments": "PAYMENT"}
    posted = replayed.where((F.col("status") == fold.STATUS_OK) & F.col("kind").isin(*MONEY_KINDS))
    monthly = cut_lineage(posted.groupBy("account_no", F.to_date(F.trunc("requested_at", "month")).alias("month")).agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0)).cast(WIDE_MONEY).alias(c) for c, kind in kinds.items()],
        F.count("*").alias("postings")))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    calendar = accounts.select("account_no", "opening_balance").join(F.broadcast(span)).select("account_no", "opening_balance", months)
    rows = calendar.join(monthly, ["account_no", "month"], "left").fillna(0, [*kinds, "postings"])
    change = F.col("deposits") - F.col("withdrawals") - F.col("payments")
    upto = Window.partitionBy("account_no").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("opening_balance") + F.sum(change).over(upto)
    return rows.withColumn("closing_balance", closing.cast(WIDE_MONEY)).select(
        "account_no", "month", (F.col("closing_balance") - change).cast(WIDE_MONEY).alias("opening_balance"), *kinds, "postings", "closing_balance")


DUPLICATE_ACCOUNT = "DUPLICATE_ACCOUNT"


def counter_session(accounts: DataFrame, reserved: DataFrame, requests: DataFrame) -> DataFrame:
    """A counter's requests in seq order, where accounts are created and then used: seq, action, account_no, amount, status, balance_after.

    A number is created once, by the first request with a proper opening
    balance, unless it has an account or is reserved. Until then, requests for
    it find no customer. The overdraft guard is that of ``replay``.
    """
    taken = accounts.select("account_no", "opening_balance", F.lit(True).alias("known")).unionByName(
        reserved.join(accounts, "account_no", "left_anti").select("account_no", F.lit(None).cast(MONEY).alias("opening_balance"), F.lit(False).alias("known")))
    asked = requests.select("seq", "action", "account_no", parse_money("amount_text").alias("amount"), F.col("action").alias("kind"))
    create = F.col("action") == "CREATE"
    first = asked.where(create & F.col("amount").isNotNull()).join(taken, "account_no", "left_anti").groupBy("account_no").agg(
        F.min(F.struct("seq", "amount")).alias("created"))
    placed = asked.join(taken, "account_no", "left").join(first, "account_no", "left")
    # Reserved numbers and those created later have no account yet.
    exists = F.coalesce(F.col("known"), F.col("created.seq") <= F.col("seq"), F.lit(False))
    opens = create & F.coalesce(F.col("created.seq") == F.col("seq"), F.lit(False))
    placed = placed.withColumn("exists", exists).withColumn("opens", opens).withColumn("reserved", F.coalesce(~F.col("known"), F.lit(False)))
    checked = placed.where("exists").withColumn("known", F.lit(True)).select(
        "seq", "action", "account_no", "amount", "opens", F.when(F.col("opens"), fold.BALANCE_OK).otherwise(_check_code()).cast("int").alias("check_code"),
        F.coalesce(F.col("action").isin(*DEBIT_KINDS), F.lit(False)).alias("is_debit"), cents(F.col("amount")).alias("amount_cents"),
        cents(F.coalesce("opening_balance", "created.amount")).alias("opening_cents"))
    status = F.when((F.col("action") == "CREATE") & ~F.col("opens"), DUPLICATE_ACCOUNT).otherwise(F.col("status"))
    done = fold_requests(checked).select("seq", "action", "account_no", "amount", status.alias("status"), from_cents(F.col("balance_cents")).alias("balance_after"))
    missing = F.when(F.col("account_no").isNull(), fold.STATUS_INPUT).when(create & F.col("reserved"), DUPLICATE_ACCOUNT).when(create, fold.STATUS_INPUT)
    refused = placed.where("not exists").select(
        "seq", "action", "account_no", "amount", missing.otherwise(fold.STATUS_NOT_FOUND).alias("status"), F.lit(None).cast(MONEY).alias("balance_after"))
    return done.unionByName(refused)


def session_accounts(accounts: DataFrame, session: DataFrame) -> DataFrame:
    """All accounts after a counter session, those created in it included, with their closing balances."""
    last = session.where(F.col("balance_after").isNotNull()).groupBy("account_no").agg(F.max_by("balance_after", "seq").alias("last"))
    return accounts.select("account_no", "opening_balance").join(last, "account_no", "full").select(
        "account_no", F.coalesce("last", "opening_balance").alias("closing_balance"))


def inactive_accounts(accounts: DataFrame, posted: DataFrame) -> DataFrame:
    return accounts.join(posted.select("account_no"), "account_no", "left_anti").select(
        "account_no", "name", "opening_balance"
    )


def fraud_transactions(posted: DataFrame, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Postings whose absolute amount is strictly above the threshold."""
    return posted.where(F.abs("signed_amount") > F.lit(threshold)).select(
        "transaction_id", "account_no", "date_text", "signed_amount"
    )


def cashback_preview(posted: DataFrame, cashback: int = CASHBACK) -> DataFrame:
    """Every posted amount plus a flat cashback, withdrawals included; nothing is changed."""
    return posted.select(
        "transaction_id", "account_no", "signed_amount",
        (F.col("signed_amount") + F.lit(cashback)).cast(MONEY).alias("preview_amount"),
    )


def audit_events(replayed: DataFrame) -> DataFrame:
    """One event per logged outcome: OK is INFO, INSUFFICIENT_BALANCE WARNING, INVALID_INPUT ERROR."""
    status = F.col("status")
    level = (
        F.when(status == fold.STATUS_OK, F.lit("INFO"))
        .when(status == fold.STATUS_INSUFFICIENT, F.lit("WARNING"))
        .when(status == fold.STATUS_INPUT, F.lit("ERROR"))
    )
    account = F.coalesce(F.col("account_no").cast("string"), F.lit("?"))
    amount = F.coalesce(F.col("amount").cast("string"), F.lit("-"))
    message = F.format_string("%s %s on account %s, amount %s", F.col("kind"), status, account, amount)
    return replayed.where(level.isNotNull()).select("seq", level.alias("level"), "status", message.alias("message"))


def balance_inquiries(replayed: DataFrame) -> DataFrame:
    """Balance inquiries answered with the name and the balance at that point."""
    return replayed.where((F.col("kind") == "BALANCE") & (F.col("status") == fold.STATUS_OK)).select(
        "seq", "account_no", "name", F.col("balance_after").alias("balance")
    )


def overdraft_attempts(replayed: DataFrame) -> DataFrame:
    return (
        replayed.where(F.col("status") == fold.STATUS_INSUFFICIENT)
        .groupBy("account_no")
        .agg(
            F.count(F.lit(1)).alias("refused"),
            F.sum("amount").cast(WIDE_MONEY).alias("refused_amount"),
            F.min("seq").alias("first_seq"),
        )
    )


def payment_method_totals(replayed: DataFrame) -> DataFrame:
    ok_payments = replayed.where((F.col("kind") == "PAYMENT") & (F.col("status") == fold.STATUS_OK))
    return ok_payments.groupBy(F.upper(F.trim("method")).alias("method")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(WIDE_MONEY).alias("amount")
    )


def request_status_daily(replayed: DataFrame) -> DataFrame:
    return replayed.groupBy(F.to_date("requested_at").alias("day"), "kind", "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def approx_daily_active_accounts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct parsed account numbers per request day."""
    parsed = requests.select(F.to_date("requested_at").alias("day"), parse_digits("account_no_text").alias("account_no"))
    # NULL account numbers are not counted, but their day still gets a row.
    return parsed.groupBy("day").agg(F.approx_count_distinct("account_no", rsd).alias("active_accounts"))


def post_deposits(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Deposit requests accepted or rejected; deposits never depend on the balance."""
    deposits = parse_requests(requests.where(F.col("kind") == "DEPOSIT"))
    ids = accounts.select("account_no", F.lit(True).alias("known"))
    joined = deposits.join(ids, "account_no", "left")
    status = (
        F.when(F.col("account_no").isNull(), F.lit(fold.STATUS_INPUT))
        .when(F.col("known").isNull(), F.lit(fold.STATUS_NOT_FOUND))
        .when(F.col("amount").isNull(), F.lit(fold.STATUS_INPUT))
        .when(F.col("amount") <= 0, F.lit(fold.STATUS_AMOUNT))
        .otherwise(F.lit(fold.STATUS_OK))
    )
    return joined.select("seq", "account_no", "amount", status.alias("status")).withColumn(
        "signed_amount", F.when(F.col("status") == fold.STATUS_OK, F.col("amount")).cast(MONEY)
    )


def settle_payments(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Payments alone, debited in seq order from the opening balance."""
    replayed = replay(accounts, requests.where(F.col("kind") == "PAYMENT"))
    return replayed.select(
        "seq", "account_no", "amount", F.upper(F.trim("method")).alias("method"), "status", "balance_after"
    )


def open_accounts(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Status of each application: OPENED, DUPLICATE_ACCOUNT or INVALID_INPUT.

    A number is taken once, by the first valid application for it that is
    not already in the master; invalid applications take no number.
    """
    balance_text = trimmed("opening_balance_text")
    apps = applications.select(
        "seq", "account_no", "name",
        F.when(is_plain_decimal("opening_balance_text"), F.round(balance_text.try_cast("decimal(30,12)"), 2))
        .cast(MONEY).alias("opening_balance"),
    )
    valid = F.col("account_no").isNotNull() & F.col("opening_balance").isNotNull()
    existing = accounts.select("account_no", F.lit(True).alias("_exists"))
    first_valid = (
        apps.where(valid)
        .groupBy("account_no")
        .agg(F.min("seq").alias("_first_seq"))
    )
    joined = apps.join(existing, "account_no", "left").join(first_valid, "account_no", "left")
    status = (
        F.when(~valid, F.lit("INVALID_INPUT"))
        .when(F.col("_exists").isNotNull(), F.lit("DUPLICATE_ACCOUNT"))
        .when(F.col("seq") == F.col("_first_seq"), F.lit("OPENED"))
        .otherwise(F.lit("DUPLICATE_ACCOUNT"))
    )
    return joined.select("seq", "account_no", "name", "opening_balance", status.alias("status"))
