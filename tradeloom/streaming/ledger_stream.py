"""The bank ledger over an endless request feed, with per-account state.

Requests are parsed and checked natively and joined to the static account
master; rows with a parsed account number are grouped with those of other
accounts and folded by ``AccountLedger`` with ``transformWithStateInPandas``.
The state is a balance and the last applied seq per account, kept in RocksDB
and so outside the executors' heap, with no expiry, since balances never
expire. One call and one state entry serve all accounts of a group: a call for
each account costs far more than folding its few requests. A request whose seq
is not above the account's last applied seq is LATE and not applied. Each
micro-batch's outcomes (and fraud alerts) are written to a folder named by
batch id with overwrite, so a batch replayed after a failure replaces its own
output and nothing is appended twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tradeloom.operators import ledger
from tradeloom.operators import ledger_fold as fold
from tradeloom.streaming.state import start_with_rocksdb

STATUS_LATE = "LATE"
STATE_SCHEMA = "accounts binary, balances binary, last_seqs binary"
OUT_SCHEMA = "seq long, account_no long, kind string, amount_cents long, has_amount boolean, status string, balance_cents long"
# Groups over which accounts are dealt; a checkpoint only fits the number that it was written with.
ACCOUNT_GROUPS = 2048
# Requests folded and returned at a time.
PIECE_REQUESTS = 16_384


class AccountLedger(StatefulProcessor):
    """Folds the requests of a group of accounts in a micro-batch onto their stored balances.

    Requests may arrive in any order, so those of a batch are gathered before
    they are sorted, as plain numbers of some 30 bytes a request. Everything
    larger (balances, statuses, rows to return) exists for one piece at a time.
    The state is three packed arrays, sorted by account.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ledger = handle.getValueState("ledger", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kinds: dict[str | None, int] = {}
        parts = []
        for frame in rows:
            kind = [kinds.setdefault(k, len(kinds)) for k in frame["kind"]]
            parts.append((frame["account_no"].to_numpy(np.int64), frame["seq"].to_numpy(np.int64), frame["check_code"].to_numpy(np.int8),
                          frame["is_debit"].to_numpy(bool), frame["amount_cents"].to_numpy(np.int64), frame["has_amount"].to_numpy(bool),
                          frame["opening_cents"].to_numpy(np.int64), np.array(kind, np.int32)))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        parts.clear()
        order = np.lexsort((columns[1], columns[0]))
        account, seq, codes, debit, amount, has_amount, balance, kind = (c[order] for c in columns)
        names = np.array(list(kinds), object)

        stored = [np.frombuffer(x, np.int64) for x in self.ledger.get()] if self.ledger.exists() else [np.zeros(0, np.int64)] * 3
        first = np.flatnonzero(np.concatenate(([True], account[1:] != account[:-1])))
        last = np.concatenate((first[1:], [len(account)])) - 1
        # What is stored of each account that the batch touches; the balance of all others is their opening one.
        place = np.searchsorted(stored[0], account[first])
        seen = np.flatnonzero(np.isin(account[first], stored[0]))
        applied = np.full(len(first), np.iinfo(np.int64).min)
        balance[first[seen]], applied[seen] = stored[1][place[seen]], stored[2][place[seen]]

        # Rows that repeat a seq, or come after a later one was applied, are late; they change nothing.
        before = np.concatenate(([0], seq[:-1]))
        before[first] = applied
        known = codes != fold.NOT_FOUND
        late = known & (seq <= np.maximum(before, np.repeat(applied, last - first + 1)))
        codes[late] = fold.BALANCE_OK

        def pieces() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(seq), PIECE_REQUESTS):
                piece = slice(at, at + PIECE_REQUESTS)
                yield pa.RecordBatch.from_arrays([pa.array(c[piece]) for c in (account, codes, debit, amount, balance)], names=list(fold.FOLD_INPUTS))

        after = np.zeros(len(seq), np.int64)
        for at, done in zip(range(0, len(seq), PIECE_REQUESTS), fold.fold_partition(pieces())):
            piece = slice(at, at + PIECE_REQUESTS)
            after[piece] = done["balance_cents"].fill_null(0).to_numpy()
            yield pd.DataFrame({
                "seq": seq[piece], "account_no": account[piece], "kind": names[kind[piece]], "amount_cents": amount[piece], "has_amount": has_amount[piece],
                "status": np.where(late[piece], STATUS_LATE, done["status"].to_numpy(zero_copy_only=False)),
                "balance_cents": pd.arrays.IntegerArray(after[piece].copy(), ~known[piece])})

        touched = known[first]
        latest = [account[last], after[last], np.maximum(seq[last], applied)]
        # The batch's values come first, so that the first place of each account holds its latest ones.
        merged = [np.concatenate((new[touched], old)) for new, old in zip(latest, stored)]
        _, place = np.unique(merged[0], return_index=True)
        self.ledger.update(tuple(c[place].tobytes() for c in merged))

    def close(self) -> None:
        pass


def ledger_outcomes_stream(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Streaming outcomes: seq, account_no, kind, amount, status, balance_after."""
    parsed = ledger.parse_requests(requests)
    prepared = ledger.fold_input(parsed.where(F.col("account_no").isNotNull()), accounts)
    # Amounts travel as whole cents without nulls: a column with nulls would reach the fold as floating point.
    narrow = prepared.select(
        "account_no", "seq", "kind", "check_code", "is_debit", F.coalesce("amount_cents", F.lit(0)).alias("amount_cents"),
        F.col("amount_cents").isNotNull().alias("has_amount"), F.coalesce("opening_cents", F.lit(0)).alias("opening_cents"))
    grouped = narrow.withColumn("account_group", F.pmod(F.xxhash64("account_no"), F.lit(ACCOUNT_GROUPS))).groupBy("account_group")
    folded = grouped.transformWithStateInPandas(AccountLedger(), OUT_SCHEMA, "Append", "None").select(
        "seq", "account_no", "kind", F.when(F.col("has_amount"), ledger.from_cents(F.col("amount_cents"))).alias("amount"), "status",
        ledger.from_cents(F.col("balance_cents")).alias("balance_after")
    )
    unparsable = parsed.where(F.col("account_no").isNull()).select(
        "seq", "account_no", "kind", "amount", F.lit(fold.STATUS_INPUT).alias("status"),
        F.lit(None).cast("decimal(18,2)").alias("balance_after"),
    )
    return folded.unionByName(unparsable)


def fraud_alerts(outcomes: DataFrame, threshold: int = ledger.FRAUD_THRESHOLD) -> DataFrame:
    """OK postings whose absolute amount is strictly above the threshold."""
    signed = F.when(F.col("kind") == "DEPOSIT", F.col("amount")).otherwise(-F.col("amount")).cast("decimal(18,2)")
    posted = outcomes.where((F.col("status") == fold.STATUS_OK) & F.col("kind").isin(*ledger.MONEY_KINDS))
    return posted.select("seq", "account_no", signed.alias("signed_amount")).where(F.abs("signed_amount") > threshold)


def start_ledger_stream(requests: DataFrame, accounts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the ledger stream writing outcomes and alerts per micro-batch; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Alerts come from the written outcomes, so the requests are folded once.
        outcomes = f"{out_dir}/outcomes/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(outcomes)
        fraud_alerts(batch.sparkSession.read.schema(batch.schema).parquet(outcomes)).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")

    writer = ledger_outcomes_stream(requests, accounts).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_rocksdb(requests.sparkSession, writer)
