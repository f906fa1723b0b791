"""The per-account overdraft fold, run inside Spark tasks over Arrow batches.

Whether a debit succeeds depends on which earlier debits of the same
account succeeded, so the guard is a sequential fold and not a window sum
(from 100, debits of 80, 50 and 20 give accept, reject, accept). The fold
reads a partition already sorted by (account_no, seq) batch by batch,
carrying only the current account and its balance between batches, so
memory stays bounded however many requests an account has.

Amounts are integer cents. The static checks (parsing, known account,
kind, positive amount) are done natively beforehand and arrive as a code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Codes of the checks done before the fold.
PENDING = 0  # a valid deposit or debit: the fold applies it
BALANCE_OK = 1  # a balance inquiry: OK, reports the balance
REJECT_INPUT = 2  # INVALID_INPUT on a known account
REJECT_AMOUNT = 3  # INVALID_AMOUNT on a known account
NOT_FOUND = 4  # CUSTOMER_NOT_FOUND: no balance

STATUS_OK = "OK"
STATUS_INSUFFICIENT = "INSUFFICIENT_BALANCE"
STATUS_INPUT = "INVALID_INPUT"
STATUS_AMOUNT = "INVALID_AMOUNT"
STATUS_NOT_FOUND = "CUSTOMER_NOT_FOUND"

_STATIC_STATUS = {BALANCE_OK: STATUS_OK, REJECT_INPUT: STATUS_INPUT, REJECT_AMOUNT: STATUS_AMOUNT, NOT_FOUND: STATUS_NOT_FOUND}
# Statuses as small codes inside the fold, named once per batch.
STATUS_NAMES = [STATUS_OK, STATUS_INSUFFICIENT, STATUS_INPUT, STATUS_AMOUNT, STATUS_NOT_FOUND]
_STATUS_CODE = {name: i for i, name in enumerate(STATUS_NAMES)}

# Columns the fold reads; every other input column passes through unchanged.
FOLD_INPUTS = ("account_no", "check_code", "is_debit", "amount_cents", "opening_cents")


def step(balance: int, code: int, is_debit: bool, amount: int) -> tuple[str, int, bool]:
    """One request against a known account: (status, balance after, posted)."""
    if code == PENDING:
        if is_debit:
            if amount > balance:
                return STATUS_INSUFFICIENT, balance, False
            return STATUS_OK, balance - amount, True
        return STATUS_OK, balance + amount, True
    return _STATIC_STATUS[code], balance, False


# Account runs at least this long are folded with array operations.
LONG_RUN = 64
# Block size of the failure search in long runs.
BLOCK = 2048


def fold_run(balance: int, codes: np.ndarray, debit: np.ndarray, amount: np.ndarray):
    """Fold one account's run of requests with array operations.

    With every valid request applied, the balance after row k would be
    ``balance + P[k]`` (P the running sum of signed amounts). A debit is
    refused exactly when that balance, raised by the amounts of debits
    refused so far, is negative; refusals only raise later balances, so each
    refusal is found as the first debit with P[k] below a falling threshold.
    Deposits and other requests are never refused, however low the balance
    is. Blocks whose minimum is not below the threshold are skipped whole. Returns
    status codes (indexes into ``STATUS_NAMES``), balances after,
    accepted-posting flags and the final balance.
    """
    pending = codes == PENDING
    delta = np.where(pending, np.where(debit, -amount, amount), 0)
    prefix = np.cumsum(delta)
    n = len(prefix)
    after_debit = np.where(pending & debit, prefix, np.iinfo(np.int64).max)
    block_min = np.minimum.reduceat(after_debit, np.arange(0, n, BLOCK))
    refused = np.zeros(n, dtype=bool)
    threshold = -balance
    k = 0
    while k < n:
        block = k // BLOCK
        end = min((block + 1) * BLOCK, n)
        hits = np.flatnonzero(after_debit[k:end] < threshold)
        if len(hits):
            j = k + int(hits[0])
        else:
            later = np.flatnonzero(block_min[block + 1:] < threshold)
            if not len(later):
                break
            b = block + 1 + int(later[0])
            j = b * BLOCK + int(np.flatnonzero(after_debit[b * BLOCK:min((b + 1) * BLOCK, n)] < threshold)[0])
        refused[j] = True
        threshold -= int(amount[j])
        k = j + 1
    after = balance + prefix + np.cumsum(np.where(refused, amount, 0))
    posted = pending & ~refused
    statuses = np.select(
        [pending & refused, pending, codes == BALANCE_OK, codes == REJECT_AMOUNT],
        [_STATUS_CODE[STATUS_INSUFFICIENT], _STATUS_CODE[STATUS_OK], _STATUS_CODE[STATUS_OK], _STATUS_CODE[STATUS_AMOUNT]],
        _STATUS_CODE[STATUS_INPUT],
    )
    return statuses, after, posted, int(after[-1]) if n else balance


def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply requests of a partition sorted by (account_no, seq).

    Adds ``status``, ``balance_cents`` (after the request; NULL for unknown
    accounts) and ``posting_no`` (the running count of the account's
    accepted money movements, set on those rows only). Columns are read as
    arrays; short account runs are folded row by row, long ones with
    ``fold_run``.
    """
    current = None
    balance = 0
    postings = 0
    for batch in batches:
        n = batch.num_rows
        accounts = batch.column("account_no").to_numpy(zero_copy_only=False)
        codes = batch.column("check_code").to_numpy(zero_copy_only=False).astype(np.int64)
        debits = batch.column("is_debit").to_numpy(zero_copy_only=False).astype(bool)
        amounts = pc.fill_null(batch.column("amount_cents"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        openings = batch.column("opening_cents")
        status = np.zeros(n, dtype=np.int8)
        balance_out = np.zeros(n, dtype=np.int64)
        has_balance = np.zeros(n, dtype=bool)
        posting_out = np.zeros(n, dtype=np.int64)
        has_posting = np.zeros(n, dtype=bool)
        bounds = np.concatenate(([0], np.flatnonzero(accounts[1:] != accounts[:-1]) + 1, [n])) if n else []
        for i, j in zip(bounds[:-1], bounds[1:]):
            i, j = int(i), int(j)
            if codes[i] == NOT_FOUND:
                status[i:j] = _STATUS_CODE[STATUS_NOT_FOUND]
                continue
            if accounts[i] != current:
                current = accounts[i]
                balance = openings[i].as_py()
                postings = 0
            if j - i >= LONG_RUN:
                run_status, after, posted, balance = fold_run(balance, codes[i:j], debits[i:j], amounts[i:j])
                status[i:j] = run_status
                balance_out[i:j] = after
                numbers = postings + np.cumsum(posted)
                posting_out[i:j] = numbers
                has_posting[i:j] = posted
                postings = int(numbers[-1])
            else:
                for k, (code, debit, amount) in enumerate(zip(codes[i:j].tolist(), debits[i:j].tolist(),
                                                              amounts[i:j].tolist()), start=i):
                    name, balance, ok = step(balance, code, debit, amount)
                    status[k] = _STATUS_CODE[name]
                    if ok:
                        postings += 1
                        posting_out[k] = postings
                        has_posting[k] = True
                    balance_out[k] = balance
            has_balance[i:j] = True
        keep = [name for name in batch.schema.names if name not in FOLD_INPUTS or name == "account_no"]
        columns = [batch.column(name) for name in keep]
        columns += [
            pa.DictionaryArray.from_arrays(pa.array(status), pa.array(STATUS_NAMES)).cast(pa.string()),
            pa.array(balance_out, pa.int64(), mask=~has_balance),
            pa.array(posting_out, pa.int64(), mask=~has_posting),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=keep + ["status", "balance_cents", "posting_no"])


def refused_debits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seq, account_no, block and amount_cents of debits refused in some blocks of accounts.

    Rows come sorted by (account_no, seq) and hold every request of their
    block. ``before_cents`` is the balance before the block if no debit had
    ever been refused; what was refused since is carried along, so the blocks
    in between are not needed.
    """
    account = block = None
    refused = balance = 0
    for batch in batches:
        accounts, blocks, codes, debits, amounts, before = (
            pc.fill_null(batch.column(c), False if c == "is_debit" else 0).to_numpy(zero_copy_only=False)
            for c in ("account_no", "block", "check_code", "is_debit", "amount_cents", "before_cents"))
        edges = np.flatnonzero((accounts[1:] != accounts[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        hit = np.zeros(batch.num_rows, bool)
        for i, j in zip([0, *edges], [*edges, batch.num_rows]):
            if i == j:
                continue
            if accounts[i] != account:
                account, block, refused = accounts[i], None, 0
            if blocks[i] != block:
                block, balance = blocks[i], int(before[i]) + refused
            statuses, _, _, balance = fold_run(balance, codes[i:j], debits[i:j], amounts[i:j])
            hit[i:j] = statuses == _STATUS_CODE[STATUS_INSUFFICIENT]
            refused += int(amounts[i:j][hit[i:j]].sum())
        yield batch.select(["seq", "account_no", "block", "amount_cents"]).filter(pa.array(hit))
