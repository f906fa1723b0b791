"""The overdraft fold: array folding of long account runs equals the row loop."""

import random

import pyarrow as pa

from tradeloom.operators import ledger_fold as fold


def row_loop(rows):
    out, current, balance, postings = [], None, 0, 0
    for account, code, is_debit, amount, opening in rows:
        if code == fold.NOT_FOUND:
            out.append((fold.STATUS_NOT_FOUND, None, None))
            continue
        if account != current:
            current, balance, postings = account, opening, 0
        status, balance, ok = fold.step(balance, code, is_debit, amount)
        postings += ok
        out.append((status, balance, postings if ok else None))
    return out


def run_fold(rows, batch_rows):
    names = ["account_no", "check_code", "is_debit", "amount_cents", "opening_cents"]
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
    batches = []
    for start in range(0, len(rows), batch_rows):
        chunk = rows[start:start + batch_rows]
        batches.append(pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in chunk], t) for i, t in enumerate(types)], names=names))
    out = []
    for b in fold.fold_partition(iter(batches)):
        out += list(zip(b.column("status").to_pylist(), b.column("balance_cents").to_pylist(),
                        b.column("posting_no").to_pylist()))
    return out


def test_long_runs_match_row_loop():
    rng = random.Random(7)
    rows = []
    for account in range(12):
        opening = rng.choice([-5000, -900_000, 0, 500, 100_000, 5_000_000])
        length = rng.choice([1, 3, 63, 64, 65, 700, 5000])
        unknown = account == 5
        for _ in range(length):
            code = fold.NOT_FOUND if unknown else rng.choice(
                [fold.PENDING] * 8 + [fold.BALANCE_OK, fold.REJECT_INPUT, fold.REJECT_AMOUNT])
            amount = rng.choice([1, 50, 999, 20_000, 250_000]) if code == fold.PENDING else None
            rows.append((account, code, rng.random() < 0.6, amount, None if unknown else opening))
    expected = row_loop(rows)
    for batch_rows in (17, 1000, 100_000):
        assert run_fold(rows, batch_rows) == expected
    assert any(s == fold.STATUS_INSUFFICIENT for s, _, _ in expected)


def test_deposits_on_an_overdrawn_account_are_accepted():
    rows = [(1, fold.PENDING, False, 100, -5000)] * 70
    assert run_fold(rows, 1000) == [(fold.STATUS_OK, -5000 + 100 * k, k) for k in range(1, 71)]
