"""File readers: headed CSV bound by header name, text and JSON lines."""

import uuid

import pytest
from tradeloom.session import shared_dir
from tradeloom.sources import files


def write_file(spark, name, content):
    from pathlib import Path

    folder = Path(shared_dir(spark).removeprefix("file:")) / f"test-files-{uuid.uuid4().hex[:8]}"
    folder.mkdir(parents=True)
    path = folder / name
    path.write_text(content, encoding="utf-8", newline="")
    return str(path)


def test_headed_csv_binds_by_name(spark):
    # Made-up daily trade files; the second lists its columns in another order.
    a = write_file(spark, "trade_day1.csv", "Trade_ID,Investor_ID,Quantity\r\n1001,INV001,100\r\n1002,INV002,50")
    b = write_file(spark, "trade_day2.csv", "Quantity,Trade_ID,Investor_ID\r\n20,1004,INV001\r\n")
    df = files.read_layouts(spark, {("Trade_ID", "Investor_ID", "Quantity"): [a],
                                    ("Quantity", "Trade_ID", "Investor_ID"): [b]}, tag_file=True)
    got = sorted((r["Trade_ID"], r["Investor_ID"], r["Quantity"], r["file_name"]) for r in df.collect())
    assert got == [("1001", "INV001", "100", "trade_day1.csv"), ("1002", "INV002", "50", "trade_day1.csv"),
                   ("1004", "INV001", "20", "trade_day2.csv")]


def test_headed_csv_reordered_header_fails(spark):
    a = write_file(spark, "swapped.csv", "Investor_ID,Trade_ID,Quantity\nINV1,1,5\n")
    with pytest.raises(Exception):
        files.read_headed_csv(spark, a, ["Trade_ID", "Investor_ID", "Quantity"]).collect()
