"""CSV deliveries that come back unchanged, and previews of both ends of a table."""

from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from tradeloom.operators import sales
from tradeloom.plans import sales_jobs
from tradeloom.sources import sinks
from tradeloom.sources.tables import read_table

HARD_TEXTS = [None, "", " ", " a ", 'say "x"', '"', '""', "a,b", "two\nlines", "dos\r\nlines", "old\rmac", "\\", '\\"', "é日本", "null", "\\N", "#note", "\t", "'", "\n", '",']


def test_hard_texts_survive_the_delivery(spark, tmp_path):
    rows = [(k, text, None if k % 3 == 0 else D(k - 5)) for k, text in enumerate(HARD_TEXTS)] * 2
    table = spark.createDataFrame(rows, "sale_id bigint, product string, amount decimal(18,2)").repartition(3)
    back = sinks.deliver_csv(table, f"{tmp_path}/sales", sales_jobs.HEADER)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert spark.read.text(f"{tmp_path}/sales").where("value = 'ID,Product,Amount'").count() >= 1
    with pytest.raises(AnalysisException):
        sinks.deliver_csv(table, f"{tmp_path}/sales", sales_jobs.HEADER)


def test_delivery_fails_when_files_differ(spark, tmp_path, monkeypatch):
    """A reader that loses a row is made up here to stand for a damaged file."""
    table = spark.createDataFrame([(1, "a", D(1)), (2, "b", D(2))], "sale_id bigint, product string, amount decimal(18,2)")
    csv = type(spark.read).csv
    monkeypatch.setattr(type(spark.read), "csv", lambda self, path: csv(self, path).where("ID > 1"))
    with pytest.raises(RuntimeError, match="do not hold"):
        sinks.deliver_csv(table, f"{tmp_path}/sales", sales_jobs.HEADER)


@pytest.mark.parametrize("n", [0, 3, 15, 40])
def test_both_ends_keep_their_order(spark, n):
    got = sorted(tuple(r) for r in sales.head_and_tail(spark.range(n), "id").collect())
    ids = list(range(n))
    assert got == [("HEAD", k, i) for k, i in enumerate(ids[:10], 1)] + [("TAIL", k, i) for k, i in enumerate(ids[-10:], 1)]


def test_delivery_previews_the_sales(spark, small_dir):
    expected = [tuple(r) for r in read_table(spark, small_dir, "product_sales").orderBy("sale_id").collect()]
    got = [tuple(r)[2:] for r in sales_jobs.sales_file_delivery(spark, small_dir).orderBy("part", "position").collect()]
    assert got == expected[:10] + expected[-10:]
