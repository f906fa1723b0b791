"""Review lines, keyed loads and keyed jobs in the cases that go wrong first."""

import uuid

import pandas as pd
import pytest
from pyspark.sql import types as T
from tradeloom.session import shared_dir
from tradeloom.sources import sinks
from tradeloom.sources.reviews import parse_reviews


def test_a_line_holds_exactly_one_object(spark):
    # Deliberately malformed lines, made up for this test.
    lines = {
        '{"reviewText":"a"}': None, ' {"reviewText":"a"}\t': None, '{"reviewText":"a","reviewText":"b"}': None,
        '{"reviewText":"a"}{"x":1}': "BAD_JSON", '{"reviewText":"a"} junk}': "BAD_JSON", '{"reviewText":"a"}] }': "BAD_JSON",
        '{"reviewText":"a"},{"x":1}': "BAD_JSON", '{"reviewText":"a"},"x":{}': "BAD_JSON", '["a"]': "BAD_JSON", "": "BAD_JSON",
        '{"reviewText":null}': "MISSING_TEXT", "{}": "MISSING_TEXT",
    }
    rows = spark.createDataFrame([(k, "f", line) for k, line in enumerate(lines)], "line_id long, file_name string, line string")
    got = {r["line"]: (r["reason"], r["review_text"]) for r in parse_reviews(rows).collect()}
    assert {line: reason for line, (reason, _) in got.items()} == lines
    assert got['{"reviewText":"a","reviewText":"b"}'][1] == "b"


def test_load_after_an_interrupted_first_attempt_keeps_each_key_once(spark):
    path = f"{shared_dir(spark)}/retry-{uuid.uuid4().hex}"
    rows = spark.range(100).selectExpr("id", "id * 2 as value")
    rows.filter("id < 40").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert not sinks.table_exists(spark, path)
    assert sinks.idempotent_append(rows, path, ["id"]) == 1
    assert sorted(r[0] for r in spark.read.parquet(path).select("id").collect()) == list(range(100))


def test_failing_load_waits_longer_each_time_and_gives_up(spark):
    waits = []
    with pytest.raises(Exception, match="no-such-scheme"):
        sinks.idempotent_append(spark.range(1), "no-such-scheme://x/y", ["id"], sleep=waits.append)
    assert waits == [5.0, 10.0, 20.0, 40.0]
