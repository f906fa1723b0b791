"""Tokenizers, word counts and review line parsing."""

import json

import regex

from tradeloom.functions.tokens import word_tokens
from tradeloom.sources.tables import read_table


def test_word_tokens_are_unicode_words(spark):
    df = spark.createDataFrame([("Été don't foo_bar x² café",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["été", "don", "t", "foo_bar", "x²", "café"]


def python_word_count(lines):
    counts = {}
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("reviewText"), str):
            continue
        for w in regex.findall(r"[\p{L}\p{N}_]+", obj["reviewText"].lower()):
            counts[w] = counts.get(w, 0) + 1
    return counts


def test_custom_keyed_job_equals_native_totals(spark, small_dir):
    from tradeloom.operators import trade_stats
    from tradeloom.plans import text_jobs

    native = {r["security"]: (r["trades"], r["quantity"], r["value"])
              for r in trade_stats.trade_totals(read_table(spark, small_dir, "trades"), ["security"]).collect()}
    custom = {r["security"]: (r["trades"], r["quantity"], r["value"]) for r in text_jobs.custom_keyed_job(spark, small_dir).collect()}
    assert custom == native
