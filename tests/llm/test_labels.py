"""Language, licences and toxicity."""

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tradeloom.llm import language, licenses, toxicity
from tradeloom.sources.tables import read_table


def test_held_out_languages_are_recognised(spark, small_dir):
    found = language.document_languages(spark, small_dir).join(read_table(spark, small_dir, "documents").select("doc_id", "lang"), "doc_id")
    held = found.filter("held_out and lang is not null and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.95


def test_texts_without_letters_have_no_language(spark, odd_documents, no_documents):
    model = language.fit_languages(odd_documents)
    got = {r["doc_id"]: r["p"]["lang_pred"] for r in odd_documents.select("doc_id", language.predict_language(F.col("text"), model).alias("p")).collect()}
    assert {k for k, lang in got.items() if lang == "und"} == {0, 1, 2, 8}
    nothing = language.fit_languages(no_documents)
    assert no_documents.select(language.predict_language(F.col("text"), nothing)).count() == 0


def test_licence_places_equal_a_plain_word_search(spark, odd_documents):
    # Licence lines made up for this test.
    texts = ["Under the MIT License. mit-license, MIT licenses", "GNU General Public License or Apache License", "cc BY CC by cc cc-by", "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause\nmore",
             "SPDX-License-Identifier: GPL-3.0 AND MIT", "SPDX-License-Identifier: OR", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").unionAll(odd_documents.select("text"))
    for r in rows.select("text", licenses.scan_licenses(F.col("text")).alias("r")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or ""))
        places = sorted((k, label) for phrase, label in licenses.NOTICE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert (r["r"]["n_words"], r["r"]["n_base"]) == (len(words), len(places))
        assert (r["r"]["first_word"], r["r"]["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["r"]["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_licence_expressions_follow_their_operators():
    read = licenses.read_expression
    assert read("MIT OR GPL-2.0 AND GPL-3.0") == ({"mit", "gpl-2.0", "gpl-3.0"}, True)
    assert read("(MIT OR GPL-2.0) AND GPL-3.0")[1] is False
    assert read("GPL-2.0 WITH Classpath-exception-2.0 OR Apache-2.0")[1] is True
    assert read("((MIT") == ({"mit"}, True)
    assert read("MIT AND") == ({"mit"}, True)
    assert read(") OR") == (set(), False)


def test_nearest_examples_equal_comparing_with_all():
    random = np.random.default_rng(2)
    vectors = [sorted(random.choice(40, random.integers(1, 8), replace=False).tolist()) for _ in range(500)]
    idf = random.random(40) + 0.1
    index = toxicity.ExampleIndex(vectors, [0] * 500, [1.0] * 500, idf)
    dense = np.zeros((500, 40))
    for k, v in enumerate(vectors):
        dense[k, v] = idf[v] / np.sqrt((idf[v] ** 2).sum())
    for query in vectors[:50]:
        q = np.zeros(40)
        q[query] = idf[query]
        best = np.sort(dense @ (q / np.linalg.norm(q)))[::-1][:15]
        assert np.allclose(index.nearest(tuple(query))[1], best[best > 0])


def test_toxic_examples_are_found_and_odd_tables_accepted(spark, odd_documents, no_documents):
    # Texts and labels made up for this test.
    rows = [(k, f"some plain words number{k} here" + (" awfulword badterm" if k % 5 == 0 else ""), None, None, 0) for k in range(200)]
    docs = spark.createDataFrame(rows, odd_documents.schema)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 200, 2)] + [(3, None)], "doc_id long, toxic int")
    result = toxicity.score_toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels))
    evidence = {tuple(sorted(r[0])) for r in docs.filter("doc_id % 5 = 0").select(result["evidence"]).collect()}
    assert all({"awfulword", "badterm"} & set(e) for e in evidence)
    score = result["score"]
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in docs.select("doc_id", score.alias("s")).collect())
    assert all(r["s"] < 0.5 for r in odd_documents.select(score.alias("s")).collect())
    nothing = toxicity.fit_toxicity(no_documents, labels.limit(0))
    assert [r["s"]["score"] for r in odd_documents.select(toxicity.score_toxicity(F.col("text"), nothing).alias("s")).collect()] == [0.0] * 10


def test_documents_stay_when_no_language_is_given(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7, 9]
