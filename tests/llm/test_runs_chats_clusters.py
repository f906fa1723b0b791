"""Repeated phrases, formatted conversations and clusters against plain models."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import centroids, chat_format, periodic_runs


def runs_by_hand(words):
    """Every stretch of at least six words and four periods, by its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            inside = any(s <= at and at + length <= s + n for s, n in found)
            if end > at and length >= max(6, 4 * period) and not inside:
                found[at, length] = period
            at = end + 1
    return {(start, length, period) for (start, length), period in found.items()}


def test_runs_equal_a_search_for_every_period(spark, odd_documents, no_documents):
    """The texts are made up: random letters, of which many end in a repeated phrase."""
    choice = random.Random(4)
    texts = []
    for _ in range(600):
        words = choice.choices("abcdefgh"[: choice.choice([1, 2, 3, 8])], k=choice.randint(0, 50))
        phrase = words[-choice.randint(1, 7) :]
        texts.append(choice.choice([" ", "\n\t"]).join(words + phrase * choice.randint(0, 6) + phrase[:2]))
    rows = spark.createDataFrame([(k, t, [1]) for k, t in enumerate(texts)], "doc_id long, text string, runs array<int>").unionByName(
        odd_documents.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"), allowMissingColumns=True)
    text_of = {r["doc_id"]: r["text"] for r in rows.collect()}
    several = 0
    for r in periodic_runs.periodic_runs(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text_of[r["doc_id"]] or "")
        expected = {(0, 30_000, 1)} if len(words) == 30_000 else runs_by_hand(words)
        assert [tuple(x) for x in r["runs"]] == sorted(expected, key=lambda x: (x[0], x[2]))
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone) and r["n_words"] == len(words)
        several += len(expected) > 1
    assert several > 20
    assert periodic_runs.run_digests(no_documents).count() == 0


def test_longest_run_comes_first_and_ties_go_to_the_start(spark):
    text = "x a a a a a a y b b b b b b z"
    got = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(got[0])[1:6] == (2, 1, 6, 1, 6000)
    assert tuple(got[1])[1:6] == (0, None, None, None, None) and None not in got[1][6:]


@pytest.fixture(scope="module")
def made_up_turns(spark):
    """Conversations made up for this test; some texts hold marks, backslashes or pieces of marks."""
    pieces = ["</s>", "[INST]", r"[\INST]", r"<\\/s>", "[", "<", "/s>", "]", "\\", "[SAYS]", "<<SYS>>", "é\n", " ", "$1", "[/TURN]", "<s"]
    choice = random.Random(2)
    rows = [(c, t, choice.choice(["system", "user", "assistant", "assistant", "tool [SAYS]", None]), "".join(choice.choices(pieces, k=choice.randint(0, 8))))
            for c in range(60) for t in range(choice.randint(1, 12))]
    rows += [(100, t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for t in range(700)]
    rows += [(101, None, "user", None), (101, 3, "assistant", "x"), (101, 3, "assistant", "x"), (None, 1, "user", "lost")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, segments string")


def test_formatted_conversations_read_back_unchanged(made_up_turns):
    expected = {}
    for r in sorted(made_up_turns.collect(), key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")):
        if r["conv_id"] is not None:
            expected.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    formatted = chat_format.format_conversations(made_up_turns)
    back = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in back.items()} == expected
    assert {c: r["learned"] for c, r in back.items()} == {c: "".join(x for role, x in t if role == "assistant") for c, t in expected.items()}
    follows = chat_format.INSTRUCTIONS.after
    for r in formatted.collect():
        roles = [chat_format.START, *(role for role, _ in expected[r["conv_id"]])]
        assert r["n_misplaced"] == sum(b not in follows.get(a, ()) for a, b in zip(roles, roles[1:]))
        assert r["n_turns"] == len(roles) - 1 and len(r["segments"]) == 3 * r["n_turns"]
    assert chat_format.conversation_digests(chat_format.format_conversations(made_up_turns.limit(0))).count() == 0


@pytest.mark.parametrize(("width", "clusters"), [(2, 6), (5, 8), (3, 1)])
def test_clusters_equal_comparing_all_centroids(spark, width, clusters):
    """Small whole numbers give many ties and repeated vectors."""
    vectors = np.random.default_rng(width).integers(-6, 7, (400, width))
    rows = spark.createDataFrame([(k, v.tolist(), -k) for k, v in enumerate(vectors)], "vec_id long, vector array<int>, cluster int")
    found, got = centroids.cluster_vectors(rows, F.col("vec_id"), clusters, 4)
    expected = vectors[:clusters].copy()
    for k in range(5):
        nearest = ((vectors[:, None] - expected) ** 2).sum(2).argmin(1)
        for c in set(nearest.tolist()) if k < 4 else ():
            expected[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    assert got == expected.tolist()
    assert {r["vec_id"]: r["cluster"] for r in found.collect()} == dict(enumerate(nearest.tolist()))
    few, _ = centroids.cluster_vectors(rows.limit(3), F.col("vec_id"), 8, 2)
    assert sorted(r["cluster"] for r in few.collect()) == [0, 1, 2]
    assert centroids.cluster_vectors(rows.limit(0), F.col("vec_id"))[0].count() == 0
