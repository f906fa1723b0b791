"""Search and deduplication against comparing everything with everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import linking, near_dedup, vector_dedup


def groups_of(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_vector_groups_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(30, 32))
    vectors = np.concatenate([centres[random.integers(0, 30, 300)] + random.normal(size=(300, 32)) * 0.12, centres[:20], centres[:20]])
    labels = [None if k % 50 == 7 else k % 2 for k in range(len(vectors))]
    odd = [(900, 0, None), (901, 0, [0.0] * 32), (902, 0, [float("nan")] * 32), (903, 0, []), (904, 0, [None] * 32)]
    rows = spark.createDataFrame([(k, labels[k], v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, label int, vector array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(len(unit)) for b in range(a) if labels[a] is not None and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.linked_vectors(rows).collect()}
    root = groups_of([*range(len(unit)), *range(900, 905)], links)
    assert len(links) > 100
    assert got == {k: (sum(k in pair for pair in links), root[k]) for k in root}


def test_batches_stay_small_when_most_rows_share_a_key(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") < 5000, 0).otherwise(F.col("id") % 300).alias("key"))
    cells = linking.comparison_cells(rows, ["key"], "id", 50)
    sizes = [r["count"] for r in linking.cell_batches(cells, rows, ["key"], 50, 2000).groupBy("batch").count().collect()]
    assert sum(sizes) == cells.count() > 500_000
    assert max(sizes) < 2 * 2000


@pytest.fixture(scope="module")
def varied_documents(spark):
    """Random documents, made up for this test, with copies in which a few words differ."""
    random = np.random.default_rng(7)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(25):
        text = random.choice(words, random.integers(3, 90))
        for _ in range(random.integers(1, 9)):
            copy = text.copy()
            copy[random.random(len(copy)) < random.choice([0, 0.01, 0.03])] = random.choice(words)
            rows.append((len(rows), "\n".join(" ".join(copy[k : k + 20]) for k in range(0, len(copy), 20)), "kept"))
    return spark.createDataFrame([*rows, (800, None, "a"), (801, "", "b"), (802, "\n\n", "c")], "doc_id long, text string, component_id string")


def test_document_groups_equal_brute_force(varied_documents, no_documents):
    sets = {}
    for r in varied_documents.collect():
        w = (r["text"] or "").split()
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = groups_of(sets, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.document_groups(varied_documents).collect()}
    assert got == {k: (len(s), root[k]) for k, s in sets.items()}
    assert near_dedup.document_groups(no_documents).count() == 0
