"""Toxicity of documents from their nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.arrow_text import distinct_words, text_bytes, text_slices, words_of
from tradeloom.llm.language import held_out
from tradeloom.llm.storage import saved
from tradeloom.sources.tables import read_table

EXAMPLES_PER_CLASS = 4000
LEAST_CHI_SQUARE = 15.0
STEM_LETTERS = 4
NEIGHBOURS = 15
BLOCK = 32
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def words_and_stems(text: Column) -> Column:
    """Distinct words of a text, and their first letters marked with a star."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([a-z\x{80}-\x{10ffff}]+)"), F.lit(1)))
    long = F.filter(words, lambda w: F.length(w) > STEM_LETTERS)
    return F.concat(words, F.array_distinct(F.transform(long, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))))


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms that toxic examples have clearly more often than others, by the chi-square test, strongest first."""
    totals = examples.agg(F.count("*"), F.sum("toxic")).first()
    n, bad = float(totals[0]), float(totals[1] or 0)
    if not bad or bad == n:
        return []
    terms = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"), F.sum("toxic").alias("hits"))
    expected = F.col("df") * (bad / n)
    gap = F.col("hits") - expected
    chi_square = gap * gap / expected / (1 - bad / n) / (1 - F.least(F.col("df") / n, F.lit(0.999)))
    strong = terms.filter((F.col("df") >= 3) & (F.col("hits") > 1.5 * expected)).withColumn("chi_square", chi_square).filter(F.col("chi_square") >= LEAST_CHI_SQUARE)
    return [r[0] for r in strong.orderBy(F.desc("chi_square"), "term").select("term").collect()]


class TermFinder:
    """Finds the known terms of whole texts."""

    def __init__(self, terms: list[str]):
        whole = [(t, k) for k, t in enumerate(terms) if not t.endswith("*")]
        stems = [(t[:-1], k) for k, t in enumerate(terms) if t.endswith("*")]
        self.words, self.word_ids = pa.array([t for t, _ in whole], pa.string()), np.array([k for _, k in whole] + [-1])
        self.stems, self.stem_ids = pa.array([t for t, _ in stems], pa.string()), np.array([k for _, k in stems] + [-1])

    def find(self, texts: pa.Array):
        """Yield, for ranges of the texts in order, the first text and the (text, term) pairs found, repeated words included."""
        data, offsets = text_bytes(texts)
        for at, to in text_slices(offsets):
            ends = offsets[at : to + 1] - offsets[at]
            first, last, first_word = words_of(data[offsets[at] : offsets[to]], ends, LETTERS)
            codes, table = distinct_words(data[offsets[at] : offsets[to]], first, last)
            table = table.cast(pa.large_string()).cast(pa.string())
            as_word = self.word_ids[pc.fill_null(pc.index_in(table, self.words), len(self.words)).to_numpy()]
            long = pc.greater(pc.utf8_length(table), STEM_LETTERS).to_numpy(zero_copy_only=False)
            as_stem = np.where(long, self.stem_ids[pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(table, 0, STEM_LETTERS), self.stems), len(self.stems)).to_numpy()], -1)
            row = np.searchsorted(first_word, np.arange(len(codes)), "right") - 1
            found = [(row[hit], ids[codes[hit]]) for ids in (as_word, as_stem) if len(hit := np.flatnonzero(ids[codes] >= 0))] if len(codes) else []
            yield at, to - at, np.concatenate([r for r, _ in found] or [np.zeros(0, np.int64)]), np.concatenate([t for _, t in found] or [np.zeros(0, np.int64)])


def found_terms(finder: TermFinder, texts: pa.Array, terms: int) -> pa.Array:
    """The distinct known terms of each text, by number, ascending; there are ``terms`` of them in all."""
    parts, width = [], max(terms, 1)
    for _, n, row, term in finder.find(texts):
        pairs = np.unique(row * width + term)
        parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs, np.arange(n + 1) * width), pa.int32()), pa.array(pairs % width, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def term_ids(text: Column, terms: list[str]) -> Column:
    """The distinct known terms of each text, by number, ascending."""

    @F.arrow_udf("array<int>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(terms)
        for texts in batches:
            yield found_terms(finder, texts, len(terms))

    return found(F.lower(text))


class ExampleIndex:
    """Inverted index of labelled examples with the highest weight of each term in each block of examples.

    A search adds up, for every block, what its examples could reach at most,
    and reads blocks from the highest bound down until no other can hold a
    nearer example. The result is that of comparing with all examples.
    """

    def __init__(self, vectors: list[list[int]], toxic: list[int], weight: list[float], idf: np.ndarray):
        # Examples that share their first terms lie together, which makes the bounds tight.
        order = sorted(range(len(vectors)), key=lambda k: (vectors[k], toxic[k]))
        self.toxic, self.weight, self.idf = np.array(toxic, float)[order], np.array(weight)[order], idf
        self.postings: dict[int, dict[int, tuple[list, list]]] = {}
        for place, k in enumerate(order):
            norm = np.sqrt((idf[vectors[k]] ** 2).sum())
            for term in vectors[k]:
                rows, values = self.postings.setdefault(term, {}).setdefault(place // BLOCK, ([], []))
                rows.append(place % BLOCK)
                values.append(idf[term] / norm)
        self.most = {t: (np.array(list(b)), np.array([max(v) for _, v in b.values()])) for t, b in self.postings.items()}
        self.blocks = -(-len(vectors) // BLOCK)

    def nearest(self, terms: tuple[int, ...], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a term."""
        query = self.idf[list(terms)]
        query = query / np.sqrt((query**2).sum())
        bound = np.zeros(self.blocks)
        for term, q in zip(terms, query, strict=True):
            if term in self.most:
                blocks, most = self.most[term]
                bound[blocks] += q * most
        places, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(places) == k and bound[block] < least:
                break
            score = np.zeros(BLOCK)
            for term, q in zip(terms, query, strict=True):
                if found := self.postings.get(term, {}).get(block):
                    score[found[0]] += q * np.array(found[1])
            hit = np.flatnonzero(score > 0)
            places, cosines = np.concatenate((places, block * BLOCK + hit)), np.concatenate((cosines, score[hit]))
            best = np.lexsort((places, -cosines.round(12)))[:k]
            places, cosines = places[best], cosines[best]
            least = cosines[-1]
        return places, cosines


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> dict:
    """Index a sample of the labelled documents, about ``per_class`` of each class.

    ``labels`` has doc_id and toxic (0 or 1; null is no label). How often each
    term occurs is counted over all of ``docs``.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in usable.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == c, F.lit(per_class / n)) for c, n in counts.items()], F.lit(0.0))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_003)) < share * 1_000_003)
    # The sample has about 2 * per_class rows of two numbers, so it can be sent to every task.
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text", words_and_stems(F.col("text")).alias("terms")), "toxicity-examples")
    terms = telling_terms(examples)
    share_toxic = counts.get(1, 0) / max(sum(counts.values()), 1)
    if not terms:
        return {"terms": [], "without": share_toxic}
    frequency = docs.select(F.explode(term_ids(F.col("text"), terms)).alias("term")).groupBy("term").count().collect()
    df = np.ones(len(terms))
    for term, n in frequency:
        df[term] = n
    idf = np.log1p(docs.count() / df)
    rows = examples.select("toxic", term_ids(F.col("text"), terms).alias("found")).collect()
    # A class drawn more thinly counts for more, so that votes follow the labels as a whole.
    weight = {c: max(1.0, n / per_class) for c, n in counts.items()}
    known = [r for r in rows if r["found"]]
    none = [weight[r["toxic"]] * r["toxic"] for r in rows if not r["found"]], [weight[r["toxic"]] for r in rows if not r["found"]]
    return {"terms": terms, "idf": idf, "vectors": [r["found"] for r in known], "toxic": [r["toxic"] for r in known],
            "weight": [weight[r["toxic"]] for r in known], "without": (sum(none[0]) + share_toxic) / (sum(none[1]) + 1)}


def score_toxicity(text: Column, model: dict) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``, up to five rare terms that it shares with its nearest examples.

    Each of the nearest examples votes with its cosine squared and the weight
    of its class. Texts without any known term, null and empty ones among
    them, get the share of toxic examples without such a term.
    """

    @F.arrow_udf("score double, evidence array<string>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Terms are found here too, as a function of its own would need a second worker process beside this one.
        names = model["terms"]
        finder = TermFinder(names)
        index = ExampleIndex(model["vectors"], model["toxic"], model["weight"], model["idf"]) if names else None
        seen: dict[tuple, tuple] = {(): (model["without"], [])}
        for texts in batches:
            found = []
            for terms in found_terms(finder, texts, len(names)).to_pylist():
                key = tuple(terms or ())
                if key not in seen:
                    places, cosines = index.nearest(key)
                    if len(places):
                        votes = cosines**2 * index.weight[places]
                        share = float((votes * index.toxic[places]).sum() / votes.sum())
                        shared = set().union(*(model["vectors"][p] for p in places)).intersection(key)
                        seen[key] = share, [names[t] for t in sorted(shared, key=lambda t: -index.idf[t])[:5]]
                    else:
                        seen[key] = seen[()]
                found.append(seen[key])
                if len(seen) > 10_000:
                    seen = {(): seen[()]}
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.string()))], ["score", "evidence"])

    return scored(F.lower(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    apart = held_out(F.col("doc_id"), 5, 0)
    model = fit_toxicity(documents, labels.filter(~apart))
    scored = documents.select("doc_id", apart.alias("held_out"), score_toxicity(F.col("text"), model).alias("r")).select("doc_id", "held_out", "r.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
