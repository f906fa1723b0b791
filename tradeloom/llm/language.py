"""Language of documents: the language family first, then pairwise machines within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.arrow_text import text_bytes, text_slices
from tradeloom.llm.storage import saved
from tradeloom.sources.tables import read_table

# Families of languages that are easily taken for one another. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["de", "en", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ca", "gl", "ro"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"],
}
UNDETERMINED = "und"
FEATURES = 2048
SAMPLE_PER_LANGUAGE = 600
# ASCII letters and all bytes beyond ASCII say something about a language; everything else counts as a blank.
LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def byte_grams(data: np.ndarray, offsets: np.ndarray, features: int = FEATURES) -> np.ndarray:
    """Shares of hashed runs of two and three letter bytes, as square roots, one row per text."""
    n = len(offsets) - 1
    letters = LETTER_BYTES[data]
    row = np.repeat(np.arange(n, dtype=np.int64) * features, np.diff(offsets))
    counts = np.zeros(n * features)
    key = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    third = key[:-1] * np.uint32(0xC2B2AE3D) + letters[2:] * np.uint32(0x27D4EB2F)
    for hashed in (key, third):
        if not len(hashed):
            continue
        place = (hashed ^ hashed >> 15) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
        whole = row[: len(place)] == row[len(data) - len(place) :]
        counts += np.bincount((row[: len(place)] + place % np.uint32(features))[whole], minlength=len(counts))
    counts = counts.reshape(n, features)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def gram_features(text: Column, features: int = FEATURES) -> Column:
    @F.arrow_udf("array<float>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            rows = [byte_grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], features) for a, b in text_slices(offsets, 500_000)]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * features, pa.int32()), pa.array(flat))

    return of(F.lower(text))


def _machines(rows: DataFrame, column: str, classes: list[str]) -> list[tuple[str, str, np.ndarray, float]]:
    """One linear support vector machine for each pair of classes; positive means the first."""
    found = []
    for a, b in combinations(classes, 2):
        pair = rows.filter(F.col(column).isin(a, b)).withColumn("is_first", (F.col(column) == a).cast("double"))
        model = LinearSVC(featuresCol="grams", labelCol="is_first", maxIter=20, regParam=0.001, standardization=False).fit(pair)
        found.append((a, b, model.coefficients.toArray().astype(np.float32), float(model.intercept)))
    return found


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Learn from a sample of labelled texts, about ``per_language`` of each language; rows without text or language are left out.

    The sample is the only bound: languages themselves are counted over all rows.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in docs.filter(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    share = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(per_language / n)) for lang, n in counts.items()], F.lit(0.0))
    drawn = labelled.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1_000_003)) < share * 1_000_003)
    family = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(family_of(lang))) for lang in counts], F.lit(""))
    rows = saved(drawn.select(F.col(lang_col).alias("lang"), family.alias("family"), gram_features(F.col(text_col)).alias("grams")), "language-sample")
    present = sorted(r[0] for r in rows.select("lang").distinct().collect())
    rows = rows.withColumn("grams", array_to_vector("grams"))
    families = sorted({family_of(x) for x in present})
    members = {f: [x for x in present if family_of(x) == f] for f in families}
    return {"families": families, "members": members, "between": _machines(rows, "family", families),
            "within": {f: _machines(rows, "lang", langs) for f, langs in members.items()}}


def _winner(grams: np.ndarray, classes: list[str], machines: list) -> tuple[np.ndarray, np.ndarray]:
    """The class with the most votes (then the widest margins), and how sure its closest decision is."""
    votes = np.zeros((len(grams), len(classes)))
    sure = np.full((len(grams), len(classes)), 1.0)
    for a, b, weights, intercept in machines:
        margin = grams @ weights + intercept
        chance = 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))
        i, j = classes.index(a), classes.index(b)
        votes[:, i] += (margin > 0) + chance / 1000
        votes[:, j] += (margin <= 0) + (1 - chance) / 1000
        sure[:, i] = np.minimum(sure[:, i], chance)
        sure[:, j] = np.minimum(sure[:, j], 1 - chance)
    best = votes.argmax(1)
    return best, sure[np.arange(len(grams)), best]


def predict_language(text: Column, model: dict) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for whole texts.

    A text that is null or has no letter, and every text when nothing could
    be learned, gets `und` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            names, scores = [], []
            for at, to in text_slices(offsets, 1_000_000):
                if not model["families"]:
                    names += [UNDETERMINED] * (to - at)
                    scores.append(np.zeros(to - at))
                    continue
                grams = byte_grams(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
                family, sure = _winner(grams, model["families"], model["between"])
                own = np.empty(to - at, object)
                for k, name in enumerate(model["families"]):
                    rows = np.flatnonzero(family == k)
                    lang, closer = _winner(grams[rows], model["members"][name], model["within"][name])
                    own[rows] = np.array(model["members"][name], object)[lang]
                    sure[rows] = np.minimum(sure[rows], closer)
                names += own.tolist()
                scores.append(sure)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang_pred", "score"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Spark copies a deterministic function into a filter on its result and would predict every text twice.
    return F.when(has_letter, predicted.asNondeterministic()(F.lower(text))).otherwise(none)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    model = fit_languages(documents.filter(~apart))
    return documents.select("doc_id", apart.alias("held_out"), predict_language(F.col("text"), model).alias("r")).select("doc_id", "held_out", "r.*")
