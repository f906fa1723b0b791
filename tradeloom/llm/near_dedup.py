"""Near-duplicate documents, found with a forest of sorted MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.linking import cell_batches, comparison_cells, components, local_roots, pairs_in_cells
from tradeloom.llm.shingles import mixed, shingle_sets
from tradeloom.llm.storage import saved
from tradeloom.sources.tables import read_table

ORDERS = 20
LEAST_DEPTH = 4
HASHES = ORDERS * LEAST_DEPTH
NEIGHBOURS = 3
FIRST_CHECKED = 4
BLOCK_ROWS = 512
BATCH_ROWS = 20_000
BATCH_BYTES = 8_000_000


def signature(text: Column, words: int) -> Column:
    """Struct of a text's number of distinct shingles, a fingerprint of the whole set and its MinHash values."""

    @F.arrow_udf("n_shingles long, print_a long, print_b long, hashes array<int>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        random = np.random.default_rng(9)
        factors = random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 2**32, HASHES, np.uint32)
        for texts in batches:
            parts = []
            for shingles, ends in shingle_sets(texts, words):
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                prints, hashes = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(sizes), HASHES), np.uint32)
                if len(full):
                    starts = ends[:-1][full]
                    prints[0, full] = np.add.reduceat(shingles, starts)
                    prints[1, full] = np.add.reduceat(mixed(shingles), starts)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k in range(HASHES):
                        hashes[full, k] = np.minimum.reduceat(short * factors[k] + shifts[k], starts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * HASHES, pa.int32()), pa.array(hashes.view(np.int32).ravel()))
                parts.append(pa.StructArray.from_arrays([pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), lists],
                                                        ["n_shingles", "print_a", "print_b", "hashes"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                {"n_shingles": pa.int64(), "print_a": pa.int64(), "print_b": pa.int64(), "hashes": pa.list_(pa.int32())}))

    return signed(text)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each signature with those just before it in sorted order that share at least the first hashes with it."""
    kept = None
    for batch in batches:
        rows = np.column_stack((batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)[:, :LEAST_DEPTH]))
        ids = batch.column(1).to_numpy()
        if kept is not None:
            rows, ids = np.concatenate((kept[0], rows)), np.concatenate((kept[1], ids))
        new = len(ids) - batch.num_rows
        pairs = []
        for step in range(1, NEIGHBOURS + 1):
            at = np.arange(max(step, new), len(ids))
            at = at[(rows[at] == rows[at - step]).all(1)]
            pairs.append((ids[at], ids[at - step]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        kept = rows[-NEIGHBOURS:], ids[-NEIGHBOURS:]
        yield pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _alike_pairs(frame: pd.DataFrame, least_alike: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs in each cell, rows sorted by cell, that may be similar and are not yet in one group.

    Documents that meet in several orders are paired in the first of them alone.
    """
    group, order, hashes = frame["component"].to_numpy(), frame["order"].to_numpy(), np.stack(frame["hashes"].to_numpy())
    found = [(np.zeros(0, np.int64),) * 2]
    for a, b in pairs_in_cells(frame["cell"].to_numpy(), frame["side"].to_numpy()):
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        same = hashes[a] == hashes[b]
        meet = same.reshape(-1, ORDERS, LEAST_DEPTH).all(2).argmax(1) == order[a]
        alike = meet & (same.mean(1) >= least_alike)
        found.append((a[alike], b[alike]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _undecided(least_alike: float):
    def rows(frame: pd.DataFrame) -> pd.DataFrame:
        """The rows of each cell whose full sets have to be compared with those of another one."""
        frame = frame.sort_values(["cell", "side"], kind="stable")
        return frame.iloc[np.unique(np.concatenate(_alike_pairs(frame, least_alike)))][["cell", "side", "order", "id", "component", "hashes"]]

    return rows


def _joined_groups(least_alike: float, percent: int):
    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        """The groups that similar documents of a cell join, each with the least of those it is joined to."""
        frame = frame.sort_values(["cell", "side"], kind="stable")
        sets, group = [np.frombuffer(x, np.uint64) for x in frame["shingles"]], frame["component"].to_numpy()
        a, b = _alike_pairs(frame, least_alike)
        by_first = np.argsort(a, kind="stable")
        a, b = a[by_first], b[by_first]
        similar = np.zeros(len(a), bool)
        sizes = np.array([len(x) for x in sets])
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        for low, high in zip(starts, [*starts[1:], len(a)], strict=True):
            one, ends = sets[a[low]], np.cumsum(sizes[b[low:high]])
            others = np.concatenate([sets[k] for k in b[low:high]])
            shared = one[np.minimum(np.searchsorted(one, others), len(one) - 1)] == others
            common = np.diff(np.concatenate(([0], np.cumsum(shared)))[ends], prepend=0)
            similar[low:high] = 100 * common >= percent * (len(one) + sizes[b[low:high]] - common)
        groups, place = np.unique(group, return_inverse=True)
        root = local_roots(len(groups), place[a[similar]], place[b[similar]], groups)
        moved = np.flatnonzero(root != np.arange(len(groups)))
        return pd.DataFrame({"a": groups[moved], "b": groups[root[moved]]})

    return joined


def shingles_of(texts: DataFrame, words: int) -> DataFrame:
    """For rows of (id, text): the id and the text's distinct shingles as sorted 64-bit hashes, packed into bytes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            # Sets can be larger than their texts, so they leave in small batches.
            for shingles, ends in shingle_sets(batch.column(1), words):
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((8 * ends).astype(np.int64)), pa.py_buffer(shingles)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ends) - 1), sets.cast(pa.binary())], ["id", "shingles"])
                at += len(ends) - 1

    return texts.mapInArrow(packed, "id long, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for column in (2, 3):
                sets.append([s[x:y] for s, ends in shingle_sets(batch.column(column), words) for x, y in zip(ends[:-1], ends[1:], strict=True)])
            keep = []
            for x, y in zip(*sets, strict=True):
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common > 0 and 100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def document_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. ``docs`` has an integer doc_id and a text; other columns play no
    part. Null and empty texts have no shingles and are groups of their own.
    Repeated rows give repeated results; a doc_id stands for one text.

    Signatures are sorted in several orders. First each document is checked
    against its closest neighbours in them. Documents that share a region of
    an order and are still in different groups are then all compared, however
    many there are, so dense regions lose no link. That happens in cells of
    bounded size, by signature and then by whole sets, and each cell reports
    the groups that it joins, not pairs of documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.select("doc_id", signature(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "signatures")
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = saved(signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min(F.struct("doc_id", "hashes")).alias("first"))
                    .select(*same_set, F.col("first.doc_id").alias("id"), F.col("first.hashes").alias("hashes")), "shingle-classes")

    orders = F.array(*[F.struct(F.lit(k).alias("order"), F.slice(F.concat("hashes", "hashes"), k * LEAST_DEPTH + 1, 2 * LEAST_DEPTH).alias("prefix")) for k in range(ORDERS)])
    sorted_rows = classes.select("id", F.explode(orders).alias("o")).select(F.col("o.order").cast("long").alias("order"), "id", F.col("o.prefix").alias("prefix"))
    near = sorted_rows.repartitionByRange("order", "prefix", "id").sortWithinPartitions("order", "prefix", "id").mapInArrow(_neighbours, "a long, b long")
    closest = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    first = near.groupBy("a", "b").count().withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= FIRST_CHECKED)
    links = saved(confirmed(first.select("a", "b"), docs, words, percent), "document-links")
    groups = components(links, "a", "b")

    placed = classes.select("id", "hashes").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    regions = F.array(*[F.struct(F.lit(k).alias("order"), F.xxhash64(F.lit(k), F.slice("hashes", k * LEAST_DEPTH + 1, LEAST_DEPTH)).alias("region")) for k in range(ORDERS)])
    # Signatures are large, so they are sent only to the few regions that still need them.
    shared = placed.select("id", "component", F.explode(regions).alias("r")).select("id", "component", "r.*")
    split = shared.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("region")
    members = saved(shared.join(split, "region"), "open-regions")
    cells = comparison_cells(members, ["region"], "id", BLOCK_ROWS).join(classes.select("id", "hashes"), "id")
    share = percent / 100
    # Four standard deviations below what signatures of just similar documents agree in.
    least_alike = share - 4 * (share * (1 - share) / HASHES) ** 0.5
    columns = "cell long, side int, order int, id long, component long, hashes array<int>"
    undecided = saved(cell_batches(cells, members, ["region"], BLOCK_ROWS, BATCH_ROWS).select("batch", "cell", "side", "order", "id", "component", "hashes")
                      .groupBy("batch").applyInPandas(_undecided(least_alike), columns), "undecided-rows")
    # Whole sets are larger still, and go only where signatures leave the question open.
    texts = docs.join(undecided.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    compared = saved(undecided.join(shingles_of(texts.select("doc_id", "text"), words), "id"), "undecided-sets")
    batches = -(-(compared.agg(F.sum(F.length("shingles"))).first()[0] or 0) // BATCH_BYTES)
    joined = compared.withColumn("batch", F.pmod("cell", F.lit(max(1, batches)))).groupBy("batch").applyInPandas(_joined_groups(least_alike, percent), "a long, b long")
    groups = components(links.unionAll(joined), "a", "b")

    of_class = classes.select(*same_set, "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", *same_set).join(of_class, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles; the smallest id of each group is kept."""
    groups = document_groups(read_table(spark, data_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
