"""Near-duplicate vectors, found with cross-polytope hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.linking import cell_batches, comparison_cells, components, is_finite_vector, local_roots, pairs_in_cells
from tradeloom.llm.storage import saved
from tradeloom.sources.tables import read_table

TABLES = 8
CROSS_POLYTOPES = 2
PROBES = 3
BLOCK_ROWS = 512
BATCH_ROWS = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), 2).reshape(len(rows), n)
        half *= 2
    return rows / np.sqrt(n)


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, polytopes: int = CROSS_POLYTOPES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each vector, ``probes`` for each table: its own, and those just across its nearest borders.

    A hash names the axis that lies closest to the vector after a pseudo-random
    rotation, made of sign flips and Hadamard transforms. A probe takes the
    second-closest axis in the hash where that costs least.
    """
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(20).choice([-1.0, 1.0], (tables, polytopes, 3, width))
    codes = np.empty((len(vectors), tables, probes), np.int64)
    at = np.arange(len(vectors))
    for table in range(tables):
        own, second, gap = [], [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            two = np.argpartition(-size, 1, axis=1)[:, :2]
            swap = size[at, two[:, 0]] < size[at, two[:, 1]]
            two[swap] = two[swap, ::-1]
            best, next_best = (2 * two[:, k] + (turned[at, two[:, k]] < 0) for k in (0, 1))
            own.append(best)
            second.append(next_best)
            gap.append(size[at, two[:, 0]] - size[at, two[:, 1]])
        closest = np.argsort(np.array(gap).T, axis=1, kind="stable")
        for probe in range(probes):
            code = np.full(len(vectors), table, np.int64)
            for k in range(polytopes):
                moved = (closest[:, probe - 1] == k) if 0 < probe <= polytopes else np.zeros(len(vectors), bool)
                code = code * (2 * width) + np.where(moved, second[k], own[k])
            codes[:, table, probe] = code
    return codes.reshape(len(vectors), -1)


def codes_of(vector: Column) -> Column:
    @F.arrow_udf("array<long>")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            lengths = np.diff(lists.offsets.to_numpy())
            found = np.zeros((len(lists), TABLES * PROBES), np.int64)
            values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            for width in np.unique(lengths[lengths > 0]):
                own = np.flatnonzero(lengths == width)
                found[own] = bucket_codes(values[starts[own][:, None] + np.arange(width)])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return codes(vector)


def _links_in_cells(threshold: float):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        """Links of the rows in each cell: how many each row has, and the least row it is linked with through others."""
        frame = frame.sort_values(["cell", "side", "id"], kind="stable")
        ids, weight = frame["id"].to_numpy(), frame["weight"].to_numpy()
        vectors, codes = np.stack(frame["unit"].to_numpy()), np.stack(frame["codes"].to_numpy())
        here = frame["code"].to_numpy()
        left, right = [], []
        for a, b in pairs_in_cells(frame["cell"].to_numpy(), frame["side"].to_numpy()):
            near = (vectors[a] * vectors[b]).sum(1) >= threshold
            left.append(a[near])
            right.append(b[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        count = np.zeros(len(ids))
        for at in range(0, len(a), 50_000):
            x, y = a[at : at + 50_000], b[at : at + 50_000]
            # Two vectors may share several buckets; the link counts in the first of them.
            shared = np.full(len(x), np.iinfo(np.int64).max)
            for table in range(0, codes.shape[1], PROBES):
                for p in range(table, table + PROBES):
                    for q in range(table, table + PROBES):
                        same = codes[x, p] == codes[y, q]
                        shared[same] = np.minimum(shared[same], codes[x[same], p])
            first = shared == here[x]
            count += np.bincount(x[first], weight[y[first]], len(ids)) + np.bincount(y[first], weight[x[first]], len(ids))
        root = local_roots(len(ids), a, b, ids)
        linked = np.unique(np.concatenate((a, b)))
        return pd.DataFrame({"id": ids[linked], "links": count[linked].astype(np.int64), "root": ids[root[linked]]})

    return links


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Number of near duplicates and the group of each vector: vec_id, n_links, component_id.

    ``vectors`` has vec_id, label and vector; only vectors of the same label
    are compared, by cosine in double precision. Equal vectors are compared
    once and weighted. A vector that is null, zero or not finite, or whose
    label is null, has no links and is a group of its own.
    """
    unit_length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = vectors.filter(F.col("label").isNotNull() & is_finite_vector(F.col("vector"))).withColumn("size", unit_length).filter("size > 0 and size < double('infinity')")
    usable = usable.select("vec_id", "label", F.transform("vector", lambda x: x.cast("double") / F.col("size")).alias("unit"))
    # Rows with the same unit vector form one class under their smallest id.
    classes = saved(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vector-classes")
    coded = saved(classes.withColumn("codes", codes_of(F.col("unit"))), "vector-codes")
    buckets = coded.withColumn("width", F.size("unit")).select("label", "width", "id", "weight", "unit", "codes", F.explode("codes").alias("code"))
    cells = comparison_cells(buckets, ["label", "width", "code"], "id", BLOCK_ROWS)
    batches = cell_batches(cells, buckets, ["label", "width", "code"], BLOCK_ROWS, BATCH_ROWS)
    found = saved(batches.select("batch", "cell", "side", "code", "id", "weight", "unit", "codes")
                  .groupBy("batch").applyInPandas(_links_in_cells(threshold), "id long, links long, root long"), "vector-links")
    groups = components(found.select("id", "root"), "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = usable.join(of_class, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").join(members.select("vec_id").distinct(), "vec_id", "left_anti")
    return members.unionAll(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    return linked_vectors(rows).withColumn("kept", F.col("vec_id") == F.col("component_id"))
