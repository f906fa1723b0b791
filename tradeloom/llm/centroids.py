"""Exact k-means over whole-number vectors that compares most vectors with few centroids.

Each vector remembers its two nearest centroids and bounds of its distances to
them. Only where the bounds leave its nearest centroid open, distances are
worked out: from the closer of the two remembered centroids outwards, in a
ball that shrinks with every closer centroid found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.linking import is_finite_vector
from tradeloom.llm.storage import Rounds, saved
from tradeloom.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
# With components below this, squared distances of vectors with up to 4,096 components fit a long.
WIDEST = 1 << 24
# Share by which bounds are widened, far above what rounding can change.
SLACK = 1e-9
STATE = "cluster int, second int, upper double, lower double"


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's two nearest centroids and squared distances to them, ties to the smaller number.

    ``near`` and ``second`` are two different guesses. Centroids are looked at
    in order of their distance from the closer guess, as long as they can lie
    nearer than the second nearest found so far.
    """
    apart = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(2).astype(float))
    outwards = np.argsort(apart, axis=1, kind="stable")
    one, two = _squared(vectors, centroids[near]), _squared(vectors, centroids[second])
    swap = (two < one) | (two == one) & (second < near)
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    start, tried, reach = near.copy(), second.copy(), np.sqrt(one.astype(float))
    open_rows = np.arange(len(vectors))
    for place in range(len(centroids)):
        other = outwards[start[open_rows], place]
        within = apart[start[open_rows], other] <= (reach[open_rows] + np.sqrt(two[open_rows].astype(float))) * (1 + SLACK)
        open_rows, other = open_rows[within], other[within]
        new = (other != start[open_rows]) & (other != tried[open_rows])
        rows, other = open_rows[new], other[new]
        if len(rows):
            found = _squared(vectors[rows], centroids[other])
            first = (found < one[rows]) | (found == one[rows]) & (other < near[rows])
            then = ~first & ((found < two[rows]) | (found == two[rows]) & (other < second[rows]))
            second[rows[first]], two[rows[first]] = near[rows[first]], one[rows[first]]
            near[rows[first]], one[rows[first]] = other[first], found[first]
            second[rows[then]], two[rows[then]] = other[then], found[then]
    return near, second, one, two


def _assigned(centroids: np.ndarray, moved: np.ndarray | None):
    """Bring rows (vec_id, vector, cluster, second, upper, lower) up to date with centroids that ``moved`` so far each."""
    apart = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(2).astype(float))
    np.fill_diagonal(apart, np.inf)
    half_way = apart.min(1, initial=np.inf) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            cluster, second, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "upper", "lower"))
            if len(centroids) == 1:
                cluster[:], second[:] = 0, 0
            else:
                if moved is None:
                    cluster[:], second[:] = 0, 1
                    todo = np.arange(len(cluster))
                else:
                    farthest = np.array([np.delete(moved, k).max() for k in range(len(moved))])
                    upper = (upper + moved[cluster]) * (1 + SLACK)
                    lower = (lower - farthest[cluster]) * (1 - SLACK) - SLACK
                    bound = np.maximum(lower, half_way[cluster] * (1 - SLACK))
                    todo = np.flatnonzero(upper >= bound)
                    upper[todo] = np.sqrt(_squared(vectors[todo], centroids[cluster[todo]]).astype(float)) * (1 + SLACK)
                    todo = todo[upper[todo] >= bound[todo]]
                a, b, one, two = nearest(vectors[todo], centroids, cluster[todo], second[todo])
                cluster[todo], second[todo] = a, b
                upper[todo], lower[todo] = np.sqrt(one.astype(float)) * (1 + SLACK), np.sqrt(two.astype(float)) * (1 - SLACK)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], *(pa.array(x, t) for x, t in ((cluster, pa.int32()), (second, pa.int32()), (upper, pa.float64()), (lower, pa.float64())))],
                ["vec_id", "vector", "cluster", "second", "upper", "lower"])

    return assign


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Cluster whole-number vectors: (vec_id, vector, cluster) rows and the final centroids.

    ``vectors`` has vec_id and vector, all of one length and with components
    below ``WIDEST`` in size; other columns play no part. Centroids start as
    the vectors with the smallest ``first``, ties by vec_id and vector. Each
    round assigns every vector to the nearest centroid by squared Euclidean
    distance, ties to the smaller number, and moves each centroid to the
    componentwise mean of its vectors, rounded down; one without vectors
    stays. Vectors are then assigned once more. Repeated rows count as often
    as they occur. Without vectors there are no centroids.
    """
    rows = saved(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), first.alias("first")), "vectors")
    centroids = [r["vector"] for r in rows.orderBy("first", "vec_id", "vector").select("vector").limit(clusters).collect()]
    state = rows.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).alias("second"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    if not centroids:
        return state.select("vec_id", "vector", "cluster"), []
    moved, table = None, Rounds(vectors.sparkSession, "assigned-vectors")
    for k in range(rounds + 1):
        at = np.array(centroids, np.int64)
        state = table.replaced(state.mapInArrow(_assigned(at, moved), f"vec_id long, vector array<long>, {STATE}"))
        if k == rounds:
            return state.select("vec_id", "vector", "cluster"), centroids
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.get("vector", F.lit(i))) for i in range(at.shape[1])])
        for number, n, *total in sums.collect():
            centroids[number] = [x // n for x in total]
        moved = np.sqrt(((np.array(centroids, np.int64) - at) ** 2).sum(1).astype(float))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings in steps of 1/1024, with each cluster's and the total inertia.

    Embeddings need 64 finite components. Those with a component of 16,384 or
    more in size take no part.
    """
    usable = is_finite_vector(F.col("embedding")) & (F.size("embedding") == 64)
    rows = read_table(spark, data_dir, "embeddings").filter(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    rows = rows.filter(F.forall("vector", lambda x: F.abs(x) < WIDEST))
    found, centroids = cluster_vectors(rows, F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
    table = spark.createDataFrame([(k, c) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    squares = F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b))
    placed = found.join(F.broadcast(table), "cluster").withColumn("distance", F.aggregate(squares, F.lit(0).cast("long"), lambda s, x: s + x))
    per_cluster = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], sum(x["cluster_inertia"] for x in per_cluster)) for r in per_cluster],
                                    "cluster int, cluster_inertia long, inertia long")
    return placed.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
