"""Links between rows: blocks of rows to compare, and the groups that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.storage import saved


def comparison_cells(rows: DataFrame, keys: list[str], id_col: str, block_rows: int) -> DataFrame:
    """Lay out rows so that any two with equal keys meet in exactly one cell of bounded size.

    Rows with a key of their own are left out. The rows of a key are dealt
    into blocks of about ``block_rows``; a cell holds one block or two. Adds
    ``cell``, and ``side``: 0 for all rows of a one-block cell, else 1 or 2,
    where only rows of different sides are still to be compared.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("key_rows")).filter("key_rows > 1")
    blocks = F.ceil(F.col("key_rows") / block_rows)
    placed = rows.join(sizes, keys).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(id_col, F.lit(5)), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return met.withColumn("cell", F.xxhash64(*keys, low, high)).withColumn("side", side).drop("blocks", "block", "other", "key_rows")


def cell_batches(cells: DataFrame, rows: DataFrame, keys: list[str], block_rows: int, batch_rows: int) -> DataFrame:
    """Add ``batch`` to the ``comparison_cells`` of ``rows``: whole cells, about ``batch_rows`` rows together.

    Rows of a large key are in one cell for each of its blocks, so the number
    of batches follows the rows of all cells, not those of the input.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("key_rows")).filter("key_rows > 1")
    in_cells = sizes.agg(F.sum(F.col("key_rows") * F.ceil(F.col("key_rows") / block_rows))).first()[0] or 0
    return cells.withColumn("batch", F.pmod("cell", F.lit(max(1, -(-in_cells // batch_rows)))))


def pairs_in_cells(cell: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs to compare, in batches, for rows sorted by cell."""
    at = np.arange(len(cell))
    for step in range(1, len(cell)):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            return
        wanted = at[(side[at] == 0) | (side[at] != side[at + step])]
        if len(wanted):
            yield wanted, wanted + step


def local_roots(n: int, a: np.ndarray, b: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For n rows linked by (a, b): the row with the smallest ``order`` that each can reach."""
    rank = np.argsort(np.argsort(order, kind="stable"), kind="stable")
    root = rank.copy()
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        by_rank = np.empty(n, np.int64)
        by_rank[rank] = root
        root = by_rank[root]
        if (root == before).all():
            break
    back = np.empty(n, np.int64)
    back[rank] = np.arange(n)
    return back[root]


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Join each node's neighbours (only the larger, or only the smaller ones) to its least neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
    return moved.unionAll(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Group rows by links: one row per linked ``node`` with the smallest id it can reach as ``component``.

    Rounds alternate between joining larger neighbours and smaller neighbours
    to the least one until every group is a star, which takes few rounds
    however long its chains are. All of it is joins and partial aggregates.
    """
    first, second = F.greatest(a, b), F.least(a, b)
    edges = saved(links.filter(F.col(a) != F.col(b)).select(first.alias("a"), second.alias("b")).distinct(), "links")
    state = None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check[0] == 0 or check == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = check
        edges = saved(_towards_least(_towards_least(edges, True).distinct(), False).distinct(), "links")


def is_finite_vector(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; false for null vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))
