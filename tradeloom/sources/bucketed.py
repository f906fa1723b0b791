"""A table cut into buckets by key, so that a merge rewrites only the buckets it changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.session import cut_lineage


@dataclass(frozen=True)
class BucketedTable:
    """Parquet table at ``path`` with one folder per bucket of the column ``bucket_by``.

    ``schema`` names the table's columns; ``bucket`` and ``is_row`` are taken
    by the table itself. All writers must use the same number of buckets, and
    only one may write at a time. A DataFrame read before a merge must not be
    used after it, as its files may be gone.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    bucket_by: str
    buckets: int = 256

    def bucket(self) -> Column:
        """Number of the bucket that a row belongs to; works on any table with the bucketing column."""
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """The buckets that rows of ``df`` fall into, never more than the table has."""
        return sorted(r[0] for r in df.select(self.bucket()).distinct().collect())

    def create(self, rows: DataFrame) -> None:
        """Write the first version; fails when the folder exists."""
        self._write(rows.select(*self.schema.names, self.bucket().alias("bucket"), F.lit(True).alias("is_row")), "errorifexists")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets, whose folders alone are then read."""
        return self._stored(buckets).select(*self.schema.names)

    def replace(self, buckets: list[int], rows: DataFrame) -> list[int]:
        """Make ``rows`` the whole content of ``buckets`` and return the buckets whose rows differed.

        Only these are written again; the files of all others stay as they
        are. After a failure half-way, the same call completes the change.
        """
        # Written first, so that the merge is worked out once and its input may be replaced.
        new = cut_lineage(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema], self.bucket().alias("bucket")))
        before, after = self._content(self._stored(buckets)), self._content(new)
        changed = sorted(b for b in {*before, *after} if before.get(b) != after.get(b))
        if not changed:
            return []
        inside = new.where(F.col("bucket").isin(changed))
        # Overwriting leaves folders alone for which no row comes, so an emptied bucket gets one that readers skip.
        fillers = self.spark.createDataFrame([(b, False) for b in changed if b not in after], "bucket int, is_row boolean")
        self._write(inside.withColumn("is_row", F.lit(True)).unionByName(fillers, allowMissingColumns=True), "overwrite")
        return changed

    def _content(self, rows: DataFrame) -> dict[int, tuple]:
        """What each bucket holds, as its number of rows and two sums of their hashes: rows need not be moved to be compared."""
        # Hashes pass over nulls, so it is told apart which columns are null.
        values = [*self.schema.names, *[F.col(c).isNull() for c in self.schema.names]]
        sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
        return {r[0]: tuple(r[1:]) for r in rows.groupBy("bucket").agg(F.count("*"), *sums).collect()}

    def _stored(self, buckets: list[int] | None) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("is_row", T.BooleanType()), T.StructField("bucket", T.IntegerType())])
        stored = self.spark.read.schema(schema).parquet(self.path).where("is_row")
        return stored if buckets is None else stored.where(F.col("bucket").isin(buckets))

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Rebalancing gives a small bucket one file and spreads a large one over several tasks, without a first pass to find ranges.
        rows.hint("rebalance", "bucket").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)
