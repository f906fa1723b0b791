"""Intermediate tables of the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    This cuts the plan, so later steps neither repeat the work nor depend on
    an executor that may be lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """A table that each round of a job replaces; only the latest round's files are kept."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.base, self.round = spark, new_run_dir(spark, name), 0

    def replaced(self, df: DataFrame) -> DataFrame:
        """Write the next round's table, which may read the last one, and drop the last one's files."""
        path = f"{self.base}/{self.round}"
        df.write.option("compression", "zstd").parquet(path)
        if self.round:
            before = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{self.round - 1}")
            before.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        self.round += 1
        return self.spark.read.schema(df.schema).parquet(path)
