"""Reading the back-office tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder that holds ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base_dir, name))


def table_stream_path(base_dir: str, name: str) -> str:
    """A path pattern a file stream can watch: the table's file or its folder of files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def read_table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table as a stream of arriving Parquet files, with the batch table's schema."""
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(table_stream_path(base_dir, name))
