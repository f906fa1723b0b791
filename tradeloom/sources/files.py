"""Readers for files as delivered: headed CSV, JSON lines and plain text.

Every reader takes paths (files, folders or globs) and keeps values as
text; typing is left to the parsers in ``tradeloom.functions.parsing``, so
a bad value becomes a flagged NULL instead of failing the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_headed_csv(spark: SparkSession, paths: str | Sequence[str], header: Sequence[str],
                    tag_file: bool = False) -> DataFrame:
    """Rows of headed CSV files of one layout, all values as text.

    ``header`` is the layout's column names in file order. Each file's
    header is checked against it (``enforceSchema`` off), so a file whose
    columns are reordered or renamed fails the read instead of being bound
    by position to the wrong fields. Many files are read in parallel as one
    table; with ``tag_file`` each row carries its file name.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    reader = (
        spark.read.option("header", True).option("enforceSchema", False).option("escape", '"')
        .option("mode", "FAILFAST").schema(schema)
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if tag_file:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_layouts(spark: SparkSession, layouts: dict[tuple[str, ...], Sequence[str]], tag_file: bool = False) -> DataFrame:
    """Files of several header layouts read per layout and unioned by column name."""
    parts = [read_headed_csv(spark, paths, header, tag_file) for header, paths in layouts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_json_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of JSON-lines files: file_name and the raw line.

    Lines stay raw so the caller decides what is usable; see
    ``tradeloom.sources.reviews.parse_reviews`` for review lines.
    """
    return read_text(spark, paths).withColumnRenamed("value", "line")


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files (a file, a folder or a glob) with their file name."""
    df = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "value")
