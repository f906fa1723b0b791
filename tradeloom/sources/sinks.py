"""Table sinks: plain append, idempotent keyed append, key/value text files, JDBC."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been committed at ``path``."""
    return path_exists(spark, path) and path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create the table at ``path`` when absent and append every row."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def idempotent_append(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    attempts: int = 5,
    first_wait: float = 5.0,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Append only rows whose keys are not yet in the target; safe to rerun.

    Each attempt re-reads the target's keys and anti-joins them out, so a
    retry after a failed or half-finished attempt adds only what is missing.
    Failed attempts are retried with doubling waits (5, 10, 20 s and so on),
    at most ``attempts`` times. Rows repeated within ``df`` under one key
    are written once. A single writer per target is assumed. Returns the
    number of attempts used.
    """
    spark = df.sparkSession
    source = df.dropDuplicates(list(keys))
    wait = first_wait
    for attempt in range(1, attempts + 1):
        try:
            new_rows = source
            if path_exists(spark, path):
                # Also after an interrupted first load, which leaves files but no success marker.
                existing = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
                new_rows = source.join(existing, list(keys), "left_anti")
            new_rows.write.mode("append").parquet(path)
            return attempt
        except Exception as exc:  # retried below; re-raised after the last attempt
            if attempt == attempts:
                raise
            log.warning("load attempt %d into %s failed (%s); retrying in %.1f s", attempt, path, exc, wait)
            sleep(wait)
            wait *= 2
    return attempts


def deliver_csv(df: DataFrame, path: str, header: Mapping[str, str]) -> DataFrame:
    """Write ``df`` as CSV files into a new folder, read them back and return what was read.

    ``header`` gives each column its name in the files. Text arrives
    unchanged: null and empty values stay different, and spaces, quotes, commas
    and line breaks are kept. Raises if the folder exists, or if the rows read
    are not the rows written.
    """
    named = df.select(*[F.col(c).alias(name) for c, name in header.items()])
    as_written = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    named.write.options(**as_written, emptyValue='""').mode("errorifexists").csv(path)
    # A null is a field of no characters and an empty text one of two quotes. The reader tells them apart only
    # if nulls get a value of their own, so this one must not occur as a text.
    reader = df.sparkSession.read.options(**as_written, nullValue="\u0001", multiLine=True, enforceSchema=False, mode="FAILFAST")
    back = reader.schema(named.schema).csv(path)
    # Every row counts once for the table and once against it for the files, repeated rows included.
    both = named.withColumn("_n", F.lit(1)).unionByName(back.withColumn("_n", F.lit(-1)))
    different = both.groupBy(*named.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    if not different.isEmpty():
        raise RuntimeError(f"the CSV files in {path} do not hold the rows written, for example {different.first()}")
    return back.select(*[F.col(name).alias(c) for c, name in header.items()])


def write_key_value_text(df: DataFrame, path: str, key: str, values: Sequence[str], sort: bool = False) -> None:
    """Write ``key<TAB>v1<TAB>v2...`` part files and a success marker.

    The folder must not exist yet; the write fails instead of mixing runs.
    With ``sort`` the files hold keys in binary order across part files.
    """
    line = F.concat_ws("\t", F.col(key).cast("string"), *[F.coalesce(F.col(v).cast("string"), F.lit("")) for v in values])
    out = df.select(line.alias("value"), F.col(key).alias("_k"))
    if sort:
        out = out.orderBy("_k")
    out.select("value").write.mode("errorifexists").text(path)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], column_types: str | None = None,
                batch_size: int = 10000, max_connections: int | None = None) -> None:
    """Create the table when absent and append all rows in batched inserts."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.jdbc(url, table, properties=properties)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str], key: str,
              lower: int, upper: int, partitions: int) -> DataFrame:
    """Read a table in parallel, one query per slice of the key range."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def jdbc_idempotent_append(df: DataFrame, url: str, table: str, properties: dict[str, str], keys: Sequence[str],
                           column_types: str | None = None, batch_size: int = 10000) -> None:
    """Append rows whose keys the database table does not hold yet."""
    spark = df.sparkSession
    # An append of no rows creates the table when it is absent, so any error of the read is a real one.
    jdbc_append(df.limit(0), url, table, properties, column_types)
    existing = spark.read.jdbc(url, table, properties=properties).select(*keys)
    df = df.join(existing, list(keys), "left_anti")
    jdbc_append(df, url, table, properties, column_types, batch_size)
