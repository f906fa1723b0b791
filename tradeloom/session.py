"""Session helpers: shared work folders and cut plans."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Rows, on average, that a task gets at most where rows of equal keys are brought together to be sorted.
TASK_ROWS = 1 << 18


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a session without it cannot
    write intermediate tables, so this raises instead of guessing a local path.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not base:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; set it to a shared folder")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/tradeloom/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    This cuts the plan's lineage without depending on any executor. Unlike a
    checkpoint, readers load only the columns they use and Spark knows the size.
    """
    path = new_run_dir(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bring_together(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal out ``df``, which has ``rows`` rows, by ``keys`` over as many tasks as their memory needs.

    Spark merges small shuffle partitions by their compressed size, so that a
    task's rows grow with the table until they no longer fit in memory and are
    spilled. Tables with few rows for each core are left to Spark.
    """
    few = rows <= TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism
    return df if few else df.repartition(math.ceil(rows / TASK_ROWS), *keys)
