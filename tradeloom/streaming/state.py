"""Starting streams that keep their state in RocksDB."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_rocksdb(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with RocksDB as its state store; the session's own setting stays as it was."""
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return writer.start()  # takes its own copy of the settings
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)
