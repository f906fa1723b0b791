"""Broker trades as streams: validation with cross-batch duplicates, file
ingestion exactly once per file name, and running per-broker daily totals.

Every sink writes one folder per micro-batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradeloom.operators import validation
from tradeloom.sources import broker_files
from tradeloom.streaming.state import start_with_rocksdb

VALIDATION_SCHEMA = "ingest_seq long, trade_id long, accepted boolean, reasons array<string>"


# Trade ids are remembered in ranges of this width, so a call and a state entry serve many trades.
IDS_PER_RANGE = 1024


def first_arrivals(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Mark every arrival after a trade_id's first one as DUPLICATE_TRADE, for one range of trade ids.

    The state holds, for each id of the range seen so far, the first
    ingest_seq, as two packed arrays sorted by id. It has no expiry, so a
    re-sent trade is caught however late it comes.
    """
    batch = pd.concat(list(frames), ignore_index=True).sort_values("ingest_seq", kind="stable", ignore_index=True)
    ids, firsts = (np.frombuffer(x, np.int64) for x in state.get) if state.exists else (np.zeros(0, np.int64),) * 2
    arrived, seqs = batch["trade_id"].to_numpy(np.int64), batch["ingest_seq"].to_numpy(np.int64)
    # Ids seen before come first, so the first place of each id tells its first arrival.
    known, place = np.unique(np.concatenate((ids, arrived)), return_index=True)
    first_seqs = np.concatenate((firsts, seqs))[place]
    again = seqs > first_seqs[np.searchsorted(known, arrived)]
    reasons = [sorted([*codes, validation.DUPLICATE_TRADE]) if twice else list(codes) for codes, twice in zip(batch["reasons"], again)]
    state.update((known.tobytes(), first_seqs.tobytes()))
    yield pd.DataFrame({"ingest_seq": seqs, "trade_id": arrived, "accepted": [not r for r in reasons], "reasons": reasons})


def validation_stream(trades: DataFrame, investors: DataFrame, as_of=validation.DEFAULT_AS_OF) -> DataFrame:
    rows = validation.validate_row_rules(trades, investors, as_of).select("ingest_seq", "trade_id", "reasons")
    return rows.withColumn("id_range", F.floor(F.col("trade_id") / IDS_PER_RANGE)).groupBy("id_range").applyInPandasWithState(
        first_arrivals, VALIDATION_SCHEMA, "ids binary, first_seqs binary", "append", GroupStateTimeout.NoTimeout
    )


def start_validation_stream(trades: DataFrame, investors: DataFrame, out_dir: str, checkpoint: str):
    """Validate a trade stream; accepted and quarantined rows land per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/validated/batch_id={batch_id}")

    writer = validation_stream(trades, investors).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_rocksdb(trades.sparkSession, writer)


# Lines of a file are remembered in ranges of this length, as one bit each.
LINES_PER_RANGE = 4096


class FirstDeliveries(StatefulProcessor):
    """Lets each line of a file range through once, whatever batch it comes in.

    Of repeated lines in one batch the one with the smallest line_id passes.
    The state is a bit per line, so it grows with the lines delivered and a
    batch reads only the bits of the ranges that it touches.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        taken = np.zeros(LINES_PER_RANGE, bool)
        if self.taken.exists():
            bits = np.unpackbits(np.frombuffer(self.taken.get()[0], np.uint8))
            taken[: len(bits)] = bits
        fresh = None
        for frame in rows:
            new = frame[~taken[frame["place"].to_numpy(np.int64)]]
            fresh = new if fresh is None else pd.concat([fresh, new])
            # One row per line stays, so memory is bounded however often a file is sent.
            fresh = fresh.sort_values("line_id", kind="stable").drop_duplicates("place")
        if len(fresh):
            taken[fresh["place"].to_numpy(np.int64)] = True
            self.taken.update((np.packbits(taken).tobytes().rstrip(b"\0"),))
            yield fresh.drop(columns=["place", "line_range"])

    def close(self) -> None:
        pass


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The stream of lines without those whose file_name and line_no came before."""
    # Lines without a number count as one line of their file.
    number = F.coalesce("line_no", F.lit(-1))
    placed = lines.withColumn("line_range", F.floor(number / LINES_PER_RANGE)).withColumn("place", F.pmod(number, F.lit(LINES_PER_RANGE)))
    return placed.groupBy("file_name", "line_range").transformWithStateInPandas(FirstDeliveries(), lines.schema, "Append", "None")


def start_trade_file_stream(lines: DataFrame, out_dir: str, checkpoint: str, layouts: dict | None = None):
    """Ingest each newly arrived broker file once, by file name, and archive its lines.

    A file's content is its first delivery: per (file_name, line_no) the
    first line to arrive, and within a batch the one with the smallest
    line_id. So a file delivered again under the same name adds nothing, and
    a file whose lines straddle two batches is still complete. The lines are
    mapped with the broker layouts; rows, processed file names and an archive
    copy of the raw lines are written under the batch id, where replaying a
    batch replaces them.
    """
    layouts = layouts or broker_files.load_layouts()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The other outputs come from the archived lines, so the batch is worked out once.
        archive = f"{out_dir}/archive/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(archive)
        fresh = batch.sparkSession.read.schema(batch.schema).parquet(archive)
        trades, quarantine = broker_files.ingest(fresh, layouts)
        trades.write.mode("overwrite").parquet(f"{out_dir}/trades/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        fresh.select("file_name").distinct().write.mode("overwrite").parquet(f"{out_dir}/processed_files/batch_id={batch_id}")

    writer = first_deliveries(lines).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_rocksdb(lines.sparkSession, writer)


def broker_daily_totals_stream(trades: DataFrame) -> DataFrame:
    """Running rows and quantity per broker and received day; state lives in the checkpoint."""
    return trades.groupBy("broker", F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")
    )


def start_broker_totals_stream(trades: DataFrame, out_dir: str, checkpoint: str):
    """Write the keys each batch updated; the latest batch's value per key is current."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return (
        broker_daily_totals_stream(trades).writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def latest_values(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key from per-batch update folders (largest batch_id wins)."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
