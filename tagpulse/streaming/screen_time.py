"""Time on screen per tag and dashboard, kept up to date from the dashboards' log as it arrives.

A trigger stores its rows and works out again only the chunks of the log that they belong to.  Late and
repeated rows therefore end in the same times as rows in order.

Per epoch (overwritten on retry):
  events/epoch=E          the rows that arrived
  chunks, shown/epoch=E   the chunks that they changed; of each chunk, the newest epoch counts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagpulse.operators import screen_time as ST
from tagpulse.streaming.readers import table_stream
from tagpulse.streaming.store import EpochStore


def _stored(store: EpochStore, name: str, columns: str) -> DataFrame:
    return store.read_all(name, StructType.fromDDL(columns))


def add_rows(store: EpochStore, log: DataFrame, epoch: int, chunk_bits: int = ST.CHUNK_BITS) -> None:
    store.write("events", epoch, ST.events(log, chunk_bits))
    changed = store.read("events", epoch, ST.EVENTS).select("board_id", "chunk").distinct()
    low, high = changed.agg(F.min("chunk"), F.max("chunk")).first()
    # The range reaches the scan, so files of other times are skipped.
    near = _stored(store, "events", ST.EVENTS).where(F.col("epoch") <= epoch).where(F.col("chunk").between(low, high))
    chunks, shown = ST.chunk_times(near.join(changed, ["board_id", "chunk"], "left_semi"))
    store.write("shown", epoch, shown)
    store.write("chunks", epoch, chunks)


def start_screen_time(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str, chunk_bits: int = ST.CHUNK_BITS,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Keep the times of the log files landing in ``log_dir``; use the same ``chunk_bits`` for as long as the output lives."""
    store = EpochStore(spark, out_dir)
    writer = (table_stream(spark, "snapshot_log", log_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda log, epoch: add_rows(store, log, int(epoch), chunk_bits)))
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def stored_screen_time(spark: SparkSession, out_dir: str) -> DataFrame:
    """``board_id, hashtag, shown_micros`` of all rows so far."""
    store = EpochStore(spark, out_dir)
    chunks = _stored(store, "chunks", ST.CHUNKS)
    newest = chunks.groupBy("board_id", "chunk").agg(F.max("epoch").alias("epoch"))
    return ST.screen_time(*(x.join(newest, ["board_id", "chunk", "epoch"], "left_semi") for x in (chunks, _stored(store, "shown", ST.SHOWN))))
