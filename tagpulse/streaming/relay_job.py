"""The relay as a streaming job: raw feed lines in, quarantine and relay text out.

Per epoch (overwritten on retry):
  rejects/epoch=E         bad_utf8, bad_json, not_object and text_not_string lines
                          with their reason and raw bytes
  accepted/epoch=E        accepted lines numbered per connection, with their text
  texts/epoch=E           the accepted texts as a UTF-8 text folder, one record per
                          post followed by LF, for the line stream
  lines/epoch=E           the same posts as relay lines, one each, which the trending and
                          totals jobs read as their input
  conn_counts/epoch=E     accepted lines per connection so far (one row per connection)
Numbers continue across epochs: an epoch adds its own numbering to the counts
its connections had after the epoch before.  Blank and no_text lines are
skipped silently; no bad line stops the job.

A relay line's ``batch_id`` is the epoch that forwarded it, or, where the job is
given an origin, the two-second step in which the feed line arrived; then the
boards of the trending job do not depend on how lines fall into triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.operators import ingest as I
from tagpulse.sources.sinks import write_text
from tagpulse.streaming.readers import feed_stream
from tagpulse.streaming.store import EpochStore

CONN_COUNTS = T.StructType([T.StructField("conn_id", T.LongType()), T.StructField("accepted", T.LongType())])


class RelayStep:
    def __init__(self, spark: SparkSession, out_dir: str, origin_micros: int | None = None):
        self.origin_micros = origin_micros
        self.spark = spark
        self.store = EpochStore(spark, out_dir)

    def __call__(self, feed: DataFrame, epoch: int) -> None:
        epoch = int(epoch)
        batch = (F.lit(epoch).cast("bigint") if self.origin_micros is None
                 else I.batch_of("received_at", self.origin_micros))
        classified = I.results(I.classify(feed).withColumn("batch_id", batch), ("conn_id", "seq", "batch_id")).persist()
        try:
            self.store.write("rejects", epoch, I.rejects(classified))
            e = self.store.last_epoch_before("conn_counts", epoch)
            before = (self.store.read("conn_counts", e, CONN_COUNTS) if e is not None
                      else self.spark.createDataFrame([], CONN_COUNTS))
            numbered = (I.accepted_numbers(classified)
                        .join(before.withColumnRenamed("accepted", "_before"), "conn_id", "left")
                        .select("conn_id", "seq",
                                (F.col("accepted_no") + F.coalesce("_before", F.lit(0))).alias("accepted_no"))
                        .join(I.accepted(classified).select("conn_id", "seq", "batch_id", "text"), ["conn_id", "seq"]))
            self.store.write("accepted", epoch, numbered)
            accepted = self.store.read("accepted", epoch, numbered.schema)
            write_text(accepted, "text", self.store.path("texts", epoch))
            self._write_lines(accepted, epoch)
            counts = (before.unionByName(I.accepted_per_connection(classified))
                            .groupBy("conn_id").agg(F.sum("accepted").cast("bigint").alias("accepted")))
            self.store.write_state("conn_counts", epoch, counts)
        finally:
            classified.unpersist()

    def _write_lines(self, accepted: DataFrame, epoch: int) -> None:
        lines = accepted.select(F.col("conn_id").alias("stream_id"), "batch_id", F.col("accepted_no").alias("line_no"),
                                F.translate("text", "\r\n", "  ").alias("value"))
        self.store.publish(f"{relay_lines_dir(self.store.root)}/epoch={epoch}", lines)


def relay_lines_dir(out_dir: str) -> str:
    """Where a relay job with this output folder leaves its lines for other jobs."""
    return f"{out_dir.rstrip('/')}/lines"


def start_relay(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                origin_micros: int | None = None):
    """Start the relay over feed files landing in ``feed_dir``."""
    writer = (feed_stream(spark, feed_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(RelayStep(spark, out_dir, origin_micros)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def relayed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All numbered accepted lines the relay forwarded: ``conn_id, seq, accepted_no, text``."""
    schema = T.StructType([T.StructField("conn_id", T.LongType()), T.StructField("seq", T.LongType()),
                           T.StructField("accepted_no", T.LongType()), T.StructField("text", T.StringType())])
    return EpochStore(spark, out_dir).read_all("accepted", schema).drop("epoch")


def accepted_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines per connection after the last epoch."""
    store = EpochStore(spark, out_dir)
    e = store.last_epoch_before("conn_counts", 1 << 62)
    return store.read("conn_counts", e, CONN_COUNTS) if e is not None else spark.createDataFrame([], CONN_COUNTS)
