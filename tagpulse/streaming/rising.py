"""The fastest rising hashtags as a streaming job.

Input arrives in batch order; the newest batch may come in parts.  Per epoch:
  counts/epoch=E     mentions per batch and tag in the last 2N batches and the new ones; older
                     counts are forgotten
  rankings/epoch=E   one row per batch ranked: its rising tags in rank order
A batch that gets more lines in a later epoch is ranked again, and its newest ranking counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.operators import hashtags as H
from tagpulse.operators import velocity as V
from tagpulse.streaming.readers import relay_stream
from tagpulse.streaming.store import EpochStore

# A row without a hashtag stands for the batch itself, as a batch may have no mention.
COUNTS = "batch_id long, hashtag string, n long"
_TAG = T.StructType([T.StructField("hashtag", T.StringType())]
                    + [T.StructField(c, T.LongType()) for c in ("recent_count", "previous_count", "growth")])
RANKINGS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("tags", T.ArrayType(_TAG))])


class RisingStep:
    """The foreachBatch step: adds an epoch's counts to those kept and ranks its batches."""

    def __init__(self, spark: SparkSession, out_dir: str, n: int, k: int):
        self.store, self.n, self.k = EpochStore(spark, out_dir), n, k

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        mentions = H.mentions(lines, keep=("batch_id",), text_col="value", line_breaks=False)
        fresh = (mentions.groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("n"))
                 .unionByName(lines.select("batch_id").distinct()
                              .select("batch_id", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("bigint").alias("n"))))
        last = self.store.last_epoch_before("counts", epoch)
        if last is not None:
            kept = self.store.read("counts", last, COUNTS)
            newest = kept.agg(F.max("batch_id")).scalar()
            kept = kept.where(F.col("batch_id") > newest - 2 * self.n).withColumn("is_new", F.lit(False))
            fresh = fresh.withColumn("is_new", F.lit(True)).unionByName(kept)
        else:
            fresh = fresh.withColumn("is_new", F.lit(True))
        merged = fresh.groupBy("batch_id", "hashtag").agg(F.sum("n").alias("n"), F.max("is_new").alias("is_new"))
        self.store.write_state("counts", epoch, merged)
        counts = self.store.read("counts", epoch, COUNTS + ", is_new boolean")
        first_new = counts.where("is_new").agg(F.min("batch_id")).scalar()
        batches = counts.where(F.col("hashtag").isNull() & (F.col("batch_id") >= first_new)).select("batch_id")
        ranked = V.rising_by_batch(counts.where(F.col("hashtag").isNotNull()), batches, self.n, self.k)
        tag = F.struct("rank", "hashtag", "recent_count", "previous_count", "growth")
        lists = ranked.groupBy("batch_id").agg(F.sort_array(F.collect_list(tag)).alias("tags"))
        tags = F.transform("tags", lambda t: t.dropFields("rank"))
        self.store.write("rankings", epoch, batches.join(lists, "batch_id", "left").select(
            "batch_id", F.coalesce(tags, F.array().cast(RANKINGS["tags"].dataType)).alias("tags")))


def start_rising(spark: SparkSession, relay_dir: str, out_dir: str, checkpoint_dir: str, n: int = V.WINDOW_BATCHES,
                 k: int = 10, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the job over relay files landing in ``relay_dir``."""
    writer = (relay_stream(spark, relay_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(RisingStep(spark, out_dir, n, k)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def stored_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every batch's newest ranking: ``batch_id, rank, hashtag, recent_count, previous_count, growth``."""
    rows = EpochStore(spark, out_dir).read_all("rankings", RANKINGS)
    newest = rows.groupBy("batch_id").agg(F.max_by("tags", "epoch").alias("tags"))
    ranked = newest.select("batch_id", F.posexplode("tags").alias("i", "t"))
    return ranked.select("batch_id", (F.col("i") + 1).cast("int").alias("rank"), "t.*")
