"""Leaderboards per micro-batch that late lines revise.

Relay lines may arrive in any order and grouping.  Each trigger stores its mention
counts per micro-batch and tag, and issues the boards again from the earliest
micro-batch that it changed on, so the newest boards are always those of all lines so far.

Totals only grow.  So a revised board can hold only tags of the board before and tags
that the trigger brought; only these tags' stored counts are read again.

Per epoch (overwritten on retry):
  counts/epoch=E   mentions per micro-batch and tag; a row without a tag says that the micro-batch has lines
  boards/epoch=E   the boards that the epoch changed: ``batch_id, rank, hashtag, hashtag_count``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.text import pieces
from tagpulse.operators import history as HI
from tagpulse.operators.hashtags import ranking_order
from tagpulse.streaming.readers import relay_stream
from tagpulse.streaming.store import EpochStore

COUNTS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("hashtag", T.StringType()), T.StructField("n", T.LongType())])
BOARDS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                       T.StructField("hashtag", T.StringType()), T.StructField("hashtag_count", T.LongType())])


def line_counts(lines: DataFrame) -> DataFrame:
    """``COUNTS`` of relay lines; lines without a micro-batch are skipped."""
    lines = lines.where("batch_id is not null")
    tags = (lines.where(F.col("value").contains("#")).select("batch_id", F.explode(pieces("value", False)).alias("hashtag"))
                 .where(F.col("hashtag").contains("#")))
    batches = lines.select("batch_id", F.lit(None).cast("string").alias("hashtag"))
    return tags.unionByName(batches).groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def newest_boards(boards: DataFrame) -> DataFrame:
    """Of each micro-batch, the board that was issued last; ``boards`` has an ``epoch``."""
    last = F.max("epoch").over(Window.partitionBy("batch_id"))
    return boards.withColumn("last", last).where("epoch = last").select(*BOARDS.names)


def revised_boards(new: DataFrame, counts: DataFrame, boards: DataFrame, k: int) -> DataFrame:
    """The boards from the earliest micro-batch of ``new`` on.

    ``counts`` are those of all lines so far, ``new`` included; ``boards`` are the newest ones before.
    """
    first = new.agg(F.min("batch_id")).first()[0]
    if first is None:
        return new.sparkSession.createDataFrame([], BOARDS)
    positions = HI.materialized(HI.index_batches(counts.where(F.col("batch_id") >= first)))
    n_batches = positions.count()
    at = HI.small(positions, n_batches)
    changed = new.where("hashtag is not null").select("hashtag").distinct()
    own = counts.join(changed, "hashtag", "left_semi").groupBy("batch_id", "hashtag").agg(F.sum("n").alias("n"))
    totals = HI.running_totals(own)
    # A board holds until the next one; the last board before ``first`` holds from there on.
    before = boards.where(F.col("batch_id") < first).agg(F.max("batch_id")).first()[0]
    boards = boards.where(F.col("batch_id") >= (first if before is None else before))
    nexts = boards.select("batch_id").distinct().select("batch_id", F.lead("batch_id").over(Window.orderBy("batch_id")).alias("next"))
    kept = boards.join(changed, "hashtag", "left_anti").join(nexts, "batch_id").select("hashtag", "hashtag_count", "batch_id", "next")
    later = Window.partitionBy("hashtag").orderBy("batch_id")
    steps = totals.select("hashtag", "hashtag_count", "batch_id", F.lead("batch_id").over(later).alias("next")).unionByName(kept)
    steps = steps.where(F.col("next").isNull() | (F.col("next") > first))
    starts, ends = (at.select(F.col("batch_id").alias(x), F.col("pos").alias(y)) for x, y in (("batch_id", "a"), ("next", "end")))
    steps = (steps.join(starts, "batch_id", "left").join(ends, "next", "left")
                  .select("hashtag", "hashtag_count", F.coalesce("a", F.lit(0)).cast("long").alias("a"), F.coalesce(F.col("end") - 1, F.lit(n_batches - 1)).cast("long").alias("b")))
    top = HI.top_by_position(steps, n_batches, k, ranking_order(), ("hashtag", "hashtag_count"))
    return top.join(at, "pos").select("batch_id", F.col("rank").cast("int").alias("rank"), "hashtag", "hashtag_count")


def start_revised(spark: SparkSession, relay_dir: str, out_dir: str, checkpoint_dir: str, k: int = 10,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Keep the top k after every micro-batch of the relay files landing in ``relay_dir``, however late lines are."""
    store = EpochStore(spark, out_dir)

    def step(lines: DataFrame, epoch: int) -> None:
        store.write("counts", epoch, line_counts(lines))
        # A retried epoch must not see what it wrote before it failed.
        counts, boards = (store.read_all(name, schema).where(F.col("epoch") <= last) for name, schema, last in
                          (("counts", COUNTS, epoch), ("boards", BOARDS, epoch - 1)))
        new = store.read("counts", epoch, COUNTS)
        store.write("boards", epoch, revised_boards(new, counts, newest_boards(boards), k))

    writer = relay_stream(spark, relay_dir, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every micro-batch's newest board."""
    return newest_boards(EpochStore(spark, out_dir).read_all("boards", BOARDS))
