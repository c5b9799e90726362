"""Live dashboards: one stream of posts, every board's own filter, an update per change.

Posts arrive in batch order.  The newest batch may come in parts, so it stays open until
posts of a later one arrive; ``publish_newest`` publishes it when no more input is to come.
Posts that arrive for a batch already published count with the one that is open.
Per step (two per epoch: the epoch itself and a closing one):
  totals/epoch=S    each board's totals over all published batches
  open/epoch=S      kept mentions of the batch still open
  updates/epoch=S   one row per board and batch after which its leaderboard differs:
                    ``board_id, batch_id, labels, counts``
Each update goes through an injected ``send(board_id, body)`` once it is stored; a failure is
logged and the job goes on.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import forms as FM
from tagpulse.operators import filters as FL
from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.streaming.readers import posts_stream
from tagpulse.streaming.store import EpochStore

log = logging.getLogger(__name__)

TOTALS = "board_id string, top_k long, hashtag string, hashtag_count long"
COUNTS = "board_id string, top_k long, batch_id long, hashtag string, n long"
UPDATES = T.StructType([T.StructField("board_id", T.StringType()), T.StructField("batch_id", T.LongType()),
                        T.StructField("labels", T.ArrayType(T.StringType())),
                        T.StructField("counts", T.ArrayType(T.LongType()))])
# Totals carried over sort before every real batch.
CARRIED_BATCH = -(1 << 62)
BOARD = ("board_id", "top_k")


def board_updates(totals: DataFrame, counts: DataFrame, largest: int) -> DataFrame:
    """``UPDATES``: where the boards of ``totals`` change as the batches of ``counts`` are added.

    Only a board's old leaderboard and the tags mentioned since can be on its new ones.  Totals never
    fall, so a tag stays off a full board until its total reaches that of the board's old last place.
    """
    old = H.top_k_per(totals, BOARD, F.col("top_k"), largest).withColumn("batch_id", F.lit(CARRIED_BATCH).cast("bigint"))
    in_order = Window.partitionBy("board_id", "hashtag").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    before = totals.select("board_id", "hashtag", F.col("hashtag_count").alias("before"))
    # Null for boards with free places.  The null-safe join adds no filter to ``old``, so Spark ranks the totals once for all its uses.
    last_place = old.groupBy(F.col("board_id").alias("b"), F.col("top_k").alias("k")).agg(
        F.max(F.when(F.col("rank") == F.col("top_k"), F.col("hashtag_count"))).alias("last_place"))
    changed = (counts.withColumn("so_far", F.sum("n").over(in_order)).join(before, ["board_id", "hashtag"], "left")
                     .select(*BOARD, "hashtag", (F.col("so_far") + F.coalesce("before", F.lit(0))).alias("hashtag_count"),
                             "batch_id")
                     .join(F.broadcast(last_place), F.col("board_id").eqNullSafe(F.col("b")) & F.col("top_k").eqNullSafe(F.col("k")), "left")
                     .where("last_place IS NULL OR hashtag_count >= last_place").drop("b", "k", "last_place"))
    boards = HI.boards_by_batch(changed.unionByName(old.drop("rank")), counts.select("batch_id"), largest, BOARD)
    rows = boards.where(F.col("rank") <= F.col("top_k")).unionByName(old.select(*boards.columns))
    lists = rows.groupBy("board_id", "batch_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "hashtag", "hashtag_count"))).alias("s"))
    last = F.lag("s").over(Window.partitionBy("board_id").orderBy("batch_id"))
    return (lists.withColumn("last", last)
                 .where((F.col("batch_id") != CARRIED_BATCH) & ~F.col("s").eqNullSafe(F.col("last")))
                 .select("board_id", "batch_id", F.col("s.hashtag").alias("labels"), F.col("s.hashtag_count").alias("counts")))


class Dashboards:
    """The foreachBatch step."""

    def __init__(self, spark: SparkSession, out_dir: str, rules: DataFrame,
                 send: Callable[[str, str], object] | None = None):
        self.spark, self.store, self.send = spark, EpochStore(spark, out_dir), send
        self.groups, self.largest = FL.load_boards(FL.parse_track_rules(rules))

    def kept_mentions(self, posts: DataFrame) -> DataFrame:
        """``COUNTS``: mentions per board, batch and tag in the posts that the board keeps."""
        kept = FL.board_matches(posts.where(F.col("text").contains("#")), self.groups, ("batch_id",))
        return H.mentions(kept, keep=(*BOARD, "batch_id")).groupBy(*BOARD, "batch_id", "hashtag").agg(
            F.count(F.lit(1)).alias("n"))

    def __call__(self, posts: DataFrame, epoch: int) -> None:
        self._publish(self.kept_mentions(posts), 2 * int(epoch))

    def close(self) -> None:
        """Publish the batch that is still open."""
        step = self.store.last_epoch_before("open", 1 << 62)
        if step is not None and step % 2 == 0:
            self._publish(self.spark.createDataFrame([], COUNTS), step + 1, closing=True)

    def _publish(self, counts: DataFrame, step: int, closing: bool = False) -> None:
        opened, known = (self.store.last_epoch_before(x, step) for x in ("open", "totals"))
        if opened is not None:
            still_open = self.store.read("open", opened, COUNTS)
            oldest = still_open.agg(F.max("batch_id")).scalar()
            counts = (counts.withColumn("batch_id", F.greatest("batch_id", oldest)).unionByName(still_open)
                            .groupBy(*BOARD, "batch_id", "hashtag").agg(F.sum("n").alias("n")))
        counts = counts.persist()
        try:
            newest = counts.agg(F.max("batch_id")).first()[0]
            is_open = F.lit(False) if closing or newest is None else F.col("batch_id") == newest
            done = counts.where(~is_open)
            totals = (self.spark.createDataFrame([], TOTALS) if known is None
                      else self.store.read("totals", known, TOTALS))
            self.store.write("updates", step, board_updates(totals, done, self.largest))
            added = done.select(*BOARD, "hashtag", F.col("n").alias("hashtag_count"))
            self.store.write_state("totals", step, totals.unionByName(added).groupBy(*BOARD, "hashtag").agg(
                F.sum("hashtag_count").alias("hashtag_count")))
            self.store.write_state("open", step, counts.where(is_open))
        finally:
            counts.unpersist()
        if self.send is not None:
            self._deliver(self.store.read("updates", step, UPDATES))

    def _deliver(self, updates: DataFrame) -> None:
        bodies = updates.select("board_id", "batch_id", FM.encode_update(F.col("labels"), F.col("counts")).alias("body"))
        for r in bodies.orderBy("batch_id", "board_id").toLocalIterator():
            try:
                self.send(r.board_id, r.body)
            except Exception as exc:
                log.warning("update of board %s after batch %s failed: %s", r.board_id, r.batch_id, exc)


def start_dashboards(spark: SparkSession, posts_dir: str, rules: DataFrame, out_dir: str, checkpoint_dir: str,
                     send: Callable[[str, str], object] | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Serve the boards of a ``track_rules`` table from post files landing in ``posts_dir``."""
    writer = (posts_stream(spark, posts_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(Dashboards(spark, out_dir, rules, send)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def publish_newest(spark: SparkSession, rules: DataFrame, out_dir: str,
                   send: Callable[[str, str], object] | None = None) -> None:
    """Publish the batch a finished run left open, as no more of its posts will come."""
    Dashboards(spark, out_dir, rules, send).close()


def stored_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochStore(spark, out_dir).read_all("updates", UPDATES).drop("epoch")
