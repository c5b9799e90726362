"""Leaderboards that honour notices of withdrawn posts.

Posts and notices are two folders of files, read as one stream.  From the micro-batch of its notice on, a
post no longer counts; a post that comes later than its notice never does.  Each trigger turns both into
changes of totals per micro-batch and tag, which may be negative, and ranks again.  Micro-batches
come in ascending order, any number in a trigger; notices may be repeated.

Tags that a trigger leaves alone keep their order, so only the best ``k`` of them are ranked with the changed ones.

Per epoch (overwritten on retry; all but changes and boards are merged by eights):
  notices   withdrawn posts, each with the micro-batch of its first notice
  posts     accepted posts; withdrawn ones are deleted when runs are merged, and hidden from readers before.
            Merged runs stay on disk; remove them where the law asks for it
  changes   mentions added and taken back; a row without a tag says that the micro-batch has posts
  totals    the sum of the changes per tag
  boards    ``batch_id, rank, hashtag, hashtag_count`` after each micro-batch of posts
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import has_hash, mention_array
from tagpulse.operators import history as HI
from tagpulse.operators.hashtags import ranking_order
from tagpulse.sources.tables import POSTS
from tagpulse.streaming.readers import posts_stream
from tagpulse.streaming.revisions import BOARDS
from tagpulse.streaming.store import EpochStore

NOTICES = "post_id long, batch_id long"
WITHDRAWN = "post_id long, noticed long"
CHANGES = "batch_id long, hashtag string, n long"
TOTALS = "hashtag string, hashtag_count long"
# Earlier than any micro-batch: totals from before a trigger hold from its start.
BEFORE = -(1 << 62)


def _tagged(posts: DataFrame) -> DataFrame:
    """``post_id, batch_id, tags`` of posts with a tag: joined in this form, a post sends a fraction of its text."""
    return posts.where(has_hash("text")).select("post_id", "batch_id", mention_array("text").alias("tags"))


def _change(at: Column, n: int) -> Column:
    return F.struct(at.alias("batch_id"), F.lit(n).cast("long").alias("n"))


def _changes(tagged: DataFrame, *changes: Column) -> DataFrame:
    """``CHANGES``: each of ``changes`` that is not null, for every tag of a post."""
    moments = tagged.select("tags", F.explode(F.array_compact(F.array(*changes))).alias("change"))
    return moments.select("change.batch_id", F.explode("tags").alias("hashtag"), "change.n")


def _add_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hashtag").agg(F.sum("hashtag_count").alias("hashtag_count"))


def _first_notices(notices: DataFrame) -> DataFrame:
    return notices.groupBy("post_id").agg(F.min("noticed").alias("noticed"))


def ranked(changes: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Boards after each micro-batch with posts, from the totals before and the changes since."""
    # Joins add this filter to some uses of the totals; with it in all of them, Spark adds the totals up once.
    totals = totals.where("hashtag IS NOT NULL")
    changed = changes.where("hashtag IS NOT NULL")
    tags = changed.select("hashtag").distinct()
    others = totals.join(tags, "hashtag", "left_anti").orderBy(*ranking_order()).limit(k)
    before = totals.join(tags, "hashtag", "left_semi").unionByName(others).select(F.lit(BEFORE).alias("batch_id"), "hashtag", "hashtag_count")
    boards = HI.boards_by_batch(HI.running_totals(changed, totals).unionByName(before), changes.select("batch_id"), k)
    return boards.where("hashtag_count > 0").join(changes.where("hashtag IS NULL").select("batch_id"), "batch_id", "left_semi")


def add_rows(store: EpochStore, posts: DataFrame, notices: DataFrame, epoch: int, k: int = 10) -> None:
    """Take in the posts and notices of one epoch."""
    earlier = store.read_runs("notices", WITHDRAWN, epoch - 1)
    # Kept for its second use, as the stream would read all posts again to find its notices.
    new = _first_notices(notices.select("post_id", F.col("batch_id").alias("noticed"))).join(earlier, "post_id", "left_anti").persist()
    try:
        store.write_run("notices", epoch, new, _first_notices)
        withdrawn = store.read_runs("notices", WITHDRAWN, epoch)
        counted = _tagged(posts).join(withdrawn, "post_id", "left").where("noticed IS NULL OR noticed > batch_id")
        taken_back = _tagged(store.read_runs("posts", POSTS, epoch - 1)).join(new, "post_id")
        # Posts are joined once for both changes of a post that is withdrawn later in the same epoch.
        changes = (_changes(counted, _change(F.col("batch_id"), 1), F.when(F.col("noticed").isNotNull(), _change(F.col("noticed"), -1)))
                   .unionByName(_changes(taken_back, _change(F.greatest("noticed", "batch_id"), -1)))
                   .unionByName(posts.select("batch_id", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("long").alias("n"))))
        store.write("changes", epoch, changes.groupBy("batch_id", "hashtag").agg(F.sum("n").alias("n")))
    finally:
        new.unpersist()
    changes = store.read("changes", epoch, CHANGES)
    store.write("boards", epoch, ranked(changes, _add_totals(store.read_runs("totals", TOTALS, epoch - 1)), k))
    sums = changes.where("hashtag IS NOT NULL").select("hashtag", F.col("n").alias("hashtag_count"))
    store.write_run("totals", epoch, _add_totals(sums), _add_totals)

    def accepted(rows: DataFrame) -> DataFrame:
        return rows.join(withdrawn, "post_id", "left_anti").select(*POSTS.names)

    store.write_run("posts", epoch, accepted(posts), accepted)


def start_withdrawals(spark: SparkSession, posts_dir: str, notices_dir: str, out_dir: str, checkpoint_dir: str, k: int = 10,
                      trigger: dict | None = None):
    store = EpochStore(spark, out_dir)
    notices = spark.readStream.schema(NOTICES).parquet(notices_dir).withColumn("is_notice", F.lit(True))
    rows = posts_stream(spark, posts_dir).withColumn("is_notice", F.lit(False)).unionByName(notices, allowMissingColumns=True)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, epoch: add_rows(store, df.where("NOT is_notice"), df.where("is_notice"), int(epoch), k))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def boards(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochStore(spark, out_dir).read_all("boards", BOARDS).drop("epoch")


def accepted_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The posts that are not withdrawn."""
    store = EpochStore(spark, out_dir)
    return store.read_runs("posts", POSTS).join(store.read_runs("notices", WITHDRAWN), "post_id", "left_anti").select(*POSTS.names)
