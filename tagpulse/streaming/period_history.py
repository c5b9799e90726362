"""A stored history of mentions that grows as posts arrive and answers any period.

A trigger counts its own posts only and stores their counts as one run; every eight runs are
merged into one, and so are eight merged ones.  A late post is counted in the quarter-hour in which it
was written, so all periods that hold it are right from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import periods as P
from tagpulse.streaming.readers import posts_stream
from tagpulse.streaming.store import EpochStore


def add_posts(store: EpochStore, posts: DataFrame, epoch: int) -> None:
    """Store the counts of one epoch's posts; a retried epoch replaces its run and counts nothing twice."""
    store.write_run("blocks", epoch, P.block_counts(posts), P.add_up)


def start_period_history(spark: SparkSession, posts_dir: str, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None):
    store = EpochStore(spark, out_dir)
    writer = (posts_stream(spark, posts_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(lambda posts, epoch: add_posts(store, posts, int(epoch))))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def stored_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history after the newest epoch: ``level, block, hashtag, n``."""
    return P.add_up(EpochStore(spark, out_dir).read_runs("blocks", P.HISTORY))


def top_of_every_period(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    """The leading tags of all periods that begin and end with a mention."""
    history = stored_history(spark, out_dir)
    return P.top_of_periods(history, P.every_period(history), k)
