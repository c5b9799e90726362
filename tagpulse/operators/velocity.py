"""The hashtags rising fastest: mentions in the last N micro-batches against the N before.

Seen from batch b, ``recent_count`` covers batches b-N+1 to b, ``previous_count``
b-2N+1 to b-N, and ``growth`` is their difference.  One batch of mentions changes
these sums three times only: when it arrives, when it moves into the previous
window and when it leaves that one.  So each tag becomes a few steps over which its
sums hold, and ``history.top_by_position`` ranks the steps at every batch.  Tags are
never filled into batches in which nothing changes for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators import history as HI

WINDOW_BATCHES = 150  # five minutes of two-second micro-batches


def _steps(counts: DataFrame, n: int) -> DataFrame:
    """``hashtag, recent_count, previous_count, start, stop``: sums that hold for batch numbers [start, stop)."""
    batch, count = F.col("batch_id"), F.col("n")
    turns = F.explode(F.array(
        F.struct(batch.alias("start"), count.alias("recent"), F.lit(0).cast("bigint").alias("previous")),
        F.struct((batch + n).alias("start"), (-count).alias("recent"), count.alias("previous")),
        F.struct((batch + 2 * n).alias("start"), F.lit(0).cast("bigint").alias("recent"), (-count).alias("previous"))))
    per_turn = (counts.select("hashtag", turns.alias("t")).groupBy("hashtag", F.col("t.start").alias("start"))
                      .agg(F.sum("t.recent").alias("recent"), F.sum("t.previous").alias("previous")))
    in_order = Window.partitionBy("hashtag").orderBy("start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return per_turn.select("hashtag", F.sum("recent").over(so_far).alias("recent_count"),
                           F.sum("previous").over(so_far).alias("previous_count"),
                           "start", F.lead("start").over(in_order).alias("stop"))


def rising_by_batch(counts: DataFrame, batches: DataFrame, n: int = WINDOW_BATCHES, k: int = 10) -> DataFrame:
    """Top ``k`` by growth above zero after every batch, ties by tag.

    ``counts`` holds ``batch_id, hashtag, n``; ``batches`` the ``batch_id`` of every batch to rank.
    Batch numbers missing from ``batches`` count as batches without lines.
    """
    positions = HI.materialized(HI.index_batches(batches))
    n_batches = positions.count()
    if n_batches == 0:
        return counts.sparkSession.createDataFrame(
            [], "batch_id long, rank int, hashtag string, recent_count long, previous_count long, growth long")
    # Where a step begins or ends between two batches, the later one is the first to see it.
    # A count turns at most 2N numbers after its batch, so only these are listed in a long gap.
    before = F.lag("batch_id").over(Window.orderBy("batch_id"))
    gaps = positions.select("pos", "batch_id", F.coalesce(before, F.col("batch_id") - 2 * n).alias("before"))
    between = F.sequence(F.col("before") + 1, F.least("batch_id", F.col("before") + 2 * n))
    numbers = gaps.select("pos", F.explode(F.array_union(between, F.array("batch_id"))).alias("number"))
    steps = _steps(counts, n).where(F.col("recent_count") > F.col("previous_count"))
    placed = (steps.join(numbers.select(F.col("number").alias("start"), F.col("pos").alias("a")), "start")
                   .join(numbers.select(F.col("number").alias("stop"), F.col("pos").alias("end")), "stop", "left")
                   .withColumn("b", F.coalesce(F.col("end") - 1, F.lit(n_batches - 1)))
                   .withColumn("growth", F.col("recent_count") - F.col("previous_count"))
                   .where(F.col("b") >= F.col("a")))
    best = HI.top_by_position(placed, n_batches, k, [F.desc("growth"), F.asc("hashtag")],
                              ("hashtag", "recent_count", "previous_count", "growth"))
    return best.join(positions, "pos").select("batch_id", F.col("rank").cast("int").alias("rank"), "hashtag",
                                              "recent_count", "previous_count", "growth")
