"""The most mentioned tags of any period, from counts stored for quarter-hours and longer blocks of them.

Quarter-hours are numbered from 1970 on.  Level ``j`` of the history holds one block per ``8**j``
aligned quarter-hours, with the mentions of each tag in it.  A period is made up of at most 14 blocks of
each level, so a year costs little more to answer than a day.

Only few tags can lead a period, and the blocks tell which.  A period's tenth-largest total is at
least the largest tenth-largest count ``t`` of its ``m`` blocks, and a tag with a total of ``t`` has ``t / m``
mentions in one of them at least.  All other tags are left out before the blocks are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.hashtags import mentions, ranking_order

QUARTER_HOUR = 900_000_000
FANOUT = 8
# The longest blocks span seven years; longer periods take several of them.
LEVELS = 7
HISTORY = "level int, block long, hashtag string, n long"


def block_counts(posts: DataFrame) -> DataFrame:
    """Mentions per ``level, block, hashtag`` of ``posts``, each in the quarter-hour of its ``ts``; rows without one are left out."""
    quarter = F.floor(F.unix_micros("ts") / QUARTER_HOUR).alias("quarter")
    counts = (mentions(posts.where("ts IS NOT NULL").select(quarter, "text"), keep=("quarter",))
              .groupBy("quarter", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    levels = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    return add_up(levels.select("level", F.expr("shiftright(quarter, 3 * level)").alias("block"), "hashtag", "n"))


def add_up(counts: DataFrame) -> DataFrame:
    """One row per ``level, block, hashtag`` of several histories put together."""
    return counts.groupBy("level", "block", "hashtag").agg(F.sum("n").alias("n"))


def every_period(history: DataFrame) -> DataFrame:
    """All periods ``first, last`` that begin and end with a quarter-hour that holds a mention."""
    quarters = history.where("level = 0").select("block").distinct()
    return quarters.toDF("first").join(quarters.toDF("last"), F.col("first") <= F.col("last"))


def period_blocks(periods: DataFrame) -> DataFrame:
    """The longest blocks that together make up each period: ``first, last, level, block``."""
    def inside(level: Column) -> tuple[Column, Column]:
        width = F.pow(F.lit(FANOUT), level).cast("long")
        return F.ceil(F.col("first") / width), F.floor((F.col("last") + 1) / width) - 1

    level = F.col("level")
    low, high = inside(level)
    outer_low, outer_high = inside(level + 1)
    # Blocks inside a longer one that is inside the period too give way to it.
    covered = (level < LEVELS - 1) & (outer_low <= outer_high)
    ends = periods.select("first", "last", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")).select(
        "first", "last", "level", F.explode(F.array(
            F.struct(low.alias("low"), F.when(covered, outer_low * FANOUT - 1).otherwise(high).alias("high")),
            F.struct(F.when(covered, (outer_high + 1) * FANOUT).otherwise(high + 1).alias("low"), high.alias("high")))).alias("run"))
    return ends.where("run.low <= run.high").select("first", "last", "level", F.explode(F.sequence("run.low", "run.high")).alias("block"))


def top_of_periods(history: DataFrame, periods: DataFrame, k: int = 10) -> DataFrame:
    """``period_start, period_end, rank, hashtag, hashtag_count``: the ``k`` most mentioned tags of each period.

    ``periods`` holds the numbers ``first, last`` of its quarter-hours, both included.  Ties go to the smaller tag.
    """
    in_block = Window.partitionBy("level", "block").orderBy(F.desc("n"))
    least = (history.select("level", "block", "n", F.row_number().over(in_block).alias("place")).where(F.col("place") <= k)
             .groupBy("level", "block").agg(F.when(F.count(F.lit(1)) == k, F.min("n")).otherwise(0).alias("least")))
    blocks = period_blocks(periods.distinct()).join(least, ["level", "block"])
    needs = blocks.groupBy("first", "last").agg((F.max("least") / F.count(F.lit(1))).alias("needed"))
    candidates = (blocks.join(needs, ["first", "last"]).join(history, ["level", "block"]).where("n >= needed")
                  .select("first", "last", "hashtag").distinct())
    totals = (candidates.join(blocks, ["first", "last"]).join(history, ["level", "block", "hashtag"])
              .groupBy("first", "last", "hashtag").agg(F.sum("n").alias("hashtag_count")))
    place = F.row_number().over(Window.partitionBy("first", "last").orderBy(*ranking_order()))
    return totals.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.timestamp_micros(F.col("first") * QUARTER_HOUR).alias("period_start"),
        F.timestamp_micros((F.col("last") + 1) * QUARTER_HOUR).alias("period_end"), "rank", "hashtag", "hashtag_count")
