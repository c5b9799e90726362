"""When each hashtag trended: the minutes in which it most exceeded its usual share of all mentions.

With ``c`` mentions of a tag and ``n`` of all tags in a span of minutes, ``C`` and ``N`` over
all time, the tag's excess is ``c * N - C * n``.  As a difference of two running sums, the best
start for each end is a running minimum, so a tag needs one pass over its minutes, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.hashtags import mentions

MINUTE = 60_000_000
DAY = 1440 * MINUTE


def _start(micros: Column, length: int) -> Column:
    return micros - F.pmod(micros, F.lit(length))


def running_mentions(per_minute: DataFrame) -> DataFrame:
    """``minute, upto, before, everything``: mentions of all tags up to each minute, before it and over all time.

    Summed inside each day and over the days, so that no task orders all minutes.
    """
    minutes = per_minute.groupBy("minute").agg(F.sum("c").alias("n")).withColumn("day", _start(F.col("minute"), DAY))
    days = minutes.groupBy("day").agg(F.sum("n").alias("n"))
    ahead = F.sum("n").over(Window.orderBy("day")) - F.col("n")
    days = days.select("day", ahead.alias("ahead"), F.sum("n").over(Window.partitionBy()).alias("everything"))
    inside = F.sum("n").over(Window.partitionBy("day").orderBy("minute"))
    return minutes.withColumn("inside", inside).join(days, "day").select(
        "minute", (F.col("ahead") + F.col("inside")).alias("upto"), (F.col("ahead") + F.col("inside") - F.col("n")).alias("before"), "everything")


def trend_spans(posts: DataFrame) -> DataFrame:
    """One row per tag: ``start_at, end_at, span_count, span_mentions, hashtag_count`` of its span with the largest excess.

    Ties go to the shortest span, then to the earliest.  A tag's window holds one row per minute that mentions it.
    """
    per_minute = (mentions(posts, keep=("ts",)).groupBy("hashtag", _start(F.unix_micros("ts"), MINUTE).alias("minute"))
                                               .agg(F.count(F.lit(1)).alias("c")))
    tag = Window.partitionBy("hashtag")
    so_far = tag.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = per_minute.join(running_mentions(per_minute), "minute").withColumns(
        {"own": F.sum("c").over(so_far), "hashtag_count": F.sum("c").over(tag)})

    def excess(own: Column, every: Column) -> Column:
        """Products of two counts outgrow 64 bits in a large history."""
        big = {x: F.col(x).cast("decimal(19,0)") for x in ("everything", "hashtag_count")}
        return own.cast("decimal(19,0)") * big["everything"] - every.cast("decimal(19,0)") * big["hashtag_count"]

    own_before = F.col("own") - F.col("c")
    start = F.struct(excess(own_before, F.col("before")).alias("low"), (-F.col("minute")).alias("latest"),
                     own_before.alias("own"), F.col("before").alias("before"))
    rows = rows.withColumn("start", F.min(start).over(so_far))
    best = F.min(F.struct(
        (F.col("start.low") - excess(F.col("own"), F.col("upto"))).alias("lack"), (F.col("minute") + F.col("start.latest")).alias("length"),
        (-F.col("start.latest")).alias("first"), (F.col("own") - F.col("start.own")).alias("span_count"),
        (F.col("upto") - F.col("start.before")).alias("span_mentions"), "hashtag_count"))
    return rows.groupBy("hashtag").agg(best.alias("best")).select(
        "hashtag", F.timestamp_micros("best.first").alias("start_at"),
        F.timestamp_micros(F.col("best.first") + F.col("best.length") + MINUTE).alias("end_at"),
        "best.span_count", "best.span_mentions", "best.hashtag_count")
