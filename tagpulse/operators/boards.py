"""Histories of stored leaderboards: periods without change, and when each change was shown.

A job that stores a board after every micro-batch repeats itself most of the
time.  ``merge_periods`` keeps one row per run of equal boards instead.  A
stored row is a period of its own length, so merging new rows into existing
periods is the same operation as compacting rows, and repeating it changes
nothing.

A window per board orders its rows.  A board is stored once per micro-batch,
so a window grows with the time span, not with the volume of posts, and
after the first merge it holds changes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators import snapshots as S
from tagpulse.operators.ingest import batch_of

PERIOD_COLUMNS = ("board_id", "first_seq", "last_seq", "first_batch_id", "last_batch_id", "labels", "counts")


def merge_periods(periods: DataFrame | None, stored: DataFrame) -> DataFrame:
    """``PERIOD_COLUMNS``: the longest runs of equal boards over ``periods`` and newly ``stored`` rows.

    Rows already covered by a period are ignored, so storing a board again is
    harmless.  Lists are compared element by element; null lists equal null lists.
    """
    fresh = stored.select("board_id", F.col("stored_seq").alias("first_seq"), F.col("stored_seq").alias("last_seq"),
                          F.col("batch_id").alias("first_batch_id"), F.col("batch_id").alias("last_batch_id"),
                          "labels", "counts")
    rows = fresh if periods is None else periods.select(*PERIOD_COLUMNS).unionByName(fresh)
    in_order = Window.partitionBy("board_id").orderBy("first_seq", F.desc("last_seq"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    new_rows = (rows.withColumn("_covered", F.max("last_seq").over(before))
                    .where(F.col("_covered").isNull() | (F.col("last_seq") > F.col("_covered"))))
    lists = F.struct("labels", "counts")
    starts = F.lag(lists).over(in_order).isNull() | ~lists.eqNullSafe(F.lag(lists).over(in_order))
    runs = new_rows.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
    return (runs.groupBy("board_id", "_run")
                .agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
                     F.min_by("first_batch_id", "first_seq").alias("first_batch_id"),
                     F.max_by("last_batch_id", "last_seq").alias("last_batch_id"),
                     F.min_by("labels", "first_seq").alias("labels"), F.min_by("counts", "first_seq").alias("counts"))
                .select(*PERIOD_COLUMNS))


def push_lags(periods: DataFrame, log: DataFrame, origin_micros: int) -> DataFrame:
    """For each board change, the first log row that shows it and the micro-batches it took.

    A change is the start of a period.  An accepted update shows it if it
    carries the same lists for a batch not before the change's.  Changes and
    updates with equal lists are ordered together by batch, and each change
    takes the smallest ``seq`` from its own batch on: no pairs are formed.
    """
    changes = periods.select("board_id", "labels", "counts", F.col("first_batch_id").alias("batch_id"),
                             F.col("first_seq").alias("stored_seq"),
                             F.lit(None).cast("struct<seq:bigint,logged_at:timestamp>").alias("shown"))
    updates = S.decode_log(log).where((F.col("kind") == "update") & F.col("valid") & F.col("batch_id").isNotNull())
    shows = updates.select("board_id", "labels", "counts", "batch_id", F.lit(None).cast("bigint").alias("stored_seq"),
                           F.struct("seq", "logged_at").alias("shown"))
    from_here = (Window.partitionBy("board_id", "labels", "counts").orderBy("batch_id")
                       .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    first = changes.unionByName(shows).withColumn("first", F.min("shown").over(from_here))
    known = first.where(F.col("stored_seq").isNotNull()).select(
        "stored_seq", "board_id", "batch_id", F.when(F.col("batch_id").isNotNull(), F.col("first")).alias("first"))
    return known.select("stored_seq", "board_id", "batch_id", F.col("first.seq").alias("shown_seq"),
                        F.col("first.logged_at").alias("logged_at")).select(
        "stored_seq", "board_id", "batch_id", "shown_seq",
        (batch_of("logged_at", origin_micros) - F.col("batch_id")).alias("lag_batches"))
