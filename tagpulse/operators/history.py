"""Totals and leaderboards as of every micro-batch, computed from a table.

``running_totals`` gives each tag's total at every batch that mentions it.
``boards_by_batch`` gives the top k after every batch, counting tags that
are silent in that batch too.

A tag's total is a step function of the batch: it holds from one change to
the next.  Filling every tag into every batch would cost tags x batches
rows.  Instead each step (an interval of batch positions) is split into the
O(log B) canonical nodes of a segment tree over the B batch positions; each
node keeps only its own top k; and a batch's board is the top k of the
nodes on its root-to-leaf path.  Every tag live at a batch lies in exactly
one node of that path, so the result is exact, and the work is
O(steps * log B) plus O(k * B * log B), independent of how many tags exist.
All top-k steps are ``row_number() <= k`` windows, which Spark plans with a
partial group limit before the shuffle, so a crowded node or batch never
sends more than k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.hashtags import ranking_order
from tagpulse.session import checkpoint_root


# Tables with one row per batch are broadcast up to this many rows (a year of
# two-second batches is about 16 million); beyond it they are joined normally.
MAX_BROADCAST_BATCHES = 2_000_000


# Tasks per core that write complete totals.
EXPANDING_TASKS = 2


def small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast hint for a per-batch table whose row count is known to be small."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_BATCHES else df


def batch_counts(mention_df: DataFrame) -> DataFrame:
    """Mentions per (batch_id, hashtag)."""
    return mention_df.groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def running_totals(counts: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Each tag's total as of every batch that mentions it.

    ``counts`` holds ``batch_id, hashtag, n``; ``base`` optional starting
    totals (``hashtag, hashtag_count``).  A window per tag holds at most one
    row per batch, since counts are aggregated per batch first.
    """
    w = Window.partitionBy("hashtag").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    out = counts.withColumn("hashtag_count", F.sum("n").over(w))
    if base is not None:
        out = (out.join(base.select("hashtag", F.col("hashtag_count").alias("_base")), "hashtag", "left")
                  .withColumn("hashtag_count", F.col("hashtag_count") + F.coalesce("_base", F.lit(0))))
    return out.select("batch_id", "hashtag", F.col("hashtag_count").cast("bigint").alias("hashtag_count"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def index_batches(batches: DataFrame) -> DataFrame:
    """Dense positions 0..B-1 of the distinct batch ids, in order.

    One row per batch: the table grows with the time span, not with the data.
    """
    distinct = batches.select("batch_id").distinct()
    return distinct.select("batch_id", (F.row_number().over(Window.orderBy("batch_id")) - 1).alias("pos"))


def cover_nodes(steps: DataFrame, levels: int, keep: Sequence[str]) -> DataFrame:
    """One row per segment-tree node (level ``j``, index ``k``) covering [a, b] exactly.

    Level j holds nodes [k * 2^j, (k+1) * 2^j - 1].  A node belongs to the cover
    when it lies inside [a, b] and its parent does not; per level only the
    first and the last node inside can qualify.  Levels are exploded first,
    then the two candidates per level, and a generated filter keeps the
    valid ones (the last one only when it differs from the first).
    """
    per_level = steps.select(*keep, "a", "b", F.explode(F.sequence(F.lit(0), F.lit(int(levels)))).alias("j"))
    bounds = per_level.select(
        *keep, "j",
        F.expr("shiftright(a + shiftleft(1L, j) - 1, j)").alias("lo"),
        F.expr("shiftright(b + 1, j) - 1").alias("hi"),
        F.expr("shiftright(a + shiftleft(1L, j + 1) - 1, j + 1)").alias("parent_lo"),
        F.expr("shiftright(b + 1, j + 1) - 1").alias("parent_hi"))
    cands = bounds.select(*keep, "j", "lo", "hi", "parent_lo", "parent_hi",
                          F.posexplode(F.array("lo", "hi")).alias("side", "k"))
    parent = F.shiftright("k", 1)
    valid = ((F.col("k") >= F.col("lo")) & (F.col("k") <= F.col("hi"))
             & ~((parent >= F.col("parent_lo")) & (parent <= F.col("parent_hi")))
             & ((F.col("side") == 0) | (F.col("hi") != F.col("lo"))))
    return cands.where(valid).select(*keep, "j", "k")


def top_by_position(steps: DataFrame, n_positions: int, k: int, best_first: Sequence[Column],
                    keep: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``pos, rank``, ``by`` and ``keep``: per ``by``, the k best steps [a, b] at each of 0..n_positions - 1."""
    nodes = cover_nodes(steps, max(1, (n_positions - 1).bit_length()), keep=(*by, *keep))
    node_rank = Window.partitionBy(*by, "j", "k").orderBy(*best_first)
    best = nodes.withColumn("r", F.row_number().over(node_rank)).where(F.col("r") <= k)
    span = F.expr("shiftleft(1L, j)")
    last = F.least(F.col("k") * span + span - 1, F.lit(n_positions - 1))
    leaves = best.select(*by, *keep, F.explode(F.sequence(F.col("k") * span, last)).alias("pos"))
    leaf_rank = Window.partitionBy(*by, "pos").orderBy(*best_first)
    return leaves.withColumn("rank", F.row_number().over(leaf_rank)).where(F.col("rank") <= k)


def _steps(changes: DataFrame, positions: DataFrame, n_batches: int, first_batch: int | None = None,
           by: Sequence[str] = ()) -> DataFrame:
    """Each change as an interval [a, b] of batch positions over which it holds."""
    if first_batch is None:
        first_batch = positions.agg(F.min("batch_id")).first()[0]
    steps = (changes.join(small(positions, n_batches), "batch_id", "left")
                    .withColumn("a", F.when(F.col("batch_id") < F.lit(first_batch), F.lit(0))
                                      .otherwise(F.col("pos")))
                    .where(F.col("a").isNotNull()))
    # A carried row and a change in the first batch share a = 0; the carried
    # row (smaller batch_id) comes first and is then cut off by the change.
    nxt = Window.partitionBy(*by, "hashtag").orderBy("a", "batch_id")
    steps = steps.withColumn("b", F.coalesce(F.lead("a").over(nxt) - 1, F.lit(n_batches - 1)))
    return steps.where(F.col("b") >= F.col("a"))


def expand_totals(changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Every tag's total at every batch from its first change on (complete totals).

    The output itself holds tags x batches rows; each row is produced once.
    """
    positions = materialized(index_batches(batches))
    n_batches = positions.count()
    # Few steps become very many rows, so the steps are dealt out by number: by size they would all go to one task.
    dealt = changes.repartition(EXPANDING_TASKS * changes.sparkSession.sparkContext.defaultParallelism, "hashtag")
    steps = _steps(dealt, positions, max(n_batches, 1))
    rows = steps.select("hashtag", "hashtag_count", F.explode(F.sequence("a", "b")).alias("pos"))
    return rows.join(small(positions, n_batches), "pos").select("batch_id", "hashtag", "hashtag_count")


def boards_by_batch(changes: DataFrame, batches: DataFrame | list[int], k: int = 10,
                    by: Sequence[str] = ()) -> DataFrame:
    """Top k tags after every batch: ``batch_id, rank, hashtag, hashtag_count``, after any ``by`` columns.

    ``changes`` holds ``batch_id, hashtag, hashtag_count``: a tag's total from
    that batch on.  Rows whose batch_id lies before every batch of
    ``batches`` (such as a carried-over board) hold from the first batch.
    ``batches`` is a DataFrame with a ``batch_id`` column, or a short sorted
    list of batch ids already known to the caller.
    """
    spark = changes.sparkSession
    if isinstance(batches, list):
        positions = spark.createDataFrame([(b, i) for i, b in enumerate(batches)], "batch_id long, pos long")
        n_batches, first_batch = len(batches), (batches[0] if batches else None)
    else:
        # Written once to the checkpoint folder: counted here, joined twice below.
        positions = materialized(index_batches(batches))
        n_batches, first_batch = positions.count(), None
    if n_batches == 0:
        return changes.limit(0).select(*by, "batch_id", F.lit(0).alias("rank"), "hashtag", "hashtag_count")
    steps = _steps(changes, positions, n_batches, first_batch, by)
    boards = top_by_position(steps, n_batches, k, ranking_order(), ("hashtag", "hashtag_count"), by)
    return (boards.join(small(positions, n_batches), "pos")
                  .select(*by, "batch_id", F.col("rank").cast("int").alias("rank"), "hashtag",
                          F.col("hashtag_count").cast("bigint").alias("hashtag_count")))


def board_changes(boards: DataFrame, batches: DataFrame) -> DataFrame:
    """Tags entering or leaving the board between consecutive batches.

    ``enter`` carries the new rank, ``leave`` the previous rank; moves within
    the board give no row.  The previous board of the first batch is empty.
    One pass over the boards: each board row counts as "now" for its batch
    and as "before" for the next batch, and one grouping compares the two.
    """
    positions = index_batches(batches)
    nexts = positions.select("batch_id", F.lead("batch_id").over(Window.orderBy("pos")).alias("next_batch"))
    both = boards.join(nexts, "batch_id").select(
        "hashtag",
        F.explode(F.array(
            F.struct(F.col("batch_id").alias("b"), F.col("rank").alias("now_rank"),
                     F.lit(None).cast("int").alias("prev_rank")),
            F.struct(F.col("next_batch").alias("b"), F.lit(None).cast("int").alias("now_rank"),
                     F.col("rank").alias("prev_rank")))).alias("e"))
    per = (both.where(F.col("e.b").isNotNull())
               .groupBy(F.col("e.b").alias("batch_id"), "hashtag")
               .agg(F.max("e.now_rank").alias("now_rank"), F.max("e.prev_rank").alias("prev_rank")))
    return (per.where(F.col("now_rank").isNull() | F.col("prev_rank").isNull())
               .select("batch_id", "hashtag",
                       F.when(F.col("prev_rank").isNull(), F.lit("enter")).otherwise(F.lit("leave")).alias("change"),
                       F.coalesce("now_rank", "prev_rank").cast("int").alias("rank")))


def best_ranks(boards: DataFrame) -> DataFrame:
    """Per tag on any board: best rank, first batch at that rank, batches on board."""
    return (boards.groupBy("hashtag")
                  .agg(F.min(F.struct("rank", "batch_id")).alias("best"),
                       F.count(F.lit(1)).alias("batches_on_board"))
                  .select("hashtag", F.col("best.rank").cast("int").alias("best_rank"),
                          F.col("best.batch_id").alias("first_batch_best"), "batches_on_board"))
