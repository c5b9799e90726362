"""Hashtag mentions, exact totals and rankings.

Every mention of a tag counts, including repeats in one post and repeated
rows.  Tags are compared exactly: '#AI', '#ai' and '#ai,' are three tags.
Rankings order by total descending, then by tag ascending in code point
order (Spark compares strings by their UTF-8 bytes, which is the same order).

Scale notes: rows without '#' are dropped before the split, the split and the
'#' test run as one codegen'd projection, and every total is a hash
aggregate with a map-side partial count, so a hot tag costs one row per
map task in the shuffle.  Top-k per group uses ``row_number() <= k``, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import has_hash, pieces

TOTALS_VIEW = "hashtags"

# The ranking query, run over the totals view: the k largest totals, largest
# first, ties by tag.  ORDER BY ... LIMIT plans as TakeOrderedAndProject, so no
# task sorts all totals; the rank is then numbered over at most k rows.
TOP_FROM_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INT) AS rank,
       hashtag, hashtag_count
FROM (SELECT hashtag, hashtag_count FROM {view}
      ORDER BY hashtag_count DESC, hashtag LIMIT {k})
"""


def ranking_order() -> list[Column]:
    return [F.desc("hashtag_count"), F.asc("hashtag")]


def mentions(df: DataFrame, keep: Sequence[str] = ("post_id",), text_col: str = "text",
             line_breaks: bool = True) -> DataFrame:
    """One row per mention: the ``keep`` columns and ``hashtag``.

    Pieces are exploded and then filtered, so the '#' test runs in generated
    code rather than as a lambda over each array.
    """
    return (df.where(has_hash(text_col))
              .select(*keep, F.explode(pieces(text_col, line_breaks)).alias("hashtag"))
              .where(F.col("hashtag").contains("#")))


def tokens(df: DataFrame, keep: Sequence[str] = ("post_id",), text_col: str = "text") -> DataFrame:
    """One row per piece of text, empty pieces included, with 1-based ``pos``."""
    return df.select(*keep, F.posexplode(pieces(text_col)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def hashtag_counts(mention_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact totals per tag (and per ``by`` columns)."""
    return (mention_df.groupBy(*by, "hashtag")
                      .agg(F.count(F.lit(1)).alias("hashtag_count")))


def register_totals(totals: DataFrame, view: str = TOTALS_VIEW) -> DataFrame:
    """Expose totals to SQL as a temporary view (``hashtag, hashtag_count``)."""
    totals.select("hashtag", "hashtag_count").createOrReplaceTempView(view)
    return totals


def top_from_view(spark: SparkSession, k: int = 10, view: str = TOTALS_VIEW) -> DataFrame:
    """The ranking query over the totals view."""
    return spark.sql(TOP_FROM_VIEW_SQL.format(view=view, k=int(k)))


def top_k(totals: DataFrame, k: int = 10) -> DataFrame:
    """``rank, hashtag, hashtag_count`` of the k largest totals."""
    best = totals.select("hashtag", "hashtag_count").orderBy(*ranking_order()).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*ranking_order())).cast("int").alias("rank"),
                       "hashtag", "hashtag_count")


def top_k_per(totals: DataFrame, by: Sequence[str], k: int | Column = 10,
              limit: int | None = None) -> DataFrame:
    """Top k per group of ``by`` with an INT ``rank``.

    ``k`` may be a column (a per-group length); then ``limit`` is its largest
    value, used for the group limit that runs before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*ranking_order())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    if isinstance(k, Column):
        ranked = ranked.where(F.col("rank") <= F.lit(int(limit))).where(F.col("rank") <= k)
    else:
        ranked = ranked.where(F.col("rank") <= F.lit(int(k)))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def share_top(totals: DataFrame, k: int = 10) -> DataFrame:
    """Top k with each tag's share of all mentions."""
    n_mentions = totals.agg(F.sum("hashtag_count")).scalar()
    return top_k(totals, k).select("rank", "hashtag", "hashtag_count",
                                   (F.col("hashtag_count") / n_mentions).cast("double").alias("share"))


def summary(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: rows, rows with a tag, mentions, distinct tags, distinct posts.

    '#' is never a separator, so a row has a mention exactly when its text
    contains '#'; row counts come from the posts, mention counts from the
    exploded mentions, and the two one-row aggregates meet as scalar
    subqueries.
    """
    m = mentions(posts, keep=(), text_col=text_col)
    n_mentions = m.agg(F.count(F.lit(1))).scalar()
    n_tags = m.agg(F.count_distinct("hashtag")).scalar()
    return posts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(has_hash(text_col), 1)).alias("rows_with_tag"),
        F.count_distinct("post_id").alias("distinct_posts"),
    ).select("n_rows", "rows_with_tag", n_mentions.alias("mentions"), n_tags.alias("distinct_tags"),
             "distinct_posts")


def distinct_posters(posts: DataFrame) -> DataFrame:
    """Per tag: distinct authors and all mentions (two-phase distinct count)."""
    return (mentions(posts, keep=("user_id",))
            .groupBy("hashtag")
            .agg(F.count_distinct("user_id").alias("posters"),
                 F.count(F.lit(1)).alias("hashtag_count")))


def first_seen(posts: DataFrame) -> DataFrame:
    """Per tag: first arrival time, first micro-batch and the post that brought it."""
    m = mentions(posts, keep=("post_id", "received_at", "batch_id"))
    return (m.groupBy("hashtag")
             .agg(F.min(F.struct("received_at", "post_id")).alias("first"),
                  F.min("batch_id").alias("first_batch_id"))
             .select("hashtag", F.col("first.received_at").alias("first_received_at"),
                     "first_batch_id", F.col("first.post_id").alias("first_post_id")))


def one_text_per_post(posts: DataFrame) -> DataFrame:
    """One text per post_id: from its earliest delivery, then the smallest text, null last."""
    pick = F.min(F.struct("received_at", F.col("text").isNull().alias("text_null"), "text"))
    return posts.groupBy("post_id").agg(pick.alias("first")).select("post_id", F.col("first.text").alias("text"))


def related(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` tags that share most posts with it: ``hashtag, rank, related, posts_together``.

    Rows with one ``post_id`` are one post.  Each pair of a post's tags is
    counted once, in one order, and mirrored after the counting.  The pairs of
    a post are bounded by the length of its text, however common its tags are.
    """
    tags = mentions(posts).distinct()
    other = tags.select("post_id", F.col("hashtag").alias("related"))
    together = (tags.join(other, "post_id").where(F.col("hashtag") < F.col("related"))
                    .groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("posts_together")))
    sides = F.explode(F.array(F.struct(F.col("hashtag").alias("a"), F.col("related").alias("b")),
                              F.struct(F.col("related").alias("a"), F.col("hashtag").alias("b")))).alias("s")
    both = together.select(sides, "posts_together").select(
        F.col("s.a").alias("hashtag"), F.col("s.b").alias("related"), "posts_together")
    best_first = Window.partitionBy("hashtag").orderBy(F.desc("posts_together"), F.asc("related"))
    return (both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
                .select("hashtag", F.col("rank").cast("int").alias("rank"), "related", "posts_together"))


HOUR_MICROS = 3_600_000_000


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def hourly_counts(posts: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Mentions per tag per UTC hour of posting time."""
    m = mentions(posts, keep=(ts_col,))
    return hashtag_counts(m.select(utc_hour(ts_col).alias("window_start"), "hashtag"),
                          by=("window_start",))


def author_spread(posts: DataFrame) -> DataFrame:
    """Per UTC hour and tag: its mentions, and the authors who use it for the first time.

    Mentions are counted per author and hour first, so a tag that one busy account repeats sends few rows.
    """
    used = mentions(posts, keep=("user_id", "ts")).groupBy("hashtag", "user_id", utc_hour(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"))
    hourly = used.groupBy("window_start", "hashtag").agg(F.sum("n").alias("hashtag_count"))
    firsts = (used.groupBy("hashtag", "user_id").agg(F.min("window_start").alias("window_start"))
                  .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("new_authors")))
    return hourly.join(firsts, ["window_start", "hashtag"], "left").select(
        "window_start", "hashtag", "hashtag_count", F.coalesce("new_authors", F.lit(0)).cast("bigint").alias("new_authors"))
