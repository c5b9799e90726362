"""Totals and leaderboards as of every micro-batch of ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.sources.tables import read_table

WATERMARK_DELAY = 10 * 60 * 1_000_000  # microseconds

def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def totals_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag's running total at every batch that mentions it."""
    return HI.running_totals(HI.batch_counts(H.mentions(_posts(spark, base_dir), keep=("batch_id",))))


def top_by_batch(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The top ten after every batch, silent tags included."""
    posts = _posts(spark, base_dir)
    changes = HI.running_totals(HI.batch_counts(H.mentions(posts, keep=("batch_id",))))
    return HI.boards_by_batch(changes, posts.select("batch_id"), k)


def leaderboard_changes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Tags entering or leaving the top ten from one batch to the next."""
    boards = top_by_batch(spark, base_dir, k)
    return HI.board_changes(boards, _posts(spark, base_dir).select("batch_id"))


def best_rank_per_hashtag(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Best rank, first batch at it, and batches on the board, per tag."""
    return HI.best_ranks(top_by_batch(spark, base_dir, k))


_POSTS_MENTIONS_SQL = """
WITH pieces AS (
  SELECT batch_id, unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM posts WHERE text IS NOT NULL
), c AS (SELECT batch_id, hashtag, count(*) AS n FROM pieces WHERE contains(hashtag, '#') GROUP BY 1, 2),
r AS (SELECT batch_id, hashtag, CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY batch_id) AS BIGINT) AS hashtag_count FROM c)
"""

TOTALS_BY_BATCH_SQL = _POSTS_MENTIONS_SQL + "SELECT batch_id, hashtag, hashtag_count FROM r"

TOP_BY_BATCH_SQL = _POSTS_MENTIONS_SQL + """
, b AS (SELECT DISTINCT batch_id FROM posts),
firsts AS (SELECT hashtag, min(batch_id) AS f FROM c GROUP BY 1),
grid AS (SELECT b.batch_id, firsts.hashtag FROM b JOIN firsts ON b.batch_id >= firsts.f),
live AS (SELECT g.batch_id, g.hashtag, r.hashtag_count FROM grid g
         ASOF JOIN r ON g.hashtag = r.hashtag AND g.batch_id >= r.batch_id)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, hashtag, hashtag_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY hashtag_count DESC, hashtag) AS rank FROM live)
WHERE rank <= 10
"""

LEADERBOARD_CHANGES_SQL = "WITH boards AS (" + TOP_BY_BATCH_SQL + """),
bl AS (SELECT DISTINCT batch_id FROM posts),
prevs AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM bl),
now AS (SELECT p.batch_id, b.hashtag, b.rank FROM prevs p JOIN boards b ON b.batch_id = p.batch_id),
before AS (SELECT p.batch_id, b.hashtag, b.rank FROM prevs p JOIN boards b ON b.batch_id = p.prev)
SELECT coalesce(now.batch_id, before.batch_id) AS batch_id, coalesce(now.hashtag, before.hashtag) AS hashtag,
       CASE WHEN before.rank IS NULL THEN 'enter' ELSE 'leave' END AS change,
       CAST(coalesce(now.rank, before.rank) AS INTEGER) AS rank
FROM now FULL OUTER JOIN before ON now.batch_id = before.batch_id AND now.hashtag = before.hashtag
WHERE now.rank IS NULL OR before.rank IS NULL
"""

BEST_RANK_PER_HASHTAG_SQL = "WITH boards AS (" + TOP_BY_BATCH_SQL + """)
SELECT hashtag, CAST(min(rank) AS INTEGER) AS best_rank,
       arg_min(batch_id, rank * 1e12 + batch_id) AS first_batch_best, count(*) AS batches_on_board
FROM boards GROUP BY hashtag
"""


def watermarks(posts: DataFrame, delay_micros: int = WATERMARK_DELAY) -> DataFrame:
    """``batch_id, watermark``: the largest ts of all earlier batches minus the delay, in microseconds."""
    per_batch = posts.groupBy("batch_id").agg(F.max(F.unix_micros("ts")).alias("max_ts"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", (F.max("max_ts").over(before) - F.lit(delay_micros)).alias("watermark"))


def windowed_trending(posts: DataFrame, delay_micros: int = WATERMARK_DELAY) -> DataFrame:
    """Hourly counts by posting time with the streaming watermark rule, as a table.

    The watermark of batch b is the largest ts of all earlier batches minus
    the delay; a row of batch b is dropped when its hour ends at or before
    it.  Per-batch maxima form a table with one row per batch (it grows with
    the time span, not the volume); adaptive execution broadcasts it when its
    measured size allows and joins it normally otherwise.
    """
    marks = watermarks(posts, delay_micros)
    m = H.mentions(posts, keep=("batch_id", "ts"))
    start = H.utc_hour("ts")
    kept = (m.join(marks, "batch_id")
             .where(F.col("watermark").isNull()
                    | (F.unix_micros(start) + F.lit(H.HOUR_MICROS) > F.col("watermark"))))
    return H.hashtag_counts(kept.select(start.alias("window_start"), "hashtag"), by=("window_start",))


def windowed_trending_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of the posts stream with a ten-minute watermark, as a table."""
    return windowed_trending(_posts(spark, base_dir))

WINDOWED_TRENDING_SQL = """
WITH per AS (SELECT batch_id, max(ts) AS max_ts FROM posts GROUP BY batch_id),
marks AS (SELECT batch_id, max(max_ts) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                           - INTERVAL 10 MINUTE AS watermark FROM per),
pieces AS (SELECT batch_id, ts, unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
           FROM posts WHERE text IS NOT NULL),
m AS (SELECT p.*, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start FROM pieces p
      WHERE contains(hashtag, '#'))
SELECT m.window_start, m.hashtag, count(*) AS hashtag_count
FROM m JOIN marks USING (batch_id)
WHERE marks.watermark IS NULL OR m.window_start + INTERVAL 1 HOUR > marks.watermark
GROUP BY 1, 2
"""
