"""Table forms of the relay stream's results, computed from stored relay lines.

The streaming jobs in ``tagpulse.streaming`` produce the same results batch
by batch; these are their batch equivalents, for backfills and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.operators import sketches as SK
from tagpulse.operators import velocity as V
from tagpulse.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "relay_lines")


def relay_mentions(lines: DataFrame) -> DataFrame:
    """``batch_id, hashtag`` per mention; relay lines split at the space only."""
    return H.mentions(lines, keep=("batch_id",), text_col="value", line_breaks=False)


def stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.hashtag_counts(relay_mentions(_lines(spark, base_dir)).select("hashtag"))


def changed_totals_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.running_totals(HI.batch_counts(relay_mentions(_lines(spark, base_dir))))


def stream_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    lines = _lines(spark, base_dir)
    changes = HI.running_totals(HI.batch_counts(relay_mentions(lines)))
    return HI.boards_by_batch(changes, lines.select("batch_id"), k)


def trending_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return H.top_k(stream_totals(spark, base_dir), k)


def batch_snapshots(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``batch_id, labels, counts``: each batch's board as the two pushed lists."""
    boards = stream_top(spark, base_dir, k)
    folded = boards.groupBy("batch_id").agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag", "hashtag_count"))).alias("s"))
    return folded.select("batch_id", F.col("s.hashtag").alias("labels"), F.col("s.hashtag_count").alias("counts"))


def trending_velocity(spark: SparkSession, base_dir: str, n: int = V.WINDOW_BATCHES, k: int = 10) -> DataFrame:
    """After every batch, the tags that gained most in the last n batches over the n before."""
    lines = _lines(spark, base_dir)
    return V.rising_by_batch(HI.batch_counts(relay_mentions(lines)), lines.select("batch_id"), n, k)


def batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir)
    per_lines = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    m = relay_mentions(lines)
    per_m = m.groupBy("batch_id").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("hashtag").alias("batch_tags"))
    firsts = m.groupBy("hashtag").agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_tags"))
    joined = (per_lines.join(per_m, "batch_id", "left").join(firsts, "batch_id", "left")
                       .na.fill(0, ["mentions", "batch_tags", "new_tags"]))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("batch_id", "lines", F.col("mentions").cast("bigint").alias("mentions"),
                         F.col("batch_tags").cast("bigint").alias("batch_tags"),
                         F.sum("new_tags").over(w).cast("bigint").alias("state_tags"))


def complete_totals_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir)
    changes = HI.running_totals(HI.batch_counts(relay_mentions(lines)))
    return HI.expand_totals(changes, lines.select("batch_id"))


def recovered_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    prior = read_table(spark, base_dir, "prior_totals").select("hashtag", F.col("hashtag_count").alias("n"))
    m = relay_mentions(_lines(spark, base_dir)).select("hashtag", F.lit(1).cast("bigint").alias("n"))
    return m.unionByName(prior).groupBy("hashtag").agg(F.sum("n").cast("bigint").alias("hashtag_count"))


def approx_stream_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return SK.approx_top(SK.summarize(relay_mentions(_lines(spark, base_dir))), k)


_RELAY_MENTIONS_SQL = """
WITH pieces AS (SELECT batch_id, unnest(string_split(value, ' ')) AS hashtag FROM relay_lines),
m AS (SELECT * FROM pieces WHERE contains(hashtag, '#'))
"""

STREAM_TOTALS_SQL = _RELAY_MENTIONS_SQL + "SELECT hashtag, count(*) AS hashtag_count FROM m GROUP BY hashtag"

CHANGED_TOTALS_SQL = _RELAY_MENTIONS_SQL + """
, c AS (SELECT batch_id, hashtag, count(*) AS n FROM m GROUP BY 1, 2)
SELECT batch_id, hashtag, CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY batch_id) AS BIGINT) AS hashtag_count FROM c
"""

TRENDING_TOP_SQL = _RELAY_MENTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank, hashtag, hashtag_count
FROM (SELECT hashtag, count(*) AS hashtag_count FROM m GROUP BY hashtag)
ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

STREAM_TOP_SQL = _RELAY_MENTIONS_SQL + """
, c AS (SELECT batch_id, hashtag, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT batch_id, hashtag, CAST(sum(n) OVER (PARTITION BY hashtag ORDER BY batch_id) AS BIGINT) AS hashtag_count FROM c),
b AS (SELECT DISTINCT batch_id FROM relay_lines),
firsts AS (SELECT hashtag, min(batch_id) AS f FROM c GROUP BY 1),
grid AS (SELECT b.batch_id, firsts.hashtag FROM b JOIN firsts ON b.batch_id >= firsts.f),
live AS (SELECT g.batch_id, g.hashtag, r.hashtag_count FROM grid g
         ASOF JOIN r ON g.hashtag = r.hashtag AND g.batch_id >= r.batch_id)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, hashtag, hashtag_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY hashtag_count DESC, hashtag) AS rank FROM live)
WHERE rank <= 10
"""

BATCH_PROGRESS_SQL = _RELAY_MENTIONS_SQL + """
, l AS (SELECT batch_id, count(*) AS lines FROM relay_lines GROUP BY 1),
pm AS (SELECT batch_id, count(*) AS mentions, count(DISTINCT hashtag) AS batch_tags FROM m GROUP BY 1),
f AS (SELECT batch_id, count(*) AS new_tags FROM (SELECT hashtag, min(batch_id) AS batch_id FROM m GROUP BY 1) GROUP BY 1)
SELECT l.batch_id, l.lines, coalesce(pm.mentions, 0) AS mentions, coalesce(pm.batch_tags, 0) AS batch_tags,
       CAST(sum(coalesce(f.new_tags, 0)) OVER (ORDER BY l.batch_id) AS BIGINT) AS state_tags
FROM l LEFT JOIN pm ON pm.batch_id = l.batch_id LEFT JOIN f ON f.batch_id = l.batch_id
"""

RECOVERED_TOTALS_SQL = _RELAY_MENTIONS_SQL + """
SELECT hashtag, CAST(sum(n) AS BIGINT) AS hashtag_count FROM (
  SELECT hashtag, 1 AS n FROM m UNION ALL SELECT hashtag, hashtag_count AS n FROM prior_totals) GROUP BY hashtag
"""

TRENDING_VELOCITY_SQL = """
WITH m AS (SELECT batch_id, unnest(string_split(value, ' ')) AS hashtag FROM relay_lines),
c AS (SELECT batch_id, hashtag, count(*) AS n FROM m WHERE contains(hashtag, '#') GROUP BY 1, 2),
b AS (SELECT DISTINCT batch_id FROM relay_lines),
sums AS (SELECT b.batch_id, c.hashtag,
                CAST(coalesce(sum(n) FILTER (c.batch_id > b.batch_id - 150), 0) AS BIGINT) AS recent_count,
                CAST(coalesce(sum(n) FILTER (c.batch_id <= b.batch_id - 150), 0) AS BIGINT) AS previous_count
         FROM b JOIN c ON c.batch_id BETWEEN b.batch_id - 299 AND b.batch_id GROUP BY 1, 2)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, hashtag, recent_count, previous_count,
       recent_count - previous_count AS growth
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY recent_count - previous_count DESC, hashtag) AS rank
      FROM sums WHERE recent_count > previous_count) WHERE rank <= 10
"""

LANGUAGE_BOARDS_SQL = """
WITH m AS (SELECT o.lang, o.user_id, unnest(string_split(l.value, ' ')) AS hashtag
           FROM relay_lines l LEFT JOIN relay_origins o USING (stream_id, line_no)),
t AS (SELECT lang, hashtag, count(*) AS hashtag_count, count(DISTINCT user_id) AS authors
      FROM m WHERE contains(hashtag, '#') GROUP BY 1, 2)
SELECT lang, CAST(rank AS INTEGER) AS rank, hashtag, hashtag_count, authors FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY hashtag_count DESC, hashtag) AS rank FROM t) WHERE rank <= 10
"""
