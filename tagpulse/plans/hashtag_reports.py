"""Hashtag reports over the stored ``posts`` (and ``documents``) tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window

from tagpulse.operators import hashtags as H
from tagpulse.sources.tables import read_table


def posts_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every post text, empty pieces included, with its position."""
    return H.tokens(read_table(spark, base_dir, "posts"))


def posts_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag mention of every post: ``post_id, hashtag``."""
    return H.mentions(read_table(spark, base_dir, "posts"))


def posts_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact totals per tag, also exposed to SQL as the view ``hashtags``."""
    totals = H.hashtag_counts(H.mentions(read_table(spark, base_dir, "posts"), keep=()))
    return H.register_totals(totals)


def posts_top_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten largest totals, ranked by SQL over the ``hashtags`` view."""
    posts_hashtag_counts(spark, base_dir)
    return H.top_from_view(spark, k)


def documents_top_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most mentioned tags in ``documents.text``; junk pieces count too."""
    docs = read_table(spark, base_dir, "documents")
    return H.top_k(H.hashtag_counts(H.mentions(docs, keep=())), k)


def hashtag_share_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ten tags with their share of all mentions."""
    totals = H.hashtag_counts(H.mentions(read_table(spark, base_dir, "posts"), keep=()))
    return H.share_top(totals, k)


def hashtag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of activity counts over all posts."""
    return H.summary(read_table(spark, base_dir, "posts"))


def distinct_posters_per_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors and mentions per tag."""
    return H.distinct_posters(read_table(spark, base_dir, "posts"))


def hashtag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival, first micro-batch and first post per tag."""
    return H.first_seen(read_table(spark, base_dir, "posts"))


def hashtag_totals_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals that count each post once, however often it was delivered."""
    posts = H.one_text_per_post(read_table(spark, base_dir, "posts"))
    return H.hashtag_counts(H.mentions(posts, keep=()))


def hashtag_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per tag per UTC hour of posting time; late arrivals go to their hour."""
    return H.hourly_counts(read_table(spark, base_dir, "posts"))


def author_tag_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag and hour, its mentions and its new authors, to tell a spreading tag from a few busy accounts."""
    return H.author_spread(read_table(spark, base_dir, "posts"))


def rising_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per UTC hour of posting time, the k tags that gained most over the hour before.

    ``growth`` is the tag's mentions in the hour minus its mentions in the
    previous hour (0 when absent); only tags mentioned in the hour are
    ranked, by growth descending, then by tag.  Hourly counts are aggregated
    first, so the join of each hour with the one before meets one row per
    (tag, hour), however hot a tag is.
    """
    from pyspark.sql import functions as F
    hourly = H.hourly_counts(read_table(spark, base_dir, "posts"))
    before = hourly.select("hashtag", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start"),
                           F.col("hashtag_count").alias("previous_count"))
    joined = (hourly.join(before, ["hashtag", "window_start"], "left")
                    .withColumn("previous_count", F.coalesce("previous_count", F.lit(0)).cast("bigint"))
                    .withColumn("growth", (F.col("hashtag_count") - F.col("previous_count")).cast("bigint")))
    w = Window.partitionBy("window_start").orderBy(F.desc("growth"), F.asc("hashtag"))
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag",
                         "hashtag_count", "previous_count", "growth")


def related_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per tag, the ten tags that most often share a post with it: further terms worth tracking."""
    return H.related(read_table(spark, base_dir, "posts"), k)


# DuckDB statements of what the reports above return, over views named after
# the tables.  They state the rules independently of the Spark plans, as tests.
MENTIONS_CTE_SQL = """
WITH pieces AS (
  SELECT post_id, user_id, ts, received_at, batch_id, lang,
         unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM posts WHERE text IS NOT NULL
), m AS (SELECT * FROM pieces WHERE contains(hashtag, '#'))
"""

TOKENS_SQL = """
SELECT post_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS token
FROM (SELECT post_id, string_split(translate(text, chr(13) || chr(10), '  '), ' ') AS p
      FROM posts WHERE text IS NOT NULL)
"""

MENTIONS_SQL = MENTIONS_CTE_SQL + "SELECT post_id, hashtag FROM m"

HASHTAG_COUNTS_SQL = MENTIONS_CTE_SQL + "SELECT hashtag, count(*) AS hashtag_count FROM m GROUP BY hashtag"

TOP_HASHTAGS_SQL = MENTIONS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank,
       hashtag, hashtag_count
FROM (SELECT hashtag, count(*) AS hashtag_count FROM m GROUP BY hashtag)
ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

DOCUMENTS_TOP_HASHTAGS_SQL = """
WITH pieces AS (
  SELECT unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM documents WHERE text IS NOT NULL
), totals AS (SELECT hashtag, count(*) AS hashtag_count FROM pieces
              WHERE contains(hashtag, '#') GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank,
       hashtag, hashtag_count
FROM totals ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

HASHTAG_SHARE_TOP_SQL = MENTIONS_CTE_SQL + """
, totals AS (SELECT hashtag, count(*) AS hashtag_count FROM m GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank,
       hashtag, hashtag_count,
       CAST(hashtag_count AS DOUBLE) / (SELECT sum(hashtag_count) FROM totals) AS share
FROM totals ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

HASHTAG_SUMMARY_SQL = """
WITH r AS (
  SELECT post_id,
         CASE WHEN text IS NULL THEN 0 ELSE len(list_filter(
           string_split(translate(text, chr(13) || chr(10), '  '), ' '), lambda x: contains(x, '#'))) END AS n
  FROM posts
), m AS (
  SELECT unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM posts WHERE text IS NOT NULL
)
SELECT (SELECT count(*) FROM r) AS n_rows,
       (SELECT count(*) FROM r WHERE n > 0) AS rows_with_tag,
       (SELECT CAST(sum(n) AS BIGINT) FROM r) AS mentions,
       (SELECT count(DISTINCT hashtag) FROM m WHERE contains(hashtag, '#')) AS distinct_tags,
       (SELECT count(DISTINCT post_id) FROM posts) AS distinct_posts
"""

DISTINCT_POSTERS_SQL = MENTIONS_CTE_SQL + """
SELECT hashtag, count(DISTINCT user_id) AS posters, count(*) AS hashtag_count FROM m GROUP BY hashtag
"""

HASHTAG_FIRST_SEEN_SQL = MENTIONS_CTE_SQL + """
, firsts AS (SELECT hashtag, min(received_at) AS first_received_at, min(batch_id) AS first_batch_id
             FROM m GROUP BY hashtag)
SELECT f.hashtag, f.first_received_at, f.first_batch_id, min(m.post_id) AS first_post_id
FROM firsts f JOIN m ON m.hashtag = f.hashtag AND m.received_at = f.first_received_at
GROUP BY f.hashtag, f.first_received_at, f.first_batch_id
"""

HASHTAG_TOTALS_DEDUP_SQL = """
WITH one AS (
  SELECT post_id, text FROM (
    SELECT post_id, text, row_number() OVER (PARTITION BY post_id
             ORDER BY received_at, text ASC NULLS LAST) AS rn FROM posts) WHERE rn = 1
), pieces AS (
  SELECT unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM one WHERE text IS NOT NULL
)
SELECT hashtag, count(*) AS hashtag_count FROM pieces WHERE contains(hashtag, '#') GROUP BY hashtag
"""

HASHTAG_HOURLY_COUNTS_SQL = MENTIONS_CTE_SQL + """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, hashtag, count(*) AS hashtag_count
FROM m GROUP BY 1, 2
"""

AUTHOR_TAG_SPREAD_SQL = MENTIONS_CTE_SQL + """
, firsts AS (SELECT hashtag, floor(epoch(min(ts)) / 3600) AS hour FROM m GROUP BY hashtag, user_id),
new AS (SELECT hashtag, hour, count(*) AS new_authors FROM firsts GROUP BY 1, 2),
hourly AS (SELECT hashtag, floor(epoch(ts) / 3600) AS hour, count(*) AS hashtag_count FROM m GROUP BY 1, 2)
SELECT to_timestamp(hour * 3600) AS window_start, hashtag, hashtag_count, coalesce(new_authors, 0) AS new_authors
FROM hourly LEFT JOIN new USING (hashtag, hour)
"""

RISING_HASHTAGS_SQL = MENTIONS_CTE_SQL + """
, hourly AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, hashtag, count(*) AS hashtag_count
             FROM m GROUP BY 1, 2),
g AS (SELECT h.window_start, h.hashtag, h.hashtag_count, coalesce(p.hashtag_count, 0) AS previous_count,
             h.hashtag_count - coalesce(p.hashtag_count, 0) AS growth
      FROM hourly h LEFT JOIN hourly p ON p.hashtag = h.hashtag AND p.window_start + INTERVAL 1 HOUR = h.window_start)
SELECT window_start, CAST(rank AS INTEGER) AS rank, hashtag, hashtag_count, previous_count, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY growth DESC, hashtag) AS rank FROM g)
WHERE rank <= 10
"""

RELATED_HASHTAGS_SQL = MENTIONS_CTE_SQL + """
, t AS (SELECT DISTINCT post_id, hashtag FROM m),
pairs AS (SELECT a.hashtag, b.hashtag AS related, count(*) AS posts_together
          FROM t a JOIN t b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag GROUP BY 1, 2)
SELECT hashtag, CAST(rank AS INTEGER) AS rank, related, posts_together FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posts_together DESC, related) AS rank FROM pairs)
WHERE rank <= 10
"""
