"""Keyed tables built by idempotent merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.operators import ingest as I
from tagpulse.operators import upserts as U
from tagpulse.plans.feed_reports import origin_micros
from tagpulse.session import work_path
from tagpulse.sources.sinks import write_table
from tagpulse.sources.tables import read_table, spread


def posts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered posts merged into a table with one row per post_id."""
    out = work_path(spark, "posts-upsert")
    deliveries = write_table(U.merge_deliveries(None, read_table(spark, base_dir, "posts")), f"{out}/deliveries")
    return write_table(U.posts_table(deliveries), f"{out}/posts")


def feed_into_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed's accepted posts merged into the stored posts table, one row per post.

    Lines that cannot be processed go to a quarantine table; accepted lines
    without an integer id have no key to merge by and are left out.
    """
    out = work_path(spark, "feed-into-posts")
    table = write_table(U.merge_posts(None, read_table(spark, base_dir, "posts")), f"{out}/posts")
    classified = I.results(I.classify(spread(read_table(spark, base_dir, "feed_lines"))),
                           ("conn_id", "seq", "received_at"), I.POST_FIELDS).persist()
    try:
        write_table(I.rejects(classified), f"{out}/rejects")
        arrived = (I.accepted(classified).where(F.col("post_id").isNotNull())
                    .withColumnRenamed("created_at", "ts")
                    .withColumn("batch_id", I.batch_of("received_at", origin_micros())))
        return write_table(U.merge_posts(table, arrived), f"{out}/merged")
    finally:
        classified.unpersist()


def totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved totals with every micro-batch of posts merged in."""
    out = work_path(spark, "totals-upsert")
    table = U.start_totals(read_table(spark, base_dir, "prior_totals"))
    counts = HI.batch_counts(H.mentions(read_table(spark, base_dir, "posts"), keep=("batch_id",)))
    return write_table(U.merge_totals(table, counts), f"{out}/totals")


POSTS_UPSERT_SQL = """
SELECT post_id, ts, received_at, batch_id, user_id, lang, lon, lat, text, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at ASC NULLS FIRST,
           batch_id ASC NULLS FIRST, user_id ASC NULLS FIRST, lang ASC NULLS FIRST, lon ASC NULLS FIRST,
           lat ASC NULLS FIRST, text ASC NULLS FIRST, ts ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY post_id) AS deliveries
  FROM posts) WHERE rn = 1
"""

TOTALS_UPSERT_SQL = """
WITH pieces AS (
  SELECT batch_id, unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM posts WHERE text IS NOT NULL
), m AS (SELECT hashtag, count(*) AS n, max(batch_id) AS last_batch_id FROM pieces
         WHERE contains(hashtag, '#') GROUP BY hashtag)
SELECT coalesce(p.hashtag, m.hashtag) AS hashtag,
       CAST(coalesce(p.hashtag_count, 0) + coalesce(m.n, 0) AS BIGINT) AS hashtag_count,
       m.last_batch_id
FROM prior_totals p FULL OUTER JOIN m ON p.hashtag = m.hashtag
"""
