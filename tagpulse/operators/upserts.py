"""Idempotent merges into keyed tables.

``merge_deliveries`` keeps, per post, the multiset of rows delivered for it
(each distinct row with its number of copies).  Merging takes the larger
copy count per distinct row, so merging the same rows again, or any part of
them, changes nothing, while exact copies within one input still count.
``posts_table`` then gives one row per post from its earliest delivery.

``merge_totals`` adds micro-batches of mention counts to a totals table that
remembers, per tag, the last batch it counted.  Batches arrive in ascending
order, so a count is added only when its batch is newer than the tag's last
batch: a retried micro-batch is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = ("post_id", "ts", "received_at", "batch_id", "user_id", "lang", "lon", "lat", "text")
# The delivery chosen for a post: smallest received_at, then batch_id, user_id,
# lang, lon, lat and text, each ascending with nulls first.
EARLIEST_ORDER = ("received_at", "batch_id", "user_id", "lang", "lon", "lat", "text", "ts")

MERGE_ORDER = ("received_at", "batch_id", "ts", "user_id", "lang", "lon", "lat", "text")


def merge_deliveries(existing: DataFrame | None, posts: DataFrame) -> DataFrame:
    """``POST_COLUMNS + copies``: every distinct delivered row with its copy count."""
    incoming = posts.groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    if existing is None:
        return incoming
    return existing.unionByName(incoming).groupBy(*POST_COLUMNS).agg(F.max("copies").alias("copies"))


def posts_table(deliveries: DataFrame) -> DataFrame:
    """One row per post_id from its earliest delivery, with its number of deliveries."""
    first = F.min(F.struct(*EARLIEST_ORDER)).alias("first")
    agg = deliveries.groupBy("post_id").agg(first, F.sum("copies").alias("deliveries"))
    return agg.select("post_id", *[F.col(f"first.{c}").alias(c) for c in POST_COLUMNS if c != "post_id"],
                      F.col("deliveries").cast("bigint").alias("deliveries"))


def merge_posts(table: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """A posts table (``POST_COLUMNS``, one row per post) with further deliveries merged in.

    A post keeps its delivery with the smallest received_at, then batch_id, ts,
    user_id, lang, lon, lat and text, nulls first.  The smallest row does not
    depend on order or repetition, so parts can be merged in any order and again.
    """
    rows = deliveries.select(*POST_COLUMNS)
    if table is not None:
        rows = table.select(*POST_COLUMNS).unionByName(rows)
    first = F.min(F.struct(*MERGE_ORDER)).alias("first")
    return rows.groupBy("post_id").agg(first).select(
        "post_id", *[F.col(f"first.{c}").alias(c) for c in POST_COLUMNS if c != "post_id"])


def start_totals(prior: DataFrame) -> DataFrame:
    """A totals table from saved totals: ``hashtag, hashtag_count, last_batch_id``."""
    return prior.select("hashtag", F.col("hashtag_count").cast("bigint").alias("hashtag_count"),
                        F.lit(None).cast("bigint").alias("last_batch_id"))


def add_counts(table: DataFrame, counts: DataFrame) -> DataFrame:
    """``table`` with ``batch_id, hashtag, n`` counts that it does not hold yet added in."""
    fresh = counts.select("hashtag", F.col("n").alias("hashtag_count"), F.col("batch_id").alias("last_batch_id"))
    return table.unionByName(fresh).groupBy("hashtag").agg(
        F.sum("hashtag_count").cast("bigint").alias("hashtag_count"), F.max("last_batch_id").alias("last_batch_id"))


def merge_totals(table: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge ``batch_id, hashtag, n`` counts of one or more micro-batches into ``table``."""
    last = table.select("hashtag", F.col("last_batch_id").alias("_last"))
    fresh = (counts.join(last, "hashtag", "left")
                   .where(F.col("_last").isNull() | (F.col("batch_id") > F.col("_last")))
                   .groupBy("hashtag")
                   .agg(F.sum("n").alias("_added"), F.max("batch_id").alias("_batch")))
    merged = table.join(fresh, "hashtag", "full_outer")
    return merged.select(
        "hashtag",
        (F.coalesce("hashtag_count", F.lit(0)) + F.coalesce("_added", F.lit(0))).cast("bigint").alias("hashtag_count"),
        F.greatest("last_batch_id", "_batch").alias("last_batch_id"))
