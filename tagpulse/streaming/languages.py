"""A top ten per language over the relay stream, each line tied back to its post.

Relay lines and their origins (which post, author and language a line came from) are two
streams that arrive in any order.  Per epoch:
  settled/epoch=E   mentions by language, tag and author of the lines whose origin is known
  waiting/epoch=E   lines without an origin so far
  early/epoch=E     origins whose line has not arrived
Only what waits for its other half is carried from epoch to epoch.  Mentions in waiting lines
count in the group without a language until their origin arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.text import mention_array
from tagpulse.operators import hashtags as H
from tagpulse.streaming.readers import relay_stream, table_stream
from tagpulse.streaming.store import EpochStore

KEY = ["stream_id", "line_no"]
LINES = "stream_id long, line_no long, tags array<string>"
ORIGINS = "stream_id long, line_no long, user_id long, lang string"
SETTLED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("hashtag", T.StringType()),
                        T.StructField("user_id", T.LongType()), T.StructField("n", T.LongType())])


def _counted(lines: DataFrame) -> DataFrame:
    """``SETTLED``: mentions of lines with ``tags``, ``lang`` and ``user_id``."""
    return (lines.select("lang", F.explode("tags").alias("hashtag"), "user_id")
                 .groupBy("lang", "hashtag", "user_id").agg(F.count(F.lit(1)).alias("n")))


class LanguageStep:
    """The foreachBatch step: pairs new and waiting lines with new and early origins."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.store = EpochStore(spark, out_dir)

    def _with_kept(self, fresh: DataFrame, name: str, epoch: int, schema: str) -> DataFrame:
        last = self.store.last_epoch_before(name, epoch)
        return fresh if last is None else fresh.unionByName(self.store.read(name, last, schema))

    def __call__(self, rows: DataFrame, epoch: int) -> None:
        tags = mention_array("value", line_breaks=False)
        lines = rows.where("is_line").select(*KEY, F.coalesce(tags, F.array().cast("array<string>")).alias("tags"))
        lines = self._with_kept(lines, "waiting", epoch, LINES)
        origins = self._with_kept(rows.where("NOT is_line").select(*KEY, "user_id", "lang"), "early", epoch, ORIGINS)
        pairs = lines.join(origins.withColumn("known", F.lit(True)), KEY, "full_outer").persist()
        try:
            self.store.write("settled", epoch, _counted(pairs.where("known AND tags IS NOT NULL")))
            self.store.write_state("waiting", epoch, pairs.where("known IS NULL").select(*KEY, "tags"))
            self.store.write_state("early", epoch, pairs.where("tags IS NULL").select(*KEY, "user_id", "lang"))
        finally:
            pairs.unpersist()


def start_language_boards(spark: SparkSession, relay_dir: str, origins_dir: str, out_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the job over relay lines and line origins landing in two folders."""
    lines = relay_stream(spark, relay_dir, max_files_per_trigger).select(
        *KEY, F.lit(True).alias("is_line"), "value", F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("lang"))
    origins = table_stream(spark, "relay_origins", origins_dir, max_files_per_trigger).select(
        *KEY, F.lit(False).alias("is_line"), F.lit(None).cast("string").alias("value"), "user_id", "lang")
    writer = (lines.unionByName(origins).writeStream.option("checkpointLocation", checkpoint_dir)
                   .foreachBatch(LanguageStep(spark, out_dir)))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def language_boards(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    """The boards as of the last epoch: ``lang, rank, hashtag, hashtag_count, authors``."""
    store = EpochStore(spark, out_dir)
    counts = store.read_all("settled", SETTLED).drop("epoch")
    last = store.last_epoch_before("waiting", 1 << 62)
    if last is not None:
        waiting = store.read("waiting", last, LINES).select(
            "tags", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("bigint").alias("user_id"))
        counts = counts.unionByName(_counted(waiting))
    per_author = counts.groupBy("lang", "hashtag", "user_id").agg(F.sum("n").alias("n"))
    totals = per_author.groupBy("lang", "hashtag").agg(F.sum("n").alias("hashtag_count"), F.count("user_id").alias("authors"))
    return H.top_k_per(totals, ["lang"], k).select("lang", "rank", "hashtag", "hashtag_count", "authors")
