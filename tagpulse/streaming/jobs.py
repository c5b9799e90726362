"""Other streaming jobs over landed relay, feed and post files.

Every job takes the folder files land in, a folder for its outputs and a
checkpoint folder; a restart on the same checkpoint resumes where it stopped,
without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from tagpulse.functions.text import has_hash, pieces
from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.operators import ingest as I
from tagpulse.operators import sketches as SK
from tagpulse.operators import upserts as U
from tagpulse.streaming.readers import feed_stream, posts_stream, relay_stream, setting, state_partitions
from tagpulse.streaming.store import EpochStore, run_length, runs_up_to

TOTALS = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("hashtag_count", T.LongType())])
TOTALS_TABLE = T.StructType([*TOTALS.fields, T.StructField("last_batch_id", T.LongType())])
SEED_BATCH = -1


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"}))


def _start(spark: SparkSession, writer, trigger: dict | None, partitions: int | None):
    with state_partitions(spark, partitions):
        return _trigger(writer, trigger).start()


def relay_mentions(lines: DataFrame) -> DataFrame:
    """``batch_id, hashtag, n``: one row per mention of a relay line (split at spaces)."""
    return (H.mentions(lines, keep=("batch_id",), text_col="value", line_breaks=False)
             .withColumn("n", F.lit(1).cast("bigint")))


def write_seed(prior: DataFrame, seed_dir: str) -> None:
    """Saved totals as seed rows (``batch_id = -1``) for the totals job.

    Written once: when the seed already exists it is left alone, because the
    stream has read (or will read) those files and new ones would count twice.
    """
    if EpochStore(prior.sparkSession, seed_dir).exists(seed_dir):
        return
    (prior.select(F.lit(SEED_BATCH).cast("bigint").alias("batch_id"), "hashtag",
                  F.col("hashtag_count").cast("bigint").alias("n"))
          .write.mode("errorifexists").parquet(seed_dir))


def start_totals(spark: SparkSession, relay_dir: str, out_dir: str, checkpoint_dir: str,
                 seed_dir: str | None = None, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None, partitions: int | None = None):
    """Exact all-time totals in Spark's state store; changed totals per epoch.

    With ``seed_dir`` (see ``write_seed``) the totals start from saved totals:
    the seed files are a second file stream, read once and then remembered by
    the checkpoint like any other input.
    """
    mentions = relay_mentions(relay_stream(spark, relay_dir, max_files_per_trigger))
    if seed_dir:
        seed = spark.readStream.schema("batch_id long, hashtag string, n long").parquet(seed_dir)
        mentions = mentions.unionByName(seed)
    totals = mentions.groupBy("hashtag").agg(F.sum("n").cast("bigint").alias("hashtag_count"))
    store = EpochStore(spark, out_dir)

    def persist_changes(df: DataFrame, epoch: int) -> None:
        store.write("changes", epoch, df)

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                    .foreachBatch(persist_changes))
    return _start(spark, writer, trigger, partitions)


def final_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every tag's latest total from the changed totals of all epochs."""
    changes = EpochStore(spark, out_dir).read_all("changes", TOTALS)
    return (changes.groupBy("hashtag").agg(F.max_by("hashtag_count", "epoch").alias("hashtag_count")))


def saved_totals(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Every tag's total as the state of a totals job holds it after its last complete trigger.

    Reads the state store below the job's checkpoint, never the input; the job may be running or stopped.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select("key.hashtag", F.col("value.sum").alias("hashtag_count"))


class TotalsView(StreamingQueryListener):
    """Renews the SQL view ``hashtags`` after every trigger of one totals job.

    Add it with ``spark.streams.addListener``; ``renew`` puts the view up for a stopped job.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, query_id: str | None = None):
        self.spark, self.checkpoint_dir, self.query_id = spark, checkpoint_dir, query_id

    def renew(self) -> None:
        H.register_totals(saved_totals(self.spark, self.checkpoint_dir))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if self.query_id in (None, str(event.progress.id)):
            self.renew()

    def onQueryTerminated(self, event) -> None:
        pass


def add_posts(store: EpochStore, prior: DataFrame, posts: DataFrame, epoch: int) -> None:
    """Store what the posts of one epoch add to the totals table that starts from ``prior``.

    An epoch stores only its own counts; every few epochs the runs before are merged into its run
    (see ``run_length``).  So the rows written follow the posts, not the size of the totals.  A retried
    epoch replaces its run, and adds nothing twice.
    """
    counts = HI.batch_counts(H.mentions(posts, keep=("batch_id",)))
    before = U.start_totals(prior) if epoch == 0 else store.spark.createDataFrame([], TOTALS_TABLE)
    for run in runs_up_to(epoch - 1, epoch - run_length(epoch)):
        before = before.unionByName(store.read("totals", run, TOTALS_TABLE))
    store.write("totals", epoch, U.add_counts(before, counts))


def start_totals_table(spark: SparkSession, posts_dir: str, prior: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """A totals table that starts from saved totals; each micro-batch of posts is merged in."""
    store = EpochStore(spark, out_dir)
    writer = (posts_stream(spark, posts_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(lambda posts, epoch: add_posts(store, prior, posts, int(epoch))))
    return _trigger(writer, trigger).start()


def totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals table after the newest epoch: ``hashtag, hashtag_count, last_batch_id``."""
    store = EpochStore(spark, out_dir)
    last = store.last_epoch_before("totals", 1 << 62)
    if last is None:
        return spark.createDataFrame([], TOTALS_TABLE)
    runs = spark.read.schema(TOTALS_TABLE).parquet(*(store.path("totals", run) for run in runs_up_to(last)))
    return runs.groupBy("hashtag").agg(F.sum("hashtag_count").alias("hashtag_count"), F.max("last_batch_id").alias("last_batch_id"))


def start_approx_top(spark: SparkSession, relay_dir: str, out_dir: str, checkpoint_dir: str,
                     k: int = SK.COUNTERS, trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     partitions: int | None = None):
    """All-time approximate top tags with state of at most k + 1 rows.

    Each epoch merges a Misra-Gries summary of its mentions into the summary
    stored by the epoch before and stores the result under its own epoch.
    """
    lines = relay_stream(spark, relay_dir, max_files_per_trigger)
    store = EpochStore(spark, out_dir)
    schema = SK.SUMMARY_STRUCT

    def step(df: DataFrame, epoch: int) -> None:
        fresh = SK.summarize(relay_mentions(df), k)
        prev = store.read("summary", epoch - 1, schema) if epoch > 0 else None
        if prev is None and epoch > 0:
            e = store.last_epoch_before("summary", epoch)
            prev = store.read("summary", e, schema) if e is not None else None
        merged = fresh if prev is None else SK.merge_summaries(fresh.unionByName(prev).coalesce(1), k, partitions=1)
        store.write_state("summary", epoch, merged)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return _start(spark, writer, trigger, partitions)


def approx_top_result(spark: SparkSession, out_dir: str, top: int = 10) -> DataFrame:
    store = EpochStore(spark, out_dir)
    schema = SK.SUMMARY_STRUCT
    last = store.last_epoch_before("summary", 1 << 62)
    if last is None:
        return spark.createDataFrame([], "rank int, hashtag string, est long")
    return SK.approx_top(store.read("summary", last, schema), top)


def start_windowed(spark: SparkSession, posts_dir: str, out_dir: str, checkpoint_dir: str,
                   delay: str = "10 minutes", trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, partitions: int | None = None):
    """Hourly tag counts by posting time with a watermark on ``ts``.

    Rows whose hour has closed behind the watermark are dropped, and a
    window's state is evicted once the watermark passes its end.  Changed
    counts are stored per epoch (update mode).  A trigger's watermark is the
    largest ``ts`` of all earlier triggers minus ``delay``: posts without a tag
    move it too.
    """
    posts = posts_stream(spark, posts_dir, max_files_per_trigger).withWatermark("ts", delay)
    # Spark moves filters that do not name ``ts`` below the watermark, where the rows they
    # drop would not advance it.
    tagged = posts.where(F.col("ts").isNull() | F.coalesce(has_hash("text"), F.lit(False)))
    texts = tagged.select("ts", F.coalesce("text", F.lit("")).alias("text"))
    m = texts.select("ts", F.explode(pieces("text")).alias("hashtag")).where(F.col("hashtag").contains("#"))
    counts = (m.groupBy(F.window("ts", "1 hour"), "hashtag")
               .agg(F.count(F.lit(1)).alias("hashtag_count"))
               .select(F.col("window.start").alias("window_start"), "hashtag", "hashtag_count"))
    store = EpochStore(spark, out_dir)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                    .foreachBatch(lambda df, epoch: store.write("windows", epoch, df)))
    # With a single stateful step, late rows can be judged by the trigger's own watermark
    # instead of the one before.
    with setting(spark, "spark.sql.streaming.statefulOperator.allowMultiple", "false"):
        return _start(spark, writer, trigger, partitions)


def windowed_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("hashtag", T.StringType()),
                           T.StructField("hashtag_count", T.LongType())])
    rows = EpochStore(spark, out_dir).read_all("windows", schema)
    return rows.groupBy("window_start", "hashtag").agg(F.max_by("hashtag_count", "epoch").alias("hashtag_count"))


def start_line_copy(spark: SparkSession, relay_dir: str, out_dir: str, checkpoint_dir: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Relay lines read as a stream and written unchanged to a Parquet folder.

    The file sink commits each epoch once, so a restart neither loses nor
    repeats a line.
    """
    lines = relay_stream(spark, relay_dir, max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def start_feed_scan(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Feed lines decoded as a stream into a Parquet folder, exactly once."""
    scanned = I.scan(feed_stream(spark, feed_dir, max_files_per_trigger))
    writer = scanned.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def start_feed_metrics(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                       origin_micros: int, trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       on_metrics: Callable[[int, dict], None] | None = None):
    """Per arrival batch: lines and accepted lines, reported as observed metrics.

    Every epoch's counts per batch are stored; the epoch totals are also
    published as observed metrics (``df.observe``) for query listeners.
    """
    classified = I.classify(feed_stream(spark, feed_dir, max_files_per_trigger))
    observed = classified.observe("feed_lines", F.count(F.lit(1)).alias("lines"),
                                  F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"))
    store = EpochStore(spark, out_dir)

    def step(df: DataFrame, epoch: int) -> None:
        per = I.per_batch(df, origin_micros).persist()
        store.write("per_batch", epoch, per)
        if on_metrics is not None:
            totals = per.agg(F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted")).first()
            on_metrics(epoch, totals.asDict())
        per.unpersist()

    writer = observed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return _trigger(writer, trigger).start()


def per_batch_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("lines", T.LongType()),
                           T.StructField("accepted", T.LongType())])
    rows = EpochStore(spark, out_dir).read_all("per_batch", schema)
    return rows.groupBy("batch_id").agg(F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted"))
