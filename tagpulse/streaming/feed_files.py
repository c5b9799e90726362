"""The raw feed as it lands on disk: plain files of one JSON record a line, one file per connection.

Spark reads large files in blocks, by several tasks.  A line's number is its place
within its block plus the lines of all blocks before it in the file, so only one row per
block is ordered, never the lines themselves.  Lines end at LF, CRLF or a lone CR.

A file must be complete when it appears in the folder, and be named after its connection.  Its lines
are numbered on their own, so the order in which files land does not matter.

Per epoch (overwritten on retry):
  accepted/epoch=E   ``conn_id, line_no, accepted_no, text``
  rejects/epoch=E    lines that cannot be processed: ``conn_id, line_no, reason, line`` with the raw bytes
Empty lines and records without a text are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import ingest as I
from tagpulse.streaming.store import EpochStore

ACCEPTED = "conn_id long, line_no long, accepted_no long, text string"
REJECTS = "conn_id long, line_no long, reason string, line binary"


def text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of plain files landing in ``folder``, with the file and the block that each was read from."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``conn_id, seq, line`` of whole files; ``lines`` must come straight from the files, in their partitions."""
    placed = lines.select("file", "block", F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("line"))
    blocks = placed.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(blocks, ["file", "block"]).select(
        F.regexp_extract("file", "^[0-9]+", 0).cast("long").alias("conn_id"), (F.col("id") + F.col("shift")).alias("seq"), "line")


def start_file_relay(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Relay the plain feed files landing in ``folder``."""
    store = EpochStore(spark, out_dir)

    def step(lines: DataFrame, epoch: int) -> None:
        lines = lines.persist()
        classified = I.results(I.classify(numbered_lines(lines))).persist()
        try:
            store.write("rejects", epoch, I.rejects(classified).withColumnRenamed("seq", "line_no"))
            accepted = I.accepted(classified).join(I.accepted_numbers(classified), ["conn_id", "seq"])
            store.write("accepted", epoch, accepted.select("conn_id", F.col("seq").alias("line_no"), "accepted_no", "text"))
        finally:
            classified.unpersist()
            lines.unpersist()

    writer = text_files(spark, folder, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def accepted_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ACCEPTED).parquet(EpochStore(spark, out_dir).path("accepted")).select("conn_id", "line_no", "accepted_no", "text")


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(EpochStore(spark, out_dir).path("rejects")).select("conn_id", "line_no", "reason", "line")
