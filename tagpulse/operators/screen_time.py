"""How long each tag stood on each dashboard, added up from parts of its log.

A board shows a list from the row that brings it until the next row that replaces or empties it.  The log
of a board is cut into chunks by sequence number.  A chunk knows how long its own lists stood between its
rows, and how long it left standing what came before (``inherited``).  So a late row changes one chunk only,
and joining the chunks of a board up takes one row per chunk, however long the board has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.snapshots import decode_log

# Sequence numbers of a chunk, as a power of two: about an hour where they count a hundred a microsecond.
CHUNK_BITS = 38
EVENTS = "board_id string, chunk long, seq long, at long, shows array<string>"
CHUNKS = "board_id string, chunk long, first_at long, last_at long, newest long, inherited long, shows array<string>"
SHOWN = "board_id string, chunk long, hashtag string, micros long"


def events(log: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """``EVENTS`` of log rows: ``shows`` is the list that a row puts up, empty for a reset, null if it changes nothing."""
    shows = (F.when(F.col("kind") == "reset", F.array().cast("array<string>"))
              .when((F.col("kind") == "update") & F.col("valid"), F.array_distinct("labels")))
    return decode_log(log).select("board_id", F.shiftright("seq", chunk_bits).alias("chunk"), "seq",
                                  F.unix_micros("logged_at").alias("at"), shows.alias("shows"))


def chunk_times(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``CHUNKS`` and ``SHOWN`` of whole chunks of events; a row that arrived twice counts once."""
    order = Window.partitionBy("board_id", "chunk").orderBy("seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.dropDuplicates(["board_id", "chunk", "seq"]).select(
        "board_id", "chunk", "seq", "at", F.last("shows", ignorenulls=True).over(so_far).alias("shows"),
        F.coalesce(F.greatest(F.lead("at").over(order) - F.col("at"), F.lit(0)), F.lit(0)).alias("micros"))
    chunks = rows.groupBy("board_id", "chunk").agg(
        F.min_by("at", "seq").alias("first_at"), F.max_by("at", "seq").alias("last_at"), F.max("at").alias("newest"),
        F.sum(F.when(F.col("shows").isNull(), F.col("micros")).otherwise(0)).alias("inherited"), F.max_by("shows", "seq").alias("shows"))
    shown = (rows.select("board_id", "chunk", F.explode("shows").alias("hashtag"), "micros")
                 .groupBy("board_id", "chunk", "hashtag").agg(F.sum("micros").alias("micros")))
    return chunks, shown


def screen_time(chunks: DataFrame, shown: DataFrame) -> DataFrame:
    """``board_id, hashtag, shown_micros`` up to the largest time of the log, for every tag that a board was ever sent."""
    order = Window.partitionBy("board_id").orderBy("chunk")
    before = F.last("shows", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    end = chunks.agg(F.max("newest").alias("end"))
    joined = chunks.crossJoin(end).select(
        "board_id", "inherited", before.alias("before"), F.coalesce("shows", before).alias("after"),
        F.greatest(F.coalesce(F.lead("first_at").over(order), "end") - F.col("last_at"), F.lit(0)).alias("gap"))
    parts = joined.select("board_id", F.explode(F.array(
        F.struct(F.col("before").alias("shows"), F.col("inherited").alias("micros")),
        F.struct(F.col("after").alias("shows"), F.col("gap").alias("micros")))).alias("part"))
    carried = parts.select("board_id", F.explode("part.shows").alias("hashtag"), F.col("part.micros").alias("micros"))
    return (carried.unionByName(shown.select("board_id", "hashtag", "micros"))
            .groupBy("board_id", "hashtag").agg(F.sum("micros").alias("shown_micros")))
