"""The raw feed: decode, classify, quarantine, parse and count feed lines.

``classify`` gives every line exactly one outcome (see
``tagpulse.functions.records``).  Everything else reads the classified frame,
so one scan and one parse serve accepted posts, rejects and counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import records as R

# Accepted lines of one connection are numbered in chunks of this many seq
# values, so a connection holding a third of the feed never lands in one task.
NUMBERING_CHUNK = 1 << 14

# Micro-batches are two seconds of arrival time, numbered from an origin.
BATCH_MICROS = 2_000_000


def scan(feed: DataFrame) -> DataFrame:
    """``conn_id, seq, received_at, n_bytes, value``: the line decoded strictly, else null."""
    return feed.select("conn_id", "seq", "received_at",
                       F.octet_length("line").cast("bigint").alias("n_bytes"),
                       R.decoded(F.col("line")).alias("value"))


def utf8_rejects(feed: DataFrame) -> DataFrame:
    """Lines whose bytes are not strict UTF-8, with their raw bytes."""
    return (feed.where(~R.valid_utf8(F.col("line")))
                .select("conn_id", "seq", F.lit("bad_utf8").alias("reason"), "line"))


def non_blank(feed: DataFrame) -> DataFrame:
    """Lines of at least one byte, whatever they hold."""
    return (feed.where(F.octet_length("line") > 0)
                .select("conn_id", "seq", F.octet_length("line").cast("bigint").alias("n_bytes")))


def classify(feed: DataFrame) -> DataFrame:
    """Adds ``value``, ``record`` (variant) and ``outcome`` to every feed line.

    Strict JSON allows an object to repeat a key (the last one wins), so the
    session's variant parser is told to accept repeated keys.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = feed.withColumn("value", R.decoded(F.col("line")))
    # The parse is produced by a generator (one row in, one row out).  Filters
    # on the outcome are not pushed below a generator, so Catalyst cannot
    # inline the parse into them: each line is parsed exactly once.
    parsed = staged.select("*", F.inline(F.array(R.json_wrappers(F.col("value")))))
    parsed = parsed.select(*staged.columns, R.one_json_value(F.col("as_array"), F.col("member_ok")).alias("record"))
    return parsed.withColumn("outcome", R.outcome(F.col("line"), F.col("value"), F.col("record")))


POST_FIELDS = ("post_id", "created_at", "user_id", "lang", "lon", "lat", "text")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "accepted")


def accepted_texts(classified: DataFrame, keep: Sequence[str] = ("conn_id", "seq")) -> DataFrame:
    """The ``keep`` columns and ``text`` of accepted lines; the text is kept as it is."""
    return accepted(classified).select(*keep, R.text_of(F.col("record")).alias("text"))


def post_fields(record: Column) -> dict[str, Column]:
    """The typed fields of a post; one of the wrong JSON type reads as null."""
    return {
        "post_id": R.integer_field(record, "$.id"),
        "created_at": R.created_at(record),
        "user_id": R.integer_field(record, "$.user.id"),
        "lang": R.string_field(record, "$.lang"),
        "lon": R.number_field(record, "$.coordinates.coordinates[0]"),
        "lat": R.number_field(record, "$.coordinates.coordinates[1]"),
        "text": R.text_of(record),
    }


def parse_posts(classified: DataFrame, keep: Sequence[str] = ("conn_id", "seq")) -> DataFrame:
    """Typed posts from accepted lines."""
    return accepted(classified).select(*keep, *[x.alias(name) for name, x in post_fields(F.col("record")).items()])


def results(classified: DataFrame, keep: Sequence[str] = ("conn_id", "seq"), fields: Sequence[str] = ("text",)) -> DataFrame:
    """``keep``, ``outcome``, the post ``fields`` of accepted lines and the ``line`` of rejected ones.

    For jobs that read the classified lines several times: kept in memory, these rows take a
    fraction of the lines with their decoded and parsed forms.
    """
    posts, outcome = post_fields(F.col("record")), F.col("outcome")
    return classified.select(*keep, "outcome", F.when(outcome.isin(*R.REJECT_REASONS), F.col("line")).alias("line"),
                             *[F.when(outcome == "accepted", posts[x]).alias(x) for x in fields])


def rejects(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``conn_id, seq, reason, line`` with the raw bytes."""
    return (classified.where(F.col("outcome").isin(*R.REJECT_REASONS))
                      .select("conn_id", "seq", F.col("outcome").alias("reason"), "line"))


def outcomes(classified: DataFrame) -> DataFrame:
    return classified.select("conn_id", "seq", "outcome")


def accepted_per_connection(classified: DataFrame) -> DataFrame:
    """Accepted lines per connection, 0 for a connection with none."""
    return (classified.groupBy("conn_id")
                      .agg(F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted")))


def accepted_numbers(classified: DataFrame, chunk: int = NUMBERING_CHUNK) -> DataFrame:
    """Each accepted line's running number within its connection, in seq order.

    A two-level prefix count: counts per (connection, seq chunk) are summed
    over earlier chunks, then lines are numbered inside their chunk.  No task
    ever holds more than one chunk of a connection.
    """
    return numbered(accepted(classified), chunk)


def numbered(lines: DataFrame, chunk: int = NUMBERING_CHUNK) -> DataFrame:
    """``accepted_numbers`` of lines already known to be accepted; reads them twice."""
    acc = lines.select("conn_id", "seq", F.floor((F.col("seq") - 1) / chunk).alias("chunk"))
    per_chunk = acc.groupBy("conn_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conn_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("conn_id", "chunk",
                               F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conn_id", "chunk").orderBy("seq")
    return (acc.withColumn("n_in_chunk", F.row_number().over(inside))
               .join(offsets, ["conn_id", "chunk"])
               .select("conn_id", "seq", (F.col("offset") + F.col("n_in_chunk")).cast("bigint").alias("accepted_no")))


def connection_summary(classified: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return classified.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == "accepted", 1)).alias("accepted"),
        F.count(F.when(o.isin(*R.SKIPPED), 1)).alias("skipped"),
        F.count(F.when(o.isin(*R.REJECT_REASONS), 1)).alias("rejected"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def batch_of(ts_col: str, origin_micros: int, batch_micros: int = BATCH_MICROS):
    """Micro-batch number of an arrival time: whole batch lengths since the origin."""
    return F.floor((F.unix_micros(F.col(ts_col)) - F.lit(origin_micros)) / F.lit(batch_micros)).cast("bigint")


def per_batch(classified: DataFrame, origin_micros: int, batch_micros: int = BATCH_MICROS) -> DataFrame:
    """Lines and accepted lines per arrival micro-batch."""
    return (classified.withColumn("batch_id", batch_of("received_at", origin_micros, batch_micros))
                      .groupBy("batch_id")
                      .agg(F.count(F.lit(1)).alias("lines"),
                           F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted")))
