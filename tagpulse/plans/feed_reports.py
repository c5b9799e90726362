"""Reports and jobs over the raw feed table ``feed_lines``.

Jobs that must keep what they produce (quarantine tables, text folders,
stored posts) write below the session's checkpoint folder and return the
written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import filters as FL
from tagpulse.operators import hashtags as H
from tagpulse.operators import ingest as I
from tagpulse.session import work_path
from tagpulse.sources.sinks import read_text, write_table, write_text
from tagpulse.sources.tables import read_table, spread

# Micro-batch 0 of the feed tables starts here; batches are two seconds long.
BATCH_ORIGIN = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def origin_micros(origin: dt.datetime = BATCH_ORIGIN) -> int:
    return int(origin.timestamp()) * 1_000_000 + origin.microsecond


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.classify(spread(read_table(spark, base_dir, "feed_lines")))


def feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line with its byte length and its strict UTF-8 decoding."""
    return I.scan(read_table(spark, base_dir, "feed_lines"))


def decode_utf8(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not strict UTF-8, written to a rejects table."""
    rejects = I.utf8_rejects(read_table(spark, base_dir, "feed_lines"))
    return write_table(rejects, work_path(spark, "rejects-utf8"))


def drop_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of at least one byte."""
    return I.non_blank(read_table(spark, base_dir, "feed_lines"))


def parse_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts from the accepted lines."""
    return I.parse_posts(_classified(spark, base_dir))


def keep_text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the accepted lines."""
    return I.accepted(_classified(spark, base_dir)).select("conn_id", "seq")


def project_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of each accepted line, unchanged."""
    return I.accepted_texts(_classified(spark, base_dir))


def feed_line_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly one outcome per feed line."""
    return I.outcomes(_classified(spark, base_dir))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot be processed, with their reason, in a quarantine table."""
    return write_table(I.rejects(_classified(spark, base_dir)), work_path(spark, "quarantine"))


def accepted_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines per connection."""
    return I.accepted_per_connection(_classified(spark, base_dir))


def accepted_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted line with its running number in its connection.

    Numbering reads its input twice, so the keys of accepted lines are stored first and
    the feed is parsed once.
    """
    keys = I.accepted(_classified(spark, base_dir)).select("conn_id", "seq")
    return I.numbered(write_table(keys, work_path(spark, "accepted-keys")))


def text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted texts written as a text folder, one record per post, read back as lines."""
    path = work_path(spark, "relay-text")
    write_text(I.accepted_texts(_classified(spark, base_dir)), "text", path)
    return read_text(spark, path)


def connection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, outcomes and time range per connection."""
    return I.connection_summary(_classified(spark, base_dir))


def accepted_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and accepted lines per two-second arrival batch."""
    return I.per_batch(_classified(spark, base_dir), origin_micros())


def relay(classified: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The relay job over classified lines: quarantine, forward, count.

    Writes ``rejects`` (reason and raw bytes), ``texts`` (a text folder for
    the line stream), ``accepted_counts`` (per connection) and ``accepted``
    (numbered accepted lines with their text), and returns them read back.
    """
    spark = classified.sparkSession
    classified = I.results(classified).persist()
    try:
        out = {"rejects": write_table(I.rejects(classified), f"{out_dir}/rejects")}
        texts = I.accepted(classified).select("conn_id", "seq", "text")
        numbered = I.accepted_numbers(classified).join(texts, ["conn_id", "seq"])
        out["accepted"] = write_table(numbered.select("conn_id", "seq", "accepted_no", "text"),
                                      f"{out_dir}/accepted")
        write_text(out["accepted"], "text", f"{out_dir}/texts")
        out["texts"] = read_text(spark, f"{out_dir}/texts")
        out["accepted_counts"] = write_table(I.accepted_per_connection(classified),
                                             f"{out_dir}/accepted_counts")
    finally:
        classified.unpersist()
    return out


def feed_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The relay over the stored feed; returns the numbered accepted texts."""
    return relay(_classified(spark, base_dir), work_path(spark, "relay"))["accepted"]


def feed_to_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Accept posts, keep those the default feed filter keeps, rank their tags.

    Rejects go to a quarantine table, accepted posts to a posts table with the
    declared schema, and the top-ten snapshot is stored; the snapshot is returned.
    """
    out = work_path(spark, "feed-leaderboard")
    classified = I.results(_classified(spark, base_dir), fields=I.POST_FIELDS).persist()
    try:
        write_table(I.rejects(classified), f"{out}/rejects")
        posts = write_table(I.accepted(classified).select("conn_id", "seq", *I.POST_FIELDS), f"{out}/posts")
    finally:
        classified.unpersist()
    kept = posts.where(FL.default_spec())
    top = H.top_k(H.hashtag_counts(H.mentions(kept, keep=())), k)
    return write_table(top, f"{out}/snapshot")


DROP_BLANK_SQL = "SELECT conn_id, seq, CAST(octet_length(line) AS BIGINT) AS n_bytes FROM feed_lines WHERE octet_length(line) > 0"
