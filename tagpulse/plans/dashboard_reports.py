"""Dashboard snapshots: per-language top ten from ``posts`` and the ``snapshot_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import hashtags as H
from tagpulse.operators import snapshots as S
from tagpulse.sources.tables import read_table


def _lang_snapshots(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    posts = read_table(spark, base_dir, "posts")
    totals = H.hashtag_counts(H.mentions(posts, keep=("lang",)), by=("lang",))
    return S.snapshot_lists(totals, ["lang"], k)


def snapshot_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language (null its own group): the top ten as two aligned lists."""
    return _lang_snapshots(spark, base_dir)


def encode_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language: the form body a dashboard receives."""
    return S.with_update_body(_lang_snapshots(spark, base_dir)).select("lang", "body")


def snapshot_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language: the JSON document the chart reads."""
    return S.with_document(_lang_snapshots(spark, base_dir)).select("lang", "document")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_log")


def decode_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct update's lists, null where missing or unparsable."""
    return S.decoded_updates(_log(spark, base_dir))


def validate_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """A status for every distinct log row."""
    return S.statuses(_log(spark, base_dir))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board, the newest accepted update."""
    return S.latest_valid(_log(spark, base_dir))


def update_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per board, kind and status."""
    return S.status_counts(_log(spark, base_dir))


def board_document_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document each board shows after each row."""
    return S.document_history(_log(spark, base_dir))


def dashboard_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board's current lists and chart document."""
    return S.board_state(_log(spark, base_dir))


SNAPSHOT_ARRAYS_SQL = """
WITH pieces AS (
  SELECT lang, unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
  FROM posts WHERE text IS NOT NULL
), totals AS (SELECT lang, hashtag, count(*) AS hashtag_count FROM pieces
              WHERE contains(hashtag, '#') GROUP BY lang, hashtag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY hashtag_count DESC, hashtag) AS rank FROM totals)
SELECT lang, list(hashtag ORDER BY rank) AS labels, list(hashtag_count ORDER BY rank) AS counts
FROM ranked WHERE rank <= 10 GROUP BY lang
"""
