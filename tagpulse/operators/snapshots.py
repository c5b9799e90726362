"""Leaderboard snapshots and the dashboard's snapshot log.

Write side: per group (such as language) the top ten folded into two aligned
lists, serialized as the form body a dashboard receives and as the JSON
document its chart reads.

Read side: the log of updates and resets each dashboard received.  Every
update is accepted or refused whole and gets a status:

  missing_field    body null or empty, or no ``label`` or no ``data`` field
  bad_list         label is not a list of strings or data not a list of integers
  length_mismatch  the two lists differ in length
  ok               accepted; resets are always ok

A board's state starts empty; a reset empties it, an accepted update
replaces it, a refused one leaves it.  Reading state has no side effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import forms as FM
from tagpulse.operators import hashtags as H


def empty_labels() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def empty_counts() -> Column:
    return F.array().cast(T.ArrayType(T.LongType()))


# ------------------------------------------------------------------ write side

def snapshot_lists(totals: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Per group of ``by``: ``labels`` and ``counts`` of its top k, in rank order.

    Both lists come from one ranking, so they always agree.
    """
    best = H.top_k_per(totals, by, k)
    folded = best.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag", "hashtag_count"))).alias("s"))
    return folded.select(*by, F.col("s.hashtag").alias("labels"), F.col("s.hashtag_count").alias("counts"))


def with_update_body(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("body", FM.encode_update(F.col("labels"), F.col("counts")))


def with_document(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("document", FM.chart_document(F.col("labels"), F.col("counts")))


# ------------------------------------------------------------------- read side

def decode_log(log: DataFrame) -> DataFrame:
    """Distinct log rows with decoded ``labels``, ``counts``, ``status`` and ``valid``.

    Exact repeated rows count once.  ``valid`` is true for resets and
    accepted updates.
    """
    rows = log.distinct()
    body = F.col("body")
    has_label, has_data = FM.has_field(body, "label"), FM.has_field(body, "data")
    labels = FM.string_list(FM.form_field(body, "label"))
    counts = FM.int_list(FM.form_field(body, "data"))
    is_reset = F.col("kind") == "reset"
    decoded = rows.select("*", labels.alias("labels"), counts.alias("counts"),
                          (has_label & has_data).alias("_fields"))
    status = (F.when(is_reset, F.lit("ok"))
               .when(body.isNull() | (body == "") | ~F.col("_fields"), F.lit("missing_field"))
               .when(F.col("labels").isNull() | F.col("counts").isNull(), F.lit("bad_list"))
               .when(F.size("labels") != F.size("counts"), F.lit("length_mismatch"))
               .otherwise(F.lit("ok")))
    return decoded.withColumn("status", status).withColumn("valid", F.col("status") == "ok").drop("_fields")


def decoded_updates(log: DataFrame) -> DataFrame:
    """Per distinct update row: the lists, each null when missing or unparsable."""
    d = decode_log(log).where(F.col("kind") == "update")
    empty = F.col("body").isNull() | (F.col("body") == "")
    return d.select("board_id", "seq", F.when(~empty, F.col("labels")).alias("labels"),
                    F.when(~empty, F.col("counts")).alias("counts"))


def statuses(log: DataFrame) -> DataFrame:
    return decode_log(log).select("board_id", "seq", "kind", "status")


def status_counts(log: DataFrame) -> DataFrame:
    return decode_log(log).groupBy("board_id", "kind", "status").agg(F.count(F.lit(1)).alias("n_rows"))


def _effect() -> Column:
    """The state a row leaves behind, or null when it changes nothing."""
    is_reset = F.col("kind") == "reset"
    return (F.when(is_reset, F.struct(empty_labels().alias("labels"), empty_counts().alias("counts")))
             .when(F.col("valid"), F.struct(F.col("labels").alias("labels"), F.col("counts").alias("counts"))))


def latest_valid(log: DataFrame) -> DataFrame:
    """Per board with an accepted update: the newest one's seq and lists; resets ignored."""
    d = decode_log(log).where((F.col("kind") == "update") & F.col("valid"))
    return (d.groupBy("board_id")
             .agg(F.max_by(F.struct("seq", "labels", "counts"), "seq").alias("last"))
             .select("board_id", "last.seq", "last.labels", "last.counts"))


def document_history(log: DataFrame) -> DataFrame:
    """The lists and chart document each board shows after each distinct row.

    A window per board replays its rows in seq order.  A board receives one
    update per micro-batch, so its partition grows with the time span, not
    with the volume of posts.
    """
    d = decode_log(log).withColumn("_effect", _effect())
    w = Window.partitionBy("board_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    state = F.last("_effect", ignorenulls=True).over(w)
    out = d.select("board_id", "seq", "valid", state.alias("_state"))
    labels = F.coalesce(F.col("_state.labels"), empty_labels())
    counts = F.coalesce(F.col("_state.counts"), empty_counts())
    return out.select("board_id", "seq", "valid", labels.alias("labels"), counts.alias("counts"),
                      FM.chart_document(labels, counts).alias("document"))


def board_state(log: DataFrame) -> DataFrame:
    """Each board's lists and chart document after all rows (an aggregate, not a replay)."""
    d = decode_log(log).withColumn("_effect", _effect())
    last = F.max_by(F.col("_effect"), F.when(F.col("_effect").isNotNull(), F.col("seq")))
    agg = d.groupBy("board_id").agg(last.alias("_state"))
    labels = F.coalesce(F.col("_state.labels"), empty_labels())
    counts = F.coalesce(F.col("_state.counts"), empty_counts())
    return agg.select("board_id", labels.alias("labels"), counts.alias("counts"),
                      FM.chart_document(labels, counts).alias("document"))
