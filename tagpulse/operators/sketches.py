"""Approximate hashtag statistics in bounded memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).

Heavy hitters and the approximate top k use Misra-Gries summaries with k
counters.  Each counter is a lower bound of its tag's true count and falls
short by at most N / (k + 1), N being all mentions summarized; a tag with
more than N / (k + 1) mentions always has a counter.  Summaries are
mergeable (Agarwal et al., "Mergeable Summaries", 2012): add the counters,
then subtract the (k+1)-th largest and drop what is not positive.  Each task
summarizes its partition batch by batch, and summaries are merged in a tree
of bounded fan-in, so no task ever holds more than fan-in x (k + 1) rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counters per summary: estimates fall short by at most N / 2001 < 0.0005 N.
COUNTERS = 2000
# Summaries merged by one task at each level of the merge tree.
FAN_IN = 16

SUMMARY_SCHEMA = "hashtag string, cnt long, n long"
SUMMARY_STRUCT = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("cnt", T.LongType()),
                               T.StructField("n", T.LongType())])

# HyperLogLog++ relative standard deviations: 0.5% for one global count
# (99% of estimates within 1.3%), 2% per tag (99% within 4.2%, 3 KB per tag).
GLOBAL_RSD = 0.005
PER_TAG_RSD = 0.02

# The functions below run in Python workers; ship them by value so that
# workers need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _to_frame(counts: pd.Series, n: int) -> pd.DataFrame:
    body = pd.DataFrame({"hashtag": counts.index.astype(object), "cnt": counts.values.astype("int64"),
                         "n": 0})
    total = pd.DataFrame({"hashtag": [None], "cnt": [0], "n": [int(n)]})
    return pd.concat([body, total], ignore_index=True)


def _merge_frames(frames, k: int) -> pd.DataFrame:
    counts = pd.Series(dtype="int64")
    n = 0
    for pdf in frames:
        n += int(pdf["n"].sum())
        tags = pdf[pdf["hashtag"].notna()]
        if len(tags):
            part = tags.groupby("hashtag", sort=False)["cnt"].sum()
            counts = _reduce(counts.add(part, fill_value=0).astype("int64"), k)
    return _to_frame(counts, n)


def summarize(mention_df: DataFrame, k: int = COUNTERS, fan_in: int = FAN_IN) -> DataFrame:
    """One Misra-Gries summary of the ``hashtag`` column: ``hashtag, cnt`` rows
    plus one row with a null tag whose ``n`` is the number of mentions."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            counts = _reduce(counts.add(pdf["hashtag"].value_counts(), fill_value=0).astype("int64"), k)
        yield _to_frame(counts, n)

    level = mention_df.select("hashtag").mapInPandas(per_partition, SUMMARY_SCHEMA)
    return merge_summaries(level, k, fan_in)


def merge_summaries(summaries: DataFrame, k: int = COUNTERS, fan_in: int = FAN_IN,
                    partitions: int | None = None) -> DataFrame:
    """Merge summaries (one per partition) into one, fan_in at a time.

    Pass ``partitions`` where it is known: asking Spark for it runs the shuffles before it.
    """
    groups = partitions or summaries.rdd.getNumPartitions()
    level = summaries.withColumn("g", F.spark_partition_id().cast("bigint"))
    while True:
        groups = max(1, -(-groups // fan_in))
        level = (level.withColumn("g", F.floor(F.col("g") / fan_in))
                      .groupBy("g").applyInPandas(_merge_group(k), SUMMARY_SCHEMA + ", g long"))
        if groups == 1:
            return level.select("hashtag", "cnt", "n")


def _merge_group(k: int):
    def merge(key, pdf):
        return _merge_frames([pdf], k).assign(g=int(key[0]))
    return merge


def estimates(summary: DataFrame) -> DataFrame:
    """``hashtag, est`` from a summary, and the mention count as a column ``n_mentions``."""
    n = summary.agg(F.sum("n")).scalar()
    return summary.where(F.col("hashtag").isNotNull()).select("hashtag", F.col("cnt").alias("est"),
                                                               n.alias("n_mentions"))


def heavy_hitters(summary: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Tags with at least ``share`` of all mentions, with estimated counts.

    A tag is listed when its estimate reaches (share - slack) N: every tag at
    ``share`` N or more is listed, none below (share - slack) N is.
    """
    est = estimates(summary)
    return est.where(F.col("est") >= F.lit(share - slack) * F.col("n_mentions")).select("hashtag", "est")


def approx_top(summary: DataFrame, k: int = 10) -> DataFrame:
    """``rank, hashtag, est``: the k largest estimates, ties by tag."""
    order = [F.desc("est"), F.asc("hashtag")]
    best = estimates(summary).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "hashtag", "est")


def approx_distinct_tags(mention_df: DataFrame, rsd: float = GLOBAL_RSD) -> DataFrame:
    return mention_df.agg(F.approx_count_distinct("hashtag", rsd).cast("bigint").alias("est_distinct"),
                          F.count(F.lit(1)).alias("mentions"))


def approx_posters(mention_df: DataFrame, rsd: float = PER_TAG_RSD) -> DataFrame:
    return mention_df.groupBy("hashtag").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("est_posters"),
        F.count(F.lit(1)).alias("mentions"))
