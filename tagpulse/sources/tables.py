"""Declared schemas of the stored tables and a reader that infers nothing.

Every reader passes its schema explicitly, so Parquet scans prune columns and
push filters down, and a streaming read never has to sample files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("conn_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.BinaryType()),
])

RELAY_LINES = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SNAPSHOT_LOG = T.StructType([
    T.StructField("board_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
])

TRACK_RULES = T.StructType([
    T.StructField("board_id", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("top_k", T.LongType()),
])

PRIOR_TOTALS = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

RELAY_ORIGINS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
])

STORED_BOARDS = T.StructType([
    T.StructField("stored_seq", T.LongType()),
    T.StructField("board_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])

SCHEMAS = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "relay_lines": RELAY_LINES,
    "snapshot_log": SNAPSHOT_LOG,
    "track_rules": TRACK_RULES,
    "prior_totals": PRIOR_TOTALS,
    "relay_origins": RELAY_ORIGINS,
    "stored_boards": STORED_BOARDS,
    "documents": DOCUMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores when it has fewer partitions.

    Small tables often arrive as one file and one row group, which would put
    CPU-heavy per-row work (JSON parsing) on one core.  Inputs that already
    have a partition per core are left alone, so large inputs are never
    shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
