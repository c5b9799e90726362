"""Streaming readers with declared schemas; they infer nothing."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of one table landed in ``path`` as a replayable stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a trigger.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def relay_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay lines: ``stream_id, batch_id, line_no, value``."""
    return table_stream(spark, "relay_lines", path, max_files_per_trigger)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines: ``conn_id, seq, received_at, line``."""
    return table_stream(spark, "feed_lines", path, max_files_per_trigger)


def posts_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, "posts", path, max_files_per_trigger)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Start a query under one session setting, which is restored after."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    The count is fixed by a query's first checkpoint, so it is chosen when
    the query first starts; the session's own setting is restored after.
    """
    if not n:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(n))):
        yield
