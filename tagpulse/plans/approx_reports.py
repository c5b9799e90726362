"""Approximate hashtag statistics over ``posts``, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import hashtags as H
from tagpulse.operators import sketches as SK
from tagpulse.sources.tables import read_table


def _mentions(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return H.mentions(read_table(spark, base_dir, "posts"), keep=keep)


def approx_distinct_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tags (HyperLogLog++) and exact mentions."""
    return SK.approx_distinct_tags(_mentions(spark, base_dir))


def approx_distinct_posters_per_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag: estimated distinct authors and exact mentions."""
    return SK.approx_posters(_mentions(spark, base_dir, keep=("user_id",)))


def approx_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags holding at least one percent of all mentions, with estimated counts."""
    return SK.heavy_hitters(SK.summarize(_mentions(spark, base_dir)))


def approx_top_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The approximate top ten with estimated counts."""
    return SK.approx_top(SK.summarize(_mentions(spark, base_dir)), k)
