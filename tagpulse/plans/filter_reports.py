"""Feed-filter selections over ``posts`` and per-dashboard filters from ``track_rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import pieces
from tagpulse.operators import filters as FL
from tagpulse.operators import hashtags as H
from tagpulse.sources.tables import read_table, spread


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def filter_language(spark: SparkSession, base_dir: str, langs=FL.DEFAULT_LANGUAGES) -> DataFrame:
    """Posts whose language is one of ``langs`` exactly."""
    return _posts(spark, base_dir).where(FL.language(langs))


def filter_bbox(spark: SparkSession, base_dir: str, box=FL.DEFAULT_BOX) -> DataFrame:
    """Posts whose point lies in the box west,south,east,north, edges included."""
    return _posts(spark, base_dir).where(FL.bbox(*box))


def filter_track(spark: SparkSession, base_dir: str, terms=FL.DEFAULT_TERMS) -> DataFrame:
    """Posts whose text contains a tracked term."""
    return _posts(spark, base_dir).where(FL.track(terms))


def filter_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default combination: language AND (box OR term)."""
    return _posts(spark, base_dir).where(FL.default_spec())


def filter_spec_all_and(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict combination: language, box and term all required."""
    return _posts(spark, base_dir).where(FL.all_and_spec())


def track_rules_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean filter definition per dashboard."""
    return FL.parse_track_rules(read_table(spark, base_dir, "track_rules"))


def board_kept_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts kept by each dashboard's settings, repeats counted."""
    boards = track_rules_parsed(spark, base_dir)
    groups, _ = FL.load_boards(boards)
    kept = FL.board_matches(spread(_posts(spark, base_dir)), groups, keep=()).groupBy("board_id").agg(
        F.count(F.lit(1)).alias("kept"))
    return (boards.select("board_id").join(kept, "board_id", "left")
                  .select("board_id", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def board_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dashboard's top_k tags over the posts its settings keep."""
    boards, limit = FL.load_boards(track_rules_parsed(spark, base_dir))
    posts = spread(_posts(spark, base_dir).where(F.col("text").contains("#")))
    matched = FL.board_matches(posts, boards, keep=())
    m = (matched.select("board_id", "top_k", F.explode(pieces("text")).alias("hashtag"))
                .where(F.col("hashtag").contains("#")))
    totals = m.groupBy("board_id", "top_k", "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
    return H.top_k_per(totals, ["board_id"], F.col("top_k"), limit=int(limit)).select(
        "board_id", "rank", "hashtag", "hashtag_count")


_POSTS_COLS = "post_id, ts, received_at, batch_id, user_id, lang, lon, lat, text"

FILTER_LANGUAGE_SQL = f"SELECT {_POSTS_COLS} FROM posts WHERE lang IN ('en')"
FILTER_BBOX_SQL = f"SELECT {_POSTS_COLS} FROM posts WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"
FILTER_TRACK_SQL = f"SELECT {_POSTS_COLS} FROM posts WHERE contains(text, '#')"
FILTER_SPEC_SQL = f"""SELECT {_POSTS_COLS} FROM posts WHERE coalesce(lang = 'en', false) AND
  (coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false) OR coalesce(contains(text, '#'), false))"""
FILTER_SPEC_ALL_AND_SQL = f"""SELECT {_POSTS_COLS} FROM posts WHERE lang = 'en'
  AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50 AND contains(text, '#')"""
