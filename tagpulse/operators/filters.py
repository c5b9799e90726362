"""Feed filters: language, bounding box and tracked terms, alone or combined.

Rules:
  language  ``lang`` equals one of the languages exactly (case-sensitive, untrimmed)
  box       ``lon`` in [west, east] and ``lat`` in [south, north], edges included
  track     ``text`` contains one of the terms as a literal, case-sensitive substring
A null field fails only its own test.  Absent settings drop out.  ``any``
keeps language AND (box OR track); ``all`` keeps every present test; with no
test at all every row is kept.

Per-dashboard settings come from a ``track_rules`` table; see
``parse_track_rules`` and ``board_matches``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed settings of the original job: language en, box -130,-20,100,50, term '#'.
DEFAULT_LANGUAGES = ("en",)
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
DEFAULT_TERMS = ("#",)

# Boards broadcast at once; more boards are matched group by group.
BOARDS_AT_ONCE = 10_000


def language(langs: Sequence[str], lang_col: str = "lang") -> Column:
    return F.coalesce(F.col(lang_col).isin(*langs), F.lit(False))


def bbox(west: float, south: float, east: float, north: float,
         lon_col: str = "lon", lat_col: str = "lat") -> Column:
    inside = F.col(lon_col).between(west, east) & F.col(lat_col).between(south, north)
    return F.coalesce(inside, F.lit(False))


def track(terms: Sequence[str], text_col: str = "text") -> Column:
    test = F.lit(False)
    for term in terms:
        test = test | F.coalesce(F.col(text_col).contains(term), F.lit(False))
    return test


def combine(lang_test: Column | None, box_test: Column | None, track_test: Column | None,
            mode: str = "any") -> Column:
    """Combine the present tests: ``any`` is language AND (box OR track)."""
    if mode == "all":
        present = [t for t in (lang_test, box_test, track_test) if t is not None]
        out = F.lit(True)
        for t in present:
            out = out & t
        return out
    either = None
    if box_test is not None and track_test is not None:
        either = box_test | track_test
    else:
        either = box_test if box_test is not None else track_test
    if lang_test is None:
        return either if either is not None else F.lit(True)
    return lang_test if either is None else lang_test & either


def spec(langs: Sequence[str] | None = DEFAULT_LANGUAGES, box: Sequence[float] | None = DEFAULT_BOX,
         terms: Sequence[str] | None = DEFAULT_TERMS, mode: str = "any") -> Column:
    return combine(language(langs) if langs else None,
                   bbox(*box) if box else None,
                   track(terms) if terms else None, mode)


def default_spec() -> Column:
    return spec()


def all_and_spec() -> Column:
    return spec(mode="all")


# ---------------------------------------------------------------- boards

def parse_track_rules(rules: DataFrame) -> DataFrame:
    """One clean filter definition per board.

    ``board_id, langs, west, south, east, north, terms, combine, top_k``.  Names
    are trimmed and case-insensitive; list values split at commas, items are
    trimmed, empty items dropped, repeats add up; lists are distinct and
    sorted; ``locations`` is west,south,east,north; ``combine`` defaults to any.
    """
    name = F.lower(F.trim(F.col("param")))
    items = F.filter(F.transform(F.split(F.col("value"), ",", -1), lambda x: F.trim(x)), lambda x: x != "")
    rows = rules.select("board_id", name.alias("name"), "value", "top_k", items.alias("items"))

    def listed(param: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("name") == param, F.col("items"))))))

    parsed = rows.groupBy("board_id").agg(
        listed("language").alias("langs"),
        F.min(F.when(F.col("name") == "locations", F.col("value"))).alias("locations"),
        listed("track").alias("terms"),
        F.min(F.when(F.col("name") == "combine", F.lower(F.trim(F.col("value"))))).alias("combine"),
        F.max("top_k").alias("top_k"),
    )
    corners = F.transform(F.split(F.col("locations"), ",", -1), lambda x: F.trim(x))
    four = F.size(corners) == 4

    def corner(i: int) -> Column:
        return F.when(four, corners[i].try_cast("double"))

    return parsed.select(
        "board_id", "langs",
        corner(0).alias("west"), corner(1).alias("south"), corner(2).alias("east"), corner(3).alias("north"),
        "terms", F.coalesce(F.col("combine"), F.lit("any")).alias("combine"), "top_k")


def _board_test(posts_lang: Column, lon: Column, lat: Column, text: Column) -> Column:
    """The board's filter as a join condition between a post and a board row."""
    has_lang = F.size("langs") > 0
    has_box = F.col("west").isNotNull() & F.col("south").isNotNull() & F.col("east").isNotNull() & F.col("north").isNotNull()
    has_track = F.size("terms") > 0
    lang_ok = F.coalesce(F.array_contains("langs", posts_lang), F.lit(False))
    box_ok = F.coalesce(lon.between(F.col("west"), F.col("east")) & lat.between(F.col("south"), F.col("north")), F.lit(False))
    track_ok = F.coalesce(F.exists("terms", lambda t: text.contains(t)), F.lit(False))
    lang_t = ~has_lang | lang_ok
    all_mode = lang_t & (~has_box | box_ok) & (~has_track | track_ok)
    either = F.when(has_box & has_track, box_ok | track_ok).when(has_box, box_ok).when(has_track, track_ok).otherwise(F.lit(True))
    any_mode = lang_t & either
    return F.when(F.col("combine") == "all", all_mode).otherwise(any_mode)


def load_boards(boards: DataFrame) -> tuple[list[DataFrame], int]:
    """Parsed boards as small local tables of at most ``BOARDS_AT_ONCE`` rows, and their largest ``top_k``."""
    spark, groups, rows, largest = boards.sparkSession, [], [], 0
    for row in boards.toLocalIterator():
        rows.append(row)
        largest = max(largest, row["top_k"] or 0)
        if len(rows) == BOARDS_AT_ONCE:
            groups.append(spark.createDataFrame(rows, boards.schema))
            rows = []
    if rows or not groups:
        groups.append(spark.createDataFrame(rows, boards.schema))
    return groups, largest


def board_matches(posts: DataFrame, groups: Sequence[DataFrame], keep: Sequence[str]) -> DataFrame:
    """Pairs of (post, board) for all groups of boards that ``load_boards`` returns."""
    return reduce(DataFrame.unionByName, (_group_matches(posts, boards, keep) for boards in groups))


def _group_matches(posts: DataFrame, boards: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pairs of (post, board) where the board's settings keep the post.

    Boards that test the language join
    on it, so a post meets only the boards of its own language; boards
    without a language test are few and meet every post.  Both board sides
    are broadcast, so the posts are never shuffled for this join, however hot
    a language is.
    """
    p = posts.select(*keep, F.col("lang").alias("_lang"), F.col("lon").alias("_lon"),
                     F.col("lat").alias("_lat"), F.col("text").alias("_text"))
    test = _board_test(F.col("_lang"), F.col("_lon"), F.col("_lat"), F.col("_text"))
    by_lang = boards.where(F.size("langs") > 0).select("*", F.explode("langs").alias("_board_lang"))
    with_lang = p.join(F.broadcast(by_lang), p["_lang"] == by_lang["_board_lang"]).where(test)
    open_boards = boards.where(F.size("langs") == 0)
    without_lang = p.join(F.broadcast(open_boards), test)
    cols = [*keep, "_text", "board_id", "top_k"]
    return with_lang.select(*cols).unionByName(without_lang.select(*cols)).withColumnRenamed("_text", "text")
