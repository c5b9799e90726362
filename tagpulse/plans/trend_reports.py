"""Reports for choosing and judging tags: what a tracked term would bring in, and when a tag trended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import periods
from tagpulse.operators.history import materialized
from tagpulse.operators.spans import trend_spans
from tagpulse.operators.terms import term_yield
from tagpulse.plans.hashtag_reports import MENTIONS_CTE_SQL
from tagpulse.sources.tables import read_table, spread


def tracked_term_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every saved hashtag as a tracked term, the posts it would bring in and those that mention it."""
    return term_yield(spread(read_table(spark, base_dir, "posts")), read_table(spark, base_dir, "prior_totals").select("hashtag"))


def hashtag_trend_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hashtag, the span of minutes in which it most exceeded its usual share of all mentions."""
    return trend_spans(read_table(spark, base_dir, "posts"))


TERM_YIELD_SQL = """
WITH found AS (
  SELECT hashtag AS term, post_id,
         bool_or(list_contains(string_split(translate(text, chr(13) || chr(10), '  '), ' '), hashtag)) AS mentioned
  FROM prior_totals JOIN posts ON contains(text, hashtag) GROUP BY ALL
)
SELECT hashtag AS term, count(post_id) AS matching_posts, count(*) FILTER (mentioned) AS mentioning_posts
FROM prior_totals LEFT JOIN found ON term = hashtag GROUP BY hashtag
"""

# Every pair of a first and a last minute of each tag.
TREND_SPANS_SQL = MENTIONS_CTE_SQL + """
, own AS (SELECT hashtag, CAST(floor(epoch(ts) / 60) AS BIGINT) AS minute, count(*) AS c FROM m GROUP BY 1, 2),
every AS (SELECT minute, sum(sum(c)) OVER (ORDER BY minute) AS upto, sum(c) AS n FROM own GROUP BY minute),
run AS (SELECT hashtag, minute, c, n, upto, sum(c) OVER (PARTITION BY hashtag ORDER BY minute) AS so_far,
               sum(c) OVER (PARTITION BY hashtag) AS total, (SELECT sum(c) FROM own) AS everything
        FROM own JOIN every USING (minute)),
spans AS (SELECT a.hashtag, a.minute AS first, b.minute AS last, b.so_far - a.so_far + a.c AS c, b.upto - a.upto + a.n AS n,
                 a.total, a.everything
          FROM run a JOIN run b ON a.hashtag = b.hashtag AND a.minute <= b.minute)
SELECT hashtag, to_timestamp(first * 60) AS start_at, to_timestamp(last * 60 + 60) AS end_at, CAST(c AS BIGINT) AS span_count,
       CAST(n AS BIGINT) AS span_mentions, CAST(total AS BIGINT) AS hashtag_count
FROM spans QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY c * everything - total * n DESC, last - first, first) = 1
"""


def period_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten leading tags of every period that begins and ends with a quarter-hour that holds a mention."""
    history = materialized(periods.block_counts(read_table(spark, base_dir, "posts")))
    return periods.top_of_periods(history, periods.every_period(history))


PERIODS_SQL = """
WITH pieces AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS q, unnest(string_split(translate(text, chr(13) || chr(10), '  '), ' ')) AS hashtag
                FROM posts WHERE text IS NOT NULL),
counts AS (SELECT q, hashtag, count(*) AS n FROM pieces WHERE contains(hashtag, '#') GROUP BY ALL),
quarters AS (SELECT DISTINCT q FROM counts),
totals AS (SELECT a.q AS first, b.q AS last, hashtag, sum(n)::BIGINT AS hashtag_count
           FROM quarters a JOIN quarters b ON a.q <= b.q JOIN counts c ON c.q BETWEEN a.q AND b.q GROUP BY ALL)
SELECT first AS period_start, last + INTERVAL 15 MINUTE AS period_end,
       row_number() OVER (PARTITION BY first, last ORDER BY hashtag_count DESC, hashtag)::INT AS rank, hashtag, hashtag_count
FROM totals QUALIFY rank <= 10
"""
