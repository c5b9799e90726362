import pytest

from tagpulse.plans import hashtag_reports as HR
from tests.oracle import assert_same

CASES = [
    (HR.posts_tokens, HR.TOKENS_SQL),
    (HR.posts_mentions, HR.MENTIONS_SQL),
    (HR.posts_hashtag_counts, HR.HASHTAG_COUNTS_SQL),
    (HR.posts_top_hashtags, HR.TOP_HASHTAGS_SQL),
    (HR.documents_top_hashtags, HR.DOCUMENTS_TOP_HASHTAGS_SQL),
    (HR.hashtag_share_top, HR.HASHTAG_SHARE_TOP_SQL),
    (HR.hashtag_summary, HR.HASHTAG_SUMMARY_SQL),
    (HR.distinct_posters_per_hashtag, HR.DISTINCT_POSTERS_SQL),
    (HR.hashtag_first_seen, HR.HASHTAG_FIRST_SEEN_SQL),
    (HR.hashtag_totals_dedup, HR.HASHTAG_TOTALS_DEDUP_SQL),
    (HR.hashtag_hourly_counts, HR.HASHTAG_HOURLY_COUNTS_SQL),
    (HR.author_tag_spread, HR.AUTHOR_TAG_SPREAD_SQL),
    (HR.rising_hashtags, HR.RISING_HASHTAGS_SQL),
    (HR.related_hashtags, HR.RELATED_HASHTAGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, query, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), sql, base)


def test_view_registered(spark, sf001):
    HR.posts_hashtag_counts(spark, sf001)
    assert spark.sql("SELECT count(*) FROM hashtags").first()[0] > 0
