import pytest

from tagpulse.plans import history_reports as HR
from tests.oracle import assert_same

CASES = [
    (HR.totals_by_batch, HR.TOTALS_BY_BATCH_SQL),
    (HR.top_by_batch, HR.TOP_BY_BATCH_SQL),
    (HR.leaderboard_changes, HR.LEADERBOARD_CHANGES_SQL),
    (HR.best_rank_per_hashtag, HR.BEST_RANK_PER_HASHTAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, query, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), sql, base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_windowed_matches_duckdb(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(HR.windowed_trending_stream(spark, base), HR.WINDOWED_TRENDING_SQL, base)
