import pytest

from tagpulse.plans import relay_reports as RR
from tests.oracle import assert_same

CASES = [
    (RR.stream_totals, RR.STREAM_TOTALS_SQL),
    (RR.changed_totals_by_batch, RR.CHANGED_TOTALS_SQL),
    (RR.trending_top, RR.TRENDING_TOP_SQL),
    (RR.stream_top, RR.STREAM_TOP_SQL),
    (RR.trending_velocity, RR.TRENDING_VELOCITY_SQL),
    (RR.batch_progress, RR.BATCH_PROGRESS_SQL),
    (RR.recovered_totals, RR.RECOVERED_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, query, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), sql, base)
