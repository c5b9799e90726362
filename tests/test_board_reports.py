import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import boards as B
from tagpulse.plans import board_reports as BR
from tests import snapshot_oracle as O
from tests.oracle import assert_same, rows_of

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_match_duckdb(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(BR.board_history_compacted(spark, base), BR.BOARD_HISTORY_COMPACTED_SQL, base)


def test_periods_merge_in_parts_and_again(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/stored_boards.parquet")
    whole = B.merge_periods(None, rows)
    middle = rows.approxQuantile("stored_seq", [0.5], 0)[0]
    parts = B.merge_periods(B.merge_periods(None, rows.where(F.col("stored_seq") <= middle)),
                            rows.where(F.col("stored_seq") > middle))
    assert Counter(rows_of(parts)) == Counter(rows_of(whole))
    assert Counter(rows_of(B.merge_periods(whole, rows))) == Counter(rows_of(whole))


def test_a_board_that_returns_starts_a_new_period(spark):
    # Boards made up for the test.
    rows = [(1, "x", 0, ["#a"], [1]), (2, "x", 1, ["#a"], [1]), (3, "x", 2, [], []), (4, "x", 3, ["#a"], [1]),
            (5, "y", 3, None, None), (6, "y", 4, None, None)]
    stored = spark.createDataFrame(rows, "stored_seq long, board_id string, batch_id long, labels array<string>, counts array<long>")
    got = sorted((r.board_id, r.first_seq, r.last_seq) for r in B.merge_periods(None, stored).collect())
    assert got == [("x", 1, 2), ("x", 3, 3), ("x", 4, 4), ("y", 5, 6)]
    assert B.merge_periods(None, stored.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_push_lag_matches_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    updates = []
    for r in spark.read.parquet(f"{base}/snapshot_log.parquet").withColumn("us", F.unix_micros("logged_at")).collect():
        labels, counts, status = O.decode(r.kind, r.body)
        if r.kind == "update" and status == "ok" and r.batch_id is not None:
            updates.append((r.board_id, labels, counts, r.batch_id, r.seq, r.us))
    expected, before = Counter(), {}
    for r in spark.read.parquet(f"{base}/stored_boards.parquet").orderBy("stored_seq").collect():
        if before.get(r.board_id) != (r.labels, r.counts):
            shown = [u for u in updates if u[:3] == (r.board_id, r.labels, r.counts) and u[3] >= r.batch_id]
            first = min(shown, key=lambda u: u[4], default=None)
            lag = None if first is None else (first[5] - int(EPOCH.timestamp()) * 10**6) // 2_000_000 - r.batch_id
            expected[(r.stored_seq, r.board_id, r.batch_id, first and first[4], lag)] += 1
        before[r.board_id] = (r.labels, r.counts)
    assert Counter(rows_of(BR.board_push_lag(spark, base))) == expected
