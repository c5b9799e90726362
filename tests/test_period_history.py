import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import periods as P
from tagpulse.plans.trend_reports import PERIODS_SQL, period_top_hashtags
from tagpulse.sources.tables import POSTS, read_table
from tagpulse.streaming import period_history as PH
from tagpulse.streaming.store import EpochStore
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_period_however_posts_arrive(spark, data_root, scratch, scale):
    """Posts come in eleven epochs by id, so each brings late ones; two epochs are tried twice."""
    base = f"{data_root}/{scale}"
    posts, store = read_table(spark, base, "posts"), EpochStore(spark, scratch)
    for epoch in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8, 9, 10]:
        PH.add_posts(store, posts.where(F.col("post_id") % 11 == epoch), epoch)
    assert_same(PH.top_of_every_period(spark, scratch), PERIODS_SQL, base)
    assert_same(period_top_hashtags(spark, base), PERIODS_SQL, base)


def test_long_periods_and_few_tags(spark):
    """Periods of any length up to years, on both sides of 1970, with ties and with fewer tags than asked for."""
    rng = random.Random(3)
    quarters = [*range(-20, 90), *(rng.randrange(-600_000, 600_000) for _ in range(80))]
    counts = Counter((q, f"#{min(rng.randrange(1, 30), rng.randrange(1, 30))}") for q in quarters for _ in range(rng.randrange(1, 6)))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, epoch + dt.timedelta(minutes=15 * q, seconds=rng.choice([0, 899])), None, None, None, None, None, None, " ".join([tag] * n))
            for i, ((q, tag), n) in enumerate(counts.items())]
    rows += [(0, None, *[None] * 6, "#undated"), (0, epoch, *[None] * 7)]
    history = P.block_counts(spark.createDataFrame(rows, POSTS))
    asked = {tuple(sorted((rng.choice(quarters) + rng.randrange(3), rng.choice(quarters)))) for _ in range(60)} | {(5, 5), (-700_000, 700_000)}
    got = defaultdict(list)
    periods = spark.createDataFrame(sorted(asked), "first long, last long")
    blocks = P.period_blocks(periods).groupBy("first", "last").agg(F.sum(F.pow(F.lit(8), "level")).alias("n"), F.count("*").alias("blocks"))
    assert all(x.n == x.last - x.first + 1 and x.blocks <= 14 * P.LEVELS for x in blocks.collect())
    for x in P.top_of_periods(history, periods, 4).orderBy("rank").collect():
        start, end = (int(t.astimezone(dt.timezone.utc).timestamp()) // 900 for t in (x.period_start, x.period_end))
        got[start, end - 1].append((x.hashtag, x.hashtag_count))
    for first, last in asked:
        totals = Counter()
        for (q, tag), n in counts.items():
            if first <= q <= last:
                totals[tag] += n
        assert got[first, last] == sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:4]


def test_no_posts(spark, scratch):
    assert PH.top_of_every_period(spark, scratch).count() == 0
    PH.add_posts(EpochStore(spark, scratch), spark.createDataFrame([], POSTS), 0)
    assert PH.top_of_every_period(spark, scratch).count() == 0
