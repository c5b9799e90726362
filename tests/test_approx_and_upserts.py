import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import history as HI
from tagpulse.operators import sketches as SK
from tagpulse.operators import upserts as U
from tagpulse.plans import approx_reports as AR
from tagpulse.plans import upsert_reports as UR
from tests import feed_oracle
from tests.oracle import assert_same, norm, rows_of


def _true_counts(spark, base):
    m = H.mentions(spark.read.parquet(f"{base}/posts.parquet"), keep=("user_id",))
    return {r[0]: r[1] for r in m.groupBy("hashtag").count().collect()}, m


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    truth, m = _true_counts(spark, base)
    row = AR.approx_distinct_hashtags(spark, base).first()
    assert abs(row.est_distinct - len(truth)) <= 0.02 * len(truth)
    assert row.mentions == sum(truth.values())
    posters = {r[0]: r[1] for r in m.groupBy("hashtag").agg(F.count_distinct("user_id")).collect()}
    for r in AR.approx_distinct_posters_per_hashtag(spark, base).collect():
        p = posters[r.hashtag]
        assert r.mentions == truth[r.hashtag]
        assert abs(r.est_posters - p) <= (2 if p < 40 else 0.05 * p)


def test_misra_gries_bounds_with_small_summaries(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth, m = _true_counts(spark, base)
    n = sum(truth.values())
    for k in (20, 200):
        summary = SK.summarize(m.repartition(13), k=k, fan_in=3)
        est = {r.hashtag: r.est for r in SK.estimates(summary).collect()}
        assert SK.estimates(summary).first().n_mentions == n
        for tag, c in truth.items():
            assert est.get(tag, 0) <= c
            assert c - est.get(tag, 0) <= n / (k + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_and_top(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    truth, _ = _true_counts(spark, base)
    n = sum(truth.values())
    hh = {r.hashtag: r.est for r in AR.approx_heavy_hitters(spark, base).collect()}
    for tag, c in truth.items():
        if c >= 0.01 * n:
            assert tag in hh
        if c < 0.009 * n:
            assert tag not in hh
    for tag, e in hh.items():
        assert abs(e - truth[tag]) <= 0.001 * n
    top = AR.approx_top_hashtags(spark, base).collect()
    c10 = sorted(truth.values(), reverse=True)[9]
    listed = {r.hashtag for r in top}
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for tag, c in truth.items():
        if c > c10 + 0.002 * n:
            assert tag in listed
    for r in top:
        assert truth[r.hashtag] >= c10 - 0.002 * n
        assert abs(r.est - truth[r.hashtag]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upserts_match_duckdb(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(UR.posts_upsert(spark, base), UR.POSTS_UPSERT_SQL, base)
    assert_same(UR.totals_upsert(spark, base), UR.TOTALS_UPSERT_SQL, base)


def test_posts_merge_is_idempotent(spark, data_root):
    posts = spark.read.parquet(f"{data_root}/odd/posts.parquet")
    once = U.merge_deliveries(None, posts)
    part = posts.where(F.col("batch_id") % 3 == 0)
    again = U.merge_deliveries(U.merge_deliveries(once, posts), part)
    assert Counter(rows_of(U.posts_table(again))) == Counter(rows_of(U.posts_table(once)))


def test_totals_merge_per_batch_with_retries(spark, data_root):
    base = f"{data_root}/sf0.001"
    prior = spark.read.parquet(f"{base}/prior_totals.parquet")
    counts = HI.batch_counts(H.mentions(spark.read.parquet(f"{base}/posts.parquet"), keep=("batch_id",))).persist()
    batches = sorted(r[0] for r in counts.select("batch_id").distinct().collect())
    chunks = [batches[i:i + 150] for i in range(0, len(batches), 150)]
    table = U.start_totals(prior)
    for chunk in chunks:
        part = counts.where(F.col("batch_id").isin(chunk))
        table = U.merge_totals(table, part)
        table = U.merge_totals(table, part)  # a retried micro-batch
        table = spark.createDataFrame(table.collect(), table.schema)
    once = U.merge_totals(U.start_totals(prior), counts)
    assert Counter(rows_of(table)) == Counter(rows_of(once))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_merged_into_posts(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = [tuple(norm(x) for x in r) for r in spark.read.parquet(f"{base}/posts.parquet").select(*U.POST_COLUMNS).collect()]
    for r in spark.read.parquet(f"{base}/feed_lines.parquet").collect():
        outcome, value = feed_oracle.classify(bytes(r.line))
        if outcome != "accepted" or feed_oracle.post_fields(value)[0] is None:
            continue
        post_id, ts, user_id, lang, lon, lat, text = feed_oracle.post_fields(value)
        at = norm(r.received_at)
        batch = (at - dt.datetime(2026, 3, 2)) // dt.timedelta(seconds=2)
        rows.append((post_id, ts, at, batch, user_id, lang, norm(lon), norm(lat), text))
    order = [U.POST_COLUMNS.index(c) for c in U.MERGE_ORDER]

    def place(row):
        fields = (row[i].encode() if isinstance(row[i], str) else row[i] for i in order)
        return tuple((f is not None, f) if f is not None else (False,) for f in fields)
    best = {}
    for row in rows:
        if row[0] not in best or place(row) < place(best[row[0]]):
            best[row[0]] = row
    assert Counter(rows_of(UR.feed_into_posts(spark, base))) == Counter(best.values())
