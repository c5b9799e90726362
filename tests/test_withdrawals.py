from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagpulse.sources.tables import POSTS, read_table
from tagpulse.streaming import withdrawals as W
from tagpulse.streaming.store import EpochStore


def _by_hand(posts, notices, k=10):
    arrivals, withdrawn = defaultdict(list), defaultdict(set)
    for post_id, batch, text in posts:
        arrivals[batch].append((post_id, [x for x in (text or "").replace("\r", " ").replace("\n", " ").split(" ") if "#" in x]))
    for post_id, batch in notices:
        withdrawn[batch].add(post_id)
    totals, held, gone = Counter(), defaultdict(list), set()
    for batch in sorted({*arrivals, *withdrawn}):
        for post_id in withdrawn[batch]:
            gone.add(post_id)
            totals.subtract(held.pop(post_id, []))
        for post_id, tags in arrivals.get(batch, []):
            if post_id not in gone:
                held[post_id] += tags
                totals.update(tags)
        if batch in arrivals:
            best = sorted(((t, n) for t, n in totals.items() if n), key=lambda x: (-x[1], x[0].encode()))[:k]
            yield from ((batch, i + 1, t, n) for i, (t, n) in enumerate(best))


@pytest.mark.parametrize("scale,cuts", [("sf0.001", [0.5]), ("odd", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])])
def test_boards_and_posts_match_brute_force(spark, data_root, scratch, scale, cuts):
    """The notices are made up: every third post is withdrawn, some before they arrive, and each notice comes twice."""
    posts = read_table(spark, f"{data_root}/{scale}", "posts")
    notices = posts.where("post_id % 3 = 0").groupBy("post_id").agg((F.min("batch_id") + F.pmod(F.xxhash64("post_id"), F.lit(900)) - 200).alias("batch_id"))
    notices = notices.unionByName(notices.withColumn("batch_id", F.col("batch_id") + 40))
    edges = [-10_000, *posts.approxQuantile("batch_id", cuts, 0), 10_000_000]
    store = EpochStore(spark, scratch)
    for epoch, (low, high) in enumerate(zip(edges, edges[1:])):
        part = (F.col("batch_id") > low) & (F.col("batch_id") <= high)
        for _ in range(2 if epoch == 1 else 1):  # the second epoch is tried twice
            W.add_rows(store, posts.where(part), notices.where(part), epoch)
    rows = [tuple(x) for x in posts.select("post_id", "batch_id", "text").collect()]
    assert sorted(map(tuple, W.boards(spark, scratch).collect())) == sorted(_by_hand(rows, map(tuple, notices.collect())))
    kept = Counter(x.post_id for x in W.accepted_posts(spark, scratch).select("post_id").collect())
    assert kept == Counter(x[0] for x in rows if x[0] % 3)


def test_nothing_left_to_rank(spark, scratch):
    row = (1, None, None, 5, None, None, None, None, "#a #a")
    store = EpochStore(spark, scratch)
    none = spark.createDataFrame([], W.NOTICES)
    W.add_rows(store, spark.createDataFrame([], POSTS), none, 0)
    W.add_rows(store, spark.createDataFrame([row, row], POSTS), none, 1)
    W.add_rows(store, spark.createDataFrame([(2, *row[1:3], 7, *row[4:8], None)], POSTS), spark.createDataFrame([(1, 6)], W.NOTICES), 2)
    assert [tuple(x) for x in W.boards(spark, scratch).collect()] == [(5, 1, "#a", 4)]


def test_joins_with_notices_send_tags_instead_of_texts(spark):
    posts = spark.createDataFrame([(1, 5, "long text #a\n#b #a"), (2, 5, "none"), (3, 6, None)], "post_id long, batch_id long, text string")
    assert [tuple(x) for x in W._tagged(posts).collect()] == [(1, 5, ["#a", "#b", "#a"])]


def test_totals_are_read_once_for_all_their_uses(spark, scratch):
    spark.createDataFrame([("#a", 3), ("#b", 2), ("#c", 1)], W.TOTALS).write.parquet(f"{scratch}/totals")
    changes = spark.createDataFrame([(5, "#c", 4), (5, None, 0)], W.CHANGES)
    ranked = W.ranked(changes, W._add_totals(spark.read.schema(W.TOTALS).parquet(f"{scratch}/totals")), 2)
    assert sorted(map(tuple, ranked.collect())) == [(5, 1, "#c", 5), (5, 2, "#a", 3)]
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
