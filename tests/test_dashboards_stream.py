from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import filters as FL
from tagpulse.sources.tables import read_table
from tagpulse.streaming import dashboards as DB
from tests.test_filter_reports import _python_board_keeps


def _updates_by_hand(boards, posts):
    by_batch = defaultdict(list)
    for batch_id, *post in posts:
        by_batch[batch_id].append(post)
    for b in boards:
        totals, shown = Counter(), []
        for batch_id in sorted(by_batch):
            for p in by_batch[batch_id]:
                if p[3] is not None and _python_board_keeps(b, p):
                    totals.update(x for x in p[3].replace("\r", " ").replace("\n", " ").split(" ") if "#" in x)
            board = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[: b["top_k"]]
            if board != shown:
                yield b["board_id"], batch_id, tuple(t for t, _ in board), tuple(n for _, n in board)
            shown = board


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_updates_match_brute_force(spark, data_root, scratch, scale):
    base = f"{data_root}/{scale}"
    rules, posts = read_table(spark, base, "track_rules"), read_table(spark, base, "posts")
    boards = [r.asDict() for r in FL.parse_track_rules(rules).collect()]
    rows = [tuple(r) for r in posts.select("batch_id", "lang", "lon", "lat", "text").collect()]
    sent = []

    def send(board_id, body):
        sent.append(board_id)
        raise ConnectionError("made-up outage")

    middle = posts.approxQuantile("batch_id", [0.5], 0)[0]
    step = DB.Dashboards(spark, scratch, rules, send)
    # The batch in the middle comes in two parts, and the second epoch is tried twice.
    in_first = (F.col("batch_id") < middle) | ((F.col("batch_id") == middle) & (F.col("post_id") % 2 == 0))
    step(posts.where(in_first), 0)
    sent.clear()
    step(posts.where(~in_first), 1)
    DB.Dashboards(spark, scratch, rules)(posts.where(~in_first), 1)
    DB.publish_newest(spark, rules, scratch)
    got = Counter((r.board_id, r.batch_id, tuple(r.labels), tuple(r.counts)) for r in DB.stored_updates(spark, scratch).collect())
    assert got == Counter(_updates_by_hand(boards, rows))
    assert set(sent) <= {b["board_id"] for b in boards} and sent


def test_late_posts_count_with_the_open_batch(spark, scratch):
    # Rules and posts made up for the test.
    rules = spark.createDataFrame([("x", "track", "#", 2)], "board_id string, param string, value string, top_k long")
    columns = "batch_id long, lang string, lon double, lat double, text string"
    step = DB.Dashboards(spark, scratch, rules)
    for epoch, rows in enumerate([[(0, "#a"), (1, "#b")], [(0, "#b"), (2, "none")], [(3, "#c #c #c")]]):
        step(spark.createDataFrame([(b, None, None, None, text) for b, text in rows], columns), epoch)
    step.close()
    step.close()
    assert sorted((r.batch_id, r.labels, r.counts) for r in DB.stored_updates(spark, scratch).collect()) == [
        (0, ["#a"], [1]), (1, ["#b", "#a"], [2, 1]), (3, ["#c", "#b"], [3, 2])]


def test_only_tags_that_reach_a_full_board_are_ranked(spark, monkeypatch):
    # Totals and counts made up for the test: board x is full, board y has a free place.
    totals = spark.createDataFrame([("x", 2, "#a", 9), ("x", 2, "#b", 5), ("x", 2, "#c", 3), ("y", 2, "#a", 9)], DB.TOTALS)
    counts = spark.createDataFrame([("x", 2, 1, "#c", 1), ("x", 2, 2, "#c", 1), ("x", 2, 3, "#c", 1), ("x", 2, 3, "#d", 4), ("y", 2, 2, "#d", 1)], DB.COUNTS)
    ranked, rank = [], DB.HI.boards_by_batch

    def recorded(changes, *args):
        ranked.extend((r.board_id, r.batch_id, r.hashtag) for r in changes.where(F.col("batch_id") > 0).collect())
        return rank(changes, *args)

    monkeypatch.setattr(DB.HI, "boards_by_batch", recorded)
    updates = DB.board_updates(totals, counts, 2).collect()
    assert sorted(ranked) == [("x", 2, "#c"), ("x", 3, "#c"), ("y", 2, "#d")]
    assert sorted((r.board_id, r.batch_id, r.labels, r.counts) for r in updates) == [
        ("x", 3, ["#a", "#c"], [9, 6]), ("y", 2, ["#a", "#d"], [9, 1])]
