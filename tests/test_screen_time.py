import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagpulse.sources.tables import SNAPSHOT_LOG, read_table
from tagpulse.streaming import screen_time as SC
from tagpulse.streaming.store import EpochStore
from tests.snapshot_oracle import decode


def _by_hand(log):
    """Replay each board's distinct rows in order of seq."""
    rows = sorted({tuple(x) for x in log.select("board_id", "seq", F.unix_micros("logged_at"), "kind", "body").collect()}, key=lambda x: (x[0], x[1]))
    end, shown, times = max((x[2] for x in rows), default=0), [], Counter()
    for i, (board, _, at, kind, body) in enumerate(rows):
        if i == 0 or rows[i - 1][0] != board:
            shown = []
        labels, _, status = decode(kind, body)
        if kind == "reset":
            shown = []
        elif status == "ok":
            shown = labels
        until = rows[i + 1][2] if i + 1 < len(rows) and rows[i + 1][0] == board else end
        for tag in set(shown):
            times[board, tag] += max(0, until - at)
    return dict(times)


def _stored(spark, out):
    rows = SC.stored_screen_time(spark, out).collect()
    assert len({x[:2] for x in rows}) == len(rows)
    return {(x.board_id, x.hashtag): x.shown_micros for x in rows}


@pytest.mark.parametrize("scale,chunk_bits", [("odd", 38), ("sf0.01", 34), ("sf0.01", 62)])
def test_times_do_not_depend_on_arrival(spark, data_root, scratch, scale, chunk_bits):
    log, store = read_table(spark, f"{data_root}/{scale}", "snapshot_log"), EpochStore(spark, scratch)
    for epoch in (0, 1, 1, 2):  # the second epoch is tried twice
        SC.add_rows(store, log.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == epoch), epoch, chunk_bits)
    SC.add_rows(store, log, 3, chunk_bits)  # everything is delivered again
    assert _stored(spark, scratch) == _by_hand(log)


def test_made_up_log(spark, scratch):
    """Times that run backwards, lists with a tag twice, bodies that are no lists, and boards of one row; made up for this test."""
    rng = random.Random(8)
    bodies = [None, "", "label=['%23a','%23b']&data=[2,1]", "label=['%23a','%23a']&data=[2,1]", "label=['%23c']&data=[1,2]", "label=[]&data=[]", "label=['%23c']&data=[3]"]
    rows = [(f"b{min(rng.randrange(6), rng.randrange(6))}", seq, seq * 10 + rng.choice([0, 0, 35]), 1, rng.choice(["update"] * 5 + ["reset"]), rng.choice(bodies)) for seq in range(120)]
    log = spark.createDataFrame(rows, "board_id string, seq long, at long, batch_id long, kind string, body string").withColumn("logged_at", F.timestamp_micros("at")).select(*SNAPSHOT_LOG.names)
    store = EpochStore(spark, scratch)
    arrived = []
    for epoch, part in enumerate([2, 0, 3, 1]):
        arrived.append(part)
        SC.add_rows(store, log.where(F.col("seq") % 4 == part), epoch, chunk_bits=3)
        assert _stored(spark, scratch) == _by_hand(log.where((F.col("seq") % 4).isin(arrived)))


def test_empty_log(spark, scratch):
    assert _stored(spark, scratch) == {}
    SC.add_rows(EpochStore(spark, scratch), spark.createDataFrame([], SNAPSHOT_LOG), 0)
    assert _stored(spark, scratch) == {}
