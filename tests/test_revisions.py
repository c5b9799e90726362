"""Boards per micro-batch must not depend on how lines fall into triggers."""

import json
import random
from collections import Counter

import pytest

from tagpulse.streaming import revisions as RV
from tagpulse.streaming.relay_job import relay_lines_dir, start_relay
from tagpulse.streaming.store import EpochStore

NOW = {"availableNow": True}
SCHEMA = "stream_id long, batch_id long, line_no long, value string"


def made_up_lines():
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"#t{i}" for i in range(8)] + ["word", "a#b"], k=rng.randrange(4))) for _ in range(120)]
    return [(i % 3, rng.randrange(0, 40, 2), i, text) for i, text in enumerate(texts)] + [(0, None, 999, "#t1")]


def expected_boards(lines, k):
    totals, rows = Counter(), set()
    for batch in sorted({x[1] for x in lines if x[1] is not None}):
        totals.update(w for x in lines if x[1] == batch for w in x[3].split(" ") if "#" in w)
        rows |= {(batch, i + 1, *x) for i, x in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:k])}
    return rows


@pytest.mark.parametrize("order", ["one trigger", "by stream", "newest first"])
def test_any_grouping_gives_the_same_boards(spark, scratch, order):
    lines = made_up_lines()
    parts = {"one trigger": [lines], "by stream": [[x for x in lines if x[0] == i] for i in range(3)],
             "newest first": [[x for x in lines if x[1] is None or x[1] >= 26], [x for x in lines if x[1] is not None and x[1] < 26]]}[order]
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        RV.start_revised(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", 3, NOW).awaitTermination()
    assert {tuple(r) for r in RV.boards(spark, f"{scratch}/out").collect()} == expected_boards(lines, 3)


def test_published_lines_appear_once(spark, scratch):
    """A second attempt at an epoch leaves the files of the first one, which a stream may have read."""
    store, path = EpochStore(spark, scratch), f"{relay_lines_dir(scratch)}/epoch=0"
    for attempt in range(2):
        store.publish(path, spark.createDataFrame([(1, 1, 1, f"#try{attempt}")], SCHEMA))
    assert [r.value for r in spark.read.parquet(path).collect()] == ["#try0"]


def test_relay_and_boards_over_connections_in_turn(spark, scratch):
    feed = [(conn, seq, seq * 2, json.dumps({"text": f"#c{conn} #s{seq}"}).encode()) for conn in (1, 2) for seq in range(1, 5)]
    for conn in (1, 2):
        part = spark.createDataFrame([x for x in feed if x[0] == conn], "conn_id long, seq long, at long, line binary")
        part.selectExpr("conn_id", "seq", "timestamp_seconds(at) received_at", "line").write.mode("append").parquet(f"{scratch}/feed")
        start_relay(spark, f"{scratch}/feed", f"{scratch}/relay", f"{scratch}/c1", NOW, origin_micros=0).awaitTermination()
        RV.start_revised(spark, relay_lines_dir(f"{scratch}/relay"), f"{scratch}/top", f"{scratch}/c2", 2, NOW).awaitTermination()
    found = {tuple(r) for r in RV.boards(spark, f"{scratch}/top").collect()}
    assert found == {(1, 1, "#s1", 2), (1, 2, "#c1", 1)} | {(b, r, f"#c{r}", b) for b in range(2, 5) for r in (1, 2)}
