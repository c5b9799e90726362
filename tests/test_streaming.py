"""Streaming jobs on small made-up inputs, one landed file per micro-batch."""

import glob
import os
import time


from tagpulse.streaming import jobs as J
from tagpulse.streaming import relay_job as RJ

NOW = {"availableNow": True}


def _land(spark, rows, schema, dest, index):
    tmp = f"{dest}-stage-{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    os.makedirs(dest, exist_ok=True)
    for path in glob.glob(f"{tmp}/part-*.parquet"):
        target = f"{dest}/f{index:04d}.parquet"
        os.rename(path, target)
        stamp = time.time() - 10_000 + index
        os.utime(target, (stamp, stamp))


RELAY = "stream_id long, batch_id long, line_no long, value string"


def test_totals_seeded_and_restarted(spark, scratch):
    landing, out, ckpt, seed = (f"{scratch}/{n}" for n in ("in", "out", "ckpt", "seed"))
    prior = spark.createDataFrame([("#a", 10, None), ("#z", 1, None)], "hashtag string, hashtag_count long, saved_at timestamp")
    J.write_seed(prior, seed)
    J.write_seed(prior, seed)
    _land(spark, [(1, 0, 1, "#a #b")], RELAY, landing, 0)
    J.start_totals(spark, landing, out, ckpt, seed_dir=seed, trigger=NOW).awaitTermination()
    _land(spark, [(1, 1, 2, "#b x#y")], RELAY, landing, 1)
    J.start_totals(spark, landing, out, ckpt, seed_dir=seed, trigger=NOW).awaitTermination()
    got = {r.hashtag: r.hashtag_count for r in J.final_totals(spark, out).collect()}
    assert got == {"#a": 11, "#z": 1, "#b": 2, "x#y": 1}


def test_relay_job_numbers_across_epochs(spark, scratch):
    feed = "conn_id long, seq long, received_at timestamp, line binary"
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    # Feed lines made up for the test.
    _land(spark, [(7, 1, None, b'{"text":"a"}'), (7, 2, None, b"\xff"), (7, 3, None, b"")], feed, landing, 0)
    _land(spark, [(7, 4, None, b'{"text":"b\\nc"}'), (8, 1, None, b'{"text":5}')], feed, landing, 1)
    RJ.start_relay(spark, landing, out, ckpt, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in RJ.relayed(spark, out).collect()} == {(7, 1, 1, "a"), (7, 4, 2, "b\nc")}
    assert {tuple(r) for r in RJ.accepted_counts(spark, out).collect()} == {(7, 2), (8, 0)}
    rejects = spark.read.parquet(f"{out}/rejects").select("conn_id", "seq", "reason").collect()
    assert {tuple(r) for r in rejects} == {(7, 2, "bad_utf8"), (8, 1, "text_not_string")}
    texts = sorted(r.value for r in spark.read.text(f"{out}/texts").collect())
    assert texts == ["a", "b", "c"]


def test_windowed_job_drops_late_rows(spark, scratch):
    posts = "post_id long, ts timestamp, received_at timestamp, batch_id long, user_id long, lang string, lon double, lat double, text string"
    import datetime as dt
    t = lambda h, m: dt.datetime(2026, 3, 2, h, m)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    # Posts made up for the test: a post without text moves the watermark past 01:00, and
    # the next batch brings a row from hour 0.
    _land(spark, [(1, t(0, 30), t(0, 30), 0, 1, "en", None, None, "#a")], posts, landing, 0)
    _land(spark, [(2, t(1, 5), t(1, 5), 1, 1, "en", None, None, "#a")], posts, landing, 1)
    _land(spark, [(5, t(1, 16), t(1, 16), 2, 1, "en", None, None, None)], posts, landing, 2)
    _land(spark, [(3, t(0, 50), t(1, 17), 3, 1, "en", None, None, "#a #b"),
                  (4, t(1, 20), t(1, 17), 3, 1, "en", None, None, "#b")], posts, landing, 3)
    J.start_windowed(spark, landing, out, ckpt, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    got = {(r.window_start.hour, r.hashtag, r.hashtag_count) for r in J.windowed_result(spark, out).collect()}
    assert got == {(0, "#a", 1), (1, "#a", 1), (1, "#b", 1)}
    from tagpulse.plans.history_reports import windowed_trending
    table = spark.read.parquet(landing)
    assert {(r.window_start.hour, r.hashtag, r.hashtag_count) for r in windowed_trending(table).collect()} == got


def test_feed_scan_and_metrics_streams(spark, scratch):
    import datetime as dt
    feed = "conn_id long, seq long, received_at timestamp, line binary"
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    # Feed lines made up for the test.
    first = [(1, 1, t0, b'{"text":"#a"}'), (1, 2, t0 + dt.timedelta(seconds=1), b"")]
    second = [(1, 3, t0 + dt.timedelta(seconds=3), b'{"text":"x"}'), (1, 4, t0 + dt.timedelta(seconds=3), b"\xc0\x80")]
    _land(spark, first, feed, landing, 0)
    J.start_feed_scan(spark, landing, f"{out}/scan", f"{ckpt}/scan", trigger=NOW).awaitTermination()
    _land(spark, second, feed, landing, 1)
    J.start_feed_scan(spark, landing, f"{out}/scan", f"{ckpt}/scan", trigger=NOW).awaitTermination()
    scanned = sorted(tuple(r) for r in spark.read.parquet(f"{out}/scan").select("seq", "n_bytes", "value").collect())
    assert scanned == [(1, 13, '{"text":"#a"}'), (2, 0, ""), (3, 12, '{"text":"x"}'), (4, 2, None)]
    seen = []
    origin = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    J.start_feed_metrics(spark, landing, f"{out}/metrics", f"{ckpt}/metrics", origin, trigger=NOW,
                         max_files_per_trigger=1, on_metrics=lambda e, m: seen.append((e, m))).awaitTermination()
    assert {tuple(r) for r in J.per_batch_result(spark, f"{out}/metrics").collect()} == {(0, 2, 1), (1, 2, 1)}
    assert [m for _, m in seen] == [{"lines": 2, "accepted": 1}, {"lines": 2, "accepted": 1}]
