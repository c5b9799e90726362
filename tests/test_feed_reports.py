from collections import Counter, defaultdict

import pytest

from tagpulse.operators import ingest as I
from tagpulse.plans import feed_reports as FR
from tests import feed_oracle as O
from tests.oracle import assert_same, norm, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    rows = [(r.conn_id, r.seq, r.received_at, bytes(r.line))
            for r in spark.read.parquet(f"{base}/feed_lines.parquet").collect()]
    classes = {(c, s): O.classify(line) for c, s, _, line in rows}
    return base, rows, classes


def test_outcomes(spark, feed):
    base, rows, classes = feed
    got = {(r[0], r[1]): r[2] for r in FR.feed_line_outcomes(spark, base).collect()}
    assert got == {k: v[0] for k, v in classes.items()}


def test_scan(spark, feed):
    base, rows, _ = feed
    def dec(b):
        try:
            return b.decode("utf-8")
        except UnicodeDecodeError:
            return None
    expected = Counter((c, s, norm(t), len(b), dec(b)) for c, s, t, b in rows)
    assert Counter(rows_of(FR.feed_scan(spark, base))) == expected


def test_rejects_and_utf8(spark, feed):
    base, rows, classes = feed
    lines = {(c, s): b for c, s, _, b in rows}
    expected = {(c, s, o, lines[(c, s)]) for (c, s), (o, _) in classes.items()
                if o in ("bad_utf8", "bad_json", "not_object", "text_not_string")}
    assert set(rows_of(FR.feed_rejects(spark, base))) == expected
    assert set(rows_of(FR.decode_utf8(spark, base))) == {r for r in expected if r[2] == "bad_utf8"}


def test_parsed_posts(spark, feed):
    base, _, classes = feed
    expected = {(c, s, *O.post_fields(v)) for (c, s), (o, v) in classes.items() if o == "accepted"}
    got = set(rows_of(FR.parse_posts(spark, base)))
    assert got == {tuple(norm(x) for x in r) for r in expected}


def test_texts_keys_and_counts(spark, feed):
    base, _, classes = feed
    acc = {k: v["text"] for k, (o, v) in classes.items() if o == "accepted"}
    assert {(r[0], r[1]) for r in FR.keep_text_records(spark, base).collect()} == set(acc)
    assert {(r[0], r[1]): r[2] for r in FR.project_text(spark, base).collect()} == acc
    per_conn = Counter(c for c, _ in acc)
    conns = {c for c, _ in classes}
    assert {r[0]: r[1] for r in FR.accepted_count(spark, base).collect()} == {c: per_conn.get(c, 0) for c in conns}


def test_accepted_log_and_relay(spark, feed):
    base, _, classes = feed
    by_conn = defaultdict(list)
    for (c, s), (o, v) in classes.items():
        if o == "accepted":
            by_conn[c].append((s, v["text"]))
    expected = set()
    for c, items in by_conn.items():
        for i, (s, t) in enumerate(sorted(items)):
            expected.add((c, s, i + 1, t))
    assert {r[:3] for r in rows_of(FR.accepted_log(spark, base))} == {e[:3] for e in expected}
    assert set(rows_of(FR.feed_relay(spark, base))) == expected


def test_accepted_numbers_small_chunks(spark, feed):
    base, _, classes = feed
    classified = I.classify(spark.read.parquet(f"{base}/feed_lines.parquet"))
    a = set(rows_of(I.accepted_numbers(classified, chunk=7)))
    b = set(rows_of(I.accepted_numbers(classified)))
    assert a == b


def test_text_sink(spark, feed):
    import re
    base, _, classes = feed
    expected = Counter()
    for (o, v) in classes.values():
        if o == "accepted":
            expected.update(re.split(r"\r\n|\r|\n", v["text"] + "\n")[:-1])
    assert Counter(r[0] for r in FR.text_sink(spark, base).collect()) == expected


def test_connection_summary(spark, feed):
    base, rows, classes = feed
    agg = {}
    for c, s, t, _ in rows:
        o = classes[(c, s)][0]
        a = agg.setdefault(c, [0, 0, 0, 0, t, t])
        a[0] += 1
        a[1] += o == "accepted"
        a[2] += o in ("blank", "no_text")
        a[3] += o in ("bad_utf8", "bad_json", "not_object", "text_not_string")
        a[4], a[5] = min(a[4], t), max(a[5], t)
    expected = {(c, *v[:4], norm(v[4]), norm(v[5])) for c, v in agg.items()}
    assert set(rows_of(FR.connection_summary(spark, base))) == expected


def test_accepted_per_batch(spark, feed):
    base, rows, classes = feed
    origin = FR.BATCH_ORIGIN.replace(tzinfo=None)
    c = defaultdict(lambda: [0, 0])
    for conn, s, t, _ in rows:
        t = norm(t)
        b = int((t - origin).total_seconds() * 1_000_000 // 2_000_000)
        c[b][0] += 1
        c[b][1] += classes[(conn, s)][0] == "accepted"
    assert set(rows_of(FR.accepted_per_batch(spark, base))) == {(b, *v) for b, v in c.items()}


def test_drop_blank(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same(FR.drop_blank(spark, base), FR.DROP_BLANK_SQL, base)


def test_fixture_lines(spark):
    # Lines made up for the test, one per outcome.
    lines = [(1, 1, b'{"text":"go #a"}'), (1, 2, b""), (1, 3, b'{"notice":{"id":1}}'),
             (1, 4, b'{"user":{"text":"#n"}}'), (1, 5, b'{"Text":"#A"}'), (1, 6, b'{"text":""}'),
             (2, 1, '{"text":"#café\\n#b","extra":[1]}'.encode()), (2, 2, b'{"text":null}'),
             (2, 3, b'{"text":5}'), (2, 4, b'{"text":"cut'), (2, 5, b"  "), (2, 6, b"42"), (2, 7, b"\xff"),
             (3, 1, b'{"a":1} {"b":2}'), (3, 2, b'[1]]'), (3, 3, b'{"text":"x"}}'), (3, 4, b'\r'),
             (3, 5, b' {"text":"ok"}\t'), (3, 6, b'{"text":"a","text":"b"}'), (3, 7, b'{"text":NaN}'),
             (3, 8, b'"#str"'), (3, 9, b'null')]
    df = spark.createDataFrame([(c, s, None, b) for c, s, b in lines],
                               "conn_id long, seq long, received_at timestamp, line binary")
    got = {(r[0], r[1]): r[2] for r in I.outcomes(I.classify(df)).collect()}
    expected = {(c, s): O.classify(b)[0] for c, s, b in lines}
    assert got == expected
    assert got[(3, 6)] == "accepted"
    counts = {r[0]: r[1] for r in I.accepted_per_connection(I.classify(df)).collect()}
    assert counts == {1: 2, 2: 1, 3: 2}


def test_feed_to_leaderboard_brute_force(spark, feed):
    base, _, classes = feed
    totals = Counter()
    for o, v in classes.values():
        if o != "accepted":
            continue
        _, _, _, lang, lon, lat, text = O.post_fields(v)
        box = lon is not None and lat is not None and -130 <= lon <= 100 and -20 <= lat <= 50
        if lang == "en" and (box or "#" in text):
            totals.update(p for p in text.replace("\r", " ").replace("\n", " ").split(" ") if "#" in p)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    expected = [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert sorted(rows_of(FR.feed_to_leaderboard(spark, base))) == expected


def test_results_hold_each_line_once(spark):
    # Feed lines made up for the test.
    lines = [(1, 1, None, b'{"id":5,"text":"#a"}'), (1, 2, None, b"no json"), (1, 3, None, b"")]
    classified = I.classify(spark.createDataFrame(lines, "conn_id long, seq long, received_at timestamp, line binary"))
    rows = I.results(classified, fields=("post_id", "text"))
    assert sorted(map(tuple, rows.collect())) == [
        (1, 1, "accepted", None, 5, "#a"), (1, 2, "bad_json", b"no json", None, None), (1, 3, "blank", None, None, None)]
