import json
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pytest

from tagpulse.plans import dashboard_reports as DR
from tests import snapshot_oracle as SO
from tests.oracle import assert_same, norm, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    rows = {tuple(r) for r in spark.read.parquet(f"{base}/snapshot_log.parquet")
            .select("board_id", "seq", "logged_at", "batch_id", "kind", "body").collect()}
    decoded = {r: SO.decode(r[4], r[5]) for r in rows}
    return base, rows, decoded


def test_statuses(spark, log):
    base, rows, decoded = log
    expected = {(r[0], r[1], r[4], d[2]) for r, d in decoded.items()}
    assert set(rows_of(DR.validate_update(spark, base))) == expected
    counts = Counter((r[0], r[4], d[2]) for r, d in decoded.items())
    assert set(rows_of(DR.update_status_counts(spark, base))) == {(*k, v) for k, v in counts.items()}


def test_decode_update(spark, log):
    base, rows, decoded = log
    expected = {(r[0], r[1], norm(d[0]), norm(d[1])) for r, d in decoded.items() if r[4] == "update"}
    assert set(rows_of(DR.decode_update(spark, base))) == expected


def _replay(decoded):
    by_board = defaultdict(list)
    for r, d in decoded.items():
        by_board[r[0]].append((r[1], r[4], d))
    history, state, latest = set(), {}, {}
    for board, items in by_board.items():
        labels, counts = [], []
        for seq, kind, (l, c, status) in sorted(items, key=lambda x: x[0]):
            if kind == "reset":
                labels, counts = [], []
            elif status == "ok":
                labels, counts = l, c
                latest[board] = (seq, tuple(l), tuple(c))
            history.add((board, seq, kind == "reset" or status == "ok", tuple(labels), tuple(counts)))
        state[board] = (tuple(labels), tuple(counts))
    return history, state, latest


def test_history_state_latest(spark, log):
    base, rows, decoded = log
    history, state, latest = _replay(decoded)
    got_hist = rows_of(DR.board_document_history(spark, base))
    assert {r[:5] for r in got_hist} == history
    for r in got_hist:
        assert json.loads(r[5]) == {"sLabel": list(r[3]), "sData": list(r[4])}
    got_state = {r[0]: (r[1], r[2]) for r in rows_of(DR.dashboard_state(spark, base))}
    assert got_state == state
    got_latest = {r[0]: (r[1], r[2], r[3]) for r in rows_of(DR.latest_snapshot(spark, base))}
    assert got_latest == latest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_arrays_and_encodings(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(DR.snapshot_arrays(spark, base), DR.SNAPSHOT_ARRAYS_SQL, base)
    arrays = {r[0]: (r[1], r[2]) for r in rows_of(DR.snapshot_arrays(spark, base))}
    bodies = {r[0]: r[1] for r in DR.encode_update(spark, base).collect()}
    for lang, body in bodies.items():
        f = dict(x.split("=", 1) for x in body.split("&"))
        assert (tuple(json.loads(unquote_plus(f["label"]))), tuple(json.loads(unquote_plus(f["data"])))) == arrays[lang]
    docs = {r[0]: json.loads(r[1]) for r in DR.snapshot_json(spark, base).collect()}
    assert {k: (tuple(v["sLabel"]), tuple(v["sData"])) for k, v in docs.items()} == arrays


def test_fixture_log(spark):
    # Dashboard log rows made up for the test.
    rows = [("b", 1, "update", "label=%5B%27%23a%27%5D&data=%5B2%5D"),
            ("b", 2, "update", "label=%5B%27%23b%27%5D"),
            ("b", 3, "update", "label=%5B%27%23b%27%5D&data=%5B1"),
            ("b", 4, "update", "label=%5B%27%23b%27%5D&data=%5B1%2C+2%5D"),
            ("b", 5, "reset", None),
            ("b", 6, "update", "label=%5B%22%23b%22%2C%22%23a%22%5D&data=%5B3%2C2%5D")]
    df = spark.createDataFrame([(b, s, None, None, k, body) for b, s, k, body in rows],
                               "board_id string, seq long, logged_at timestamp, batch_id long, kind string, body string")
    from tagpulse.operators import snapshots as S
    assert [r.status for r in S.statuses(df).orderBy("seq").collect()] == \
        ["ok", "missing_field", "bad_list", "length_mismatch", "ok", "ok"]
    docs = [json.loads(r.document) for r in S.document_history(df).orderBy("seq").collect()]
    assert docs[3] == {"sLabel": ["#a"], "sData": [2]}
    assert docs[4] == {"sLabel": [], "sData": []}
    assert docs[5] == {"sLabel": ["#b", "#a"], "sData": [3, 2]}
