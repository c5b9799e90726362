import pytest

from tagpulse.operators import filters as FL
from tagpulse.plans import filter_reports as FR
from tests.oracle import assert_same, rows_of

CASES = [
    (FR.filter_language, FR.FILTER_LANGUAGE_SQL),
    (FR.filter_bbox, FR.FILTER_BBOX_SQL),
    (FR.filter_track, FR.FILTER_TRACK_SQL),
    (FR.filter_spec, FR.FILTER_SPEC_SQL),
    (FR.filter_spec_all_and, FR.FILTER_SPEC_ALL_AND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filters_match_duckdb(spark, data_root, query, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), sql, base)


def test_spec_null_rules(spark):
    rows = [(1, "en", 0.0, 0.0, "#a"), (2, "en", -130.0, 50.0, "plain"), (3, "en", 100.5, 0.0, "plain"),
            (4, "en", None, None, "#a"), (5, "fr", 0.0, 0.0, "#a"), (6, None, 0.0, 0.0, "#a")]
    df = spark.createDataFrame(rows, "post_id long, lang string, lon double, lat double, text string")
    assert sorted(r[0] for r in df.where(FL.default_spec()).collect()) == [1, 2, 4]
    assert sorted(r[0] for r in df.where(FL.all_and_spec()).collect()) == [1]


def _python_board_keeps(board, post):
    lang, lon, lat, text = post
    tests = {}
    if board["langs"]:
        tests["lang"] = lang is not None and lang in board["langs"]
    if board["west"] is not None:
        tests["box"] = (lon is not None and lat is not None and board["west"] <= lon <= board["east"]
                        and board["south"] <= lat <= board["north"])
    if board["terms"]:
        tests["track"] = text is not None and any(t in text for t in board["terms"])
    if not tests:
        return True
    if board["combine"] == "all":
        return all(tests.values())
    either = [tests[k] for k in ("box", "track") if k in tests]
    return tests.get("lang", True) and (any(either) if either else True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_board_kept_counts_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    boards = [r.asDict() for r in FR.track_rules_parsed(spark, base).collect()]
    posts = [tuple(r) for r in spark.read.parquet(f"{base}/posts.parquet").select("lang", "lon", "lat", "text").collect()]
    expected = {b["board_id"]: sum(_python_board_keeps(b, p) for p in posts) for b in boards}
    got = {r[0]: r[1] for r in FR.board_kept_counts(spark, base).collect()}
    assert got == expected


def test_track_rules_parsed_odd(spark, data_root):
    got = {r["board_id"]: r for r in FR.track_rules_parsed(spark, f"{data_root}/odd").collect()}
    assert got["europe-multi"]["langs"] == ["de", "es", "fr"]
    assert (got["latam-es"]["west"], got["latam-es"]["north"]) == (-120.0, 33.0)
    assert got["tech-terms"]["terms"] == ["#йбьюу", "C#", "F#"]
    assert got["tech-terms"]["combine"] == "any"
    assert got["geo-north"]["combine"] == "all" and got["geo-north"]["terms"] == []
    assert got["campaign-watch"]["west"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_board_leaderboards_brute_force(spark, data_root, scale):
    from collections import Counter
    base = f"{data_root}/{scale}"
    boards = [r.asDict() for r in FR.track_rules_parsed(spark, base).collect()]
    posts = [tuple(r) for r in spark.read.parquet(f"{base}/posts.parquet").select("lang", "lon", "lat", "text").collect()]
    expected = set()
    for b in boards:
        c = Counter()
        for p in posts:
            if p[3] is not None and _python_board_keeps(b, p):
                c.update(x for x in p[3].replace("\r", " ").replace("\n", " ").split(" ") if "#" in x)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[: b["top_k"]]
        expected |= {(b["board_id"], i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = set(rows_of(FR.board_leaderboards(spark, base)))
    assert got == expected
