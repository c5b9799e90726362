"""Physical-plan properties the hot queries rely on."""

from tagpulse.operators import filters as FL
from tagpulse.operators import hashtags as H
from tagpulse.plans import filter_reports as FR
from tagpulse.plans import hashtag_reports as HR


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_prune_push_down_and_shuffle_once(spark, sf001):
    plan = _plan(HR.posts_hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan or "[text#" in plan
    assert "StringContains(text,#)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "Python" not in plan


def test_top_uses_take_ordered(spark, sf001):
    plan = _plan(HR.posts_top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_group_top_k_limits_before_shuffle(spark, sf001):
    totals = H.hashtag_counts(H.mentions(spark.read.parquet(f"{sf001}/posts.parquet"), keep=("lang",)), by=("lang",))
    plan = _plan(H.top_k_per(totals, ["lang"], 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_board_filters_never_shuffle_posts(spark, sf001):
    boards, _ = FL.load_boards(FR.track_rules_parsed(spark, sf001))
    matched = FL.board_matches(spark.read.parquet(f"{sf001}/posts.parquet"), boards, keep=())
    plan = _plan(matched)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "CartesianProduct" not in plan


def test_tokens_fixture(spark):
    # Texts made up for the test, with the pieces each must give.
    cases = [("go #a #a", ["#a", "#a"]), ("#AI #ai #ai,", ["#AI", "#ai", "#ai,"]),
             ("C# # page#top #a#b", ["C#", "#", "page#top", "#a#b"]), ("  #a   #b ", ["#a", "#b"]),
             ("#a\t#b", ["#a\t#b"]), ("#a\n#b\r\n#c\r#d", ["#a", "#b", "#c", "#d"]),
             ("#東京 #café #😀", ["#東京", "#café", "#😀"]), ("＃fullwidth plain", []), ("", []), (None, [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "post_id long, text string")
    got = {}
    for r in H.mentions(df).collect():
        got.setdefault(r.post_id, []).append(r.hashtag)
    for i, (_, expected) in enumerate(cases):
        assert sorted(got.get(i, [])) == sorted(expected)
    toks = {(r.post_id, r.pos): r.token for r in H.tokens(df).collect()}
    assert toks[(8, 1)] == "" and (9, 1) not in toks
    assert [toks[(3, p)] for p in range(1, 8)] == ["", "", "#a", "", "", "#b", ""]
    assert len([k for k in toks if k[0] == 3]) == 7
    assert [toks[(5, p)] for p in range(1, 6)] == ["#a", "#b", "", "#c", "#d"]


def test_spread_only_small_inputs(spark):
    from tagpulse.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many) is many


def test_boards_beyond_one_group_all_come_back(spark, monkeypatch):
    # Made-up boards, more than the group size set for the test.
    names = [f"board{i}" for i in range(7)]
    rules = spark.createDataFrame([(x, "track", "#", 10 + i) for i, x in enumerate(names)],
                                  "board_id string, param string, value string, top_k long")
    posts = spark.createDataFrame([("en", 0.0, 0.0, "#a"), ("en", 0.0, 0.0, "none")], "lang string, lon double, lat double, text string")
    monkeypatch.setattr(FL, "BOARDS_AT_ONCE", 2)
    groups, largest = FL.load_boards(FL.parse_track_rules(rules))
    assert len(groups) == 4 and largest == 16
    assert sorted(r.board_id for r in FL.board_matches(posts, groups, keep=()).collect()) == names
