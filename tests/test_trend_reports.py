import random
import re

import pytest

from tagpulse.operators.terms import find_terms, term_yield
from tagpulse.plans import trend_reports as TR
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [(TR.tracked_term_yield, TR.TERM_YIELD_SQL), (TR.hashtag_trend_spans, TR.TREND_SPANS_SQL)],
                         ids=["tracked_term_yield", "hashtag_trend_spans"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, query, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), sql, base)


def test_terms_of_any_form_and_in_any_blocks(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "#", "#a", "x#a b", "\n#a\r", "a#a #ab", "#é😀 #é", *("".join(rng.choices("#ab \n", k=12)) for _ in range(60))]
    terms = ["", "#", "#a", "#ab", "a", "a b", " ", "#é", "😀", "b#a", "zzz"]
    posts = spark.createDataFrame([(i // 2, x) for i, x in enumerate(texts)], "post_id long, text string")
    expected = set()
    for term in terms:
        hits = [(i // 2, term in re.split("[ \r\n]", x)) for i, x in enumerate(texts) if x is not None and term in x]
        expected.add((term, len({i for i, _ in hits}), len({i for i, alone in hits if alone})))
    table = spark.createDataFrame([(x,) for x in terms], "hashtag string")
    for block_chars in (3, 1000):
        assert {tuple(x) for x in term_yield(posts, table, block_chars).collect()} == expected
    assert find_terms(posts, table.limit(0)).count() == 0
