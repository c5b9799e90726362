"""All secrets here are made up for the tests."""

import math
import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from tagpulse.llm.secret_scan import CAPITAL, DIGIT, LETTERS, REJECT, SIGN, find_secrets, looks_random, mask_secrets
from tests.llm.samples import documents, words

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def known_shapes(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def corpus():
    rng = random.Random(9)
    hexes = "".join(rng.choices("0123456789abcdef", k=40))
    pieces = [f'token = "{hexes}"', f"password={hexes[:18]}", "secret:token:abcdefgh1", "secret: ab token=short", "API_KEY:'x.y=z-12345'",
              "AKIA" + "Q7" * 6, "AKIASHORT", "AKIAAKIA" + "X" * 20, hexes[:31], hexes[:32], "é" + hexes + "g", "paſſword=abcdefgh", "apikey =  =a",
              "\x01password=12345678\x02", "passwordpassword==='longenough'"]
    texts = [None, "", *pieces]
    for _ in range(40):
        own = words(rng, 60)
        for piece in rng.choices(pieces, k=rng.randrange(4)):
            own.insert(rng.randrange(60), piece)
        texts.append(" ".join(own))
    return texts


def test_known_shapes_equal_a_plain_search(spark):
    texts = corpus()
    for row in find_secrets(documents(spark, texts)).collect():
        expected = known_shapes(texts[row.doc_id] or "")
        assert [tuple(x) for x in row.base_spans] == expected
        assert set(expected) <= {tuple(x) for x in row.secret_spans}


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(1)
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits]
    secrets = ["".join(rng.choices(x, k=44)) for x in alphabets for _ in range(30)]
    ordinary = ["internationalisationalization", "donaudampfschifffahrtsgesellschaft", "getElementsByClassNameFromDocument",
                "MAX_SHUFFLE_PARTITION_BYTES_DEFAULT", "2026-03-02-11-45-00-120", "----------------------------", "abcabcabcabcabcabcabcabcabc",
                "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "usr/local/share/applications/icons", "11111111112222222222333333333"] * 6
    docs = documents(spark, [f"see {x} here" for x in secrets + ordinary])
    found = {r.doc_id for r in find_secrets(docs).where(F.size("secret_spans") > 0).collect()}
    assert len([i for i in found if i < len(secrets)]) >= 0.9 * len(secrets)
    assert not [i for i in found if i >= len(secrets)]


def test_masking(spark):
    texts = corpus()
    docs = documents(spark, texts)
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    for row in masked.collect():
        text = texts[row.doc_id]
        if known_shapes(text or ""):
            assert "[secret]" in row.text and not known_shapes(row.text.replace("[secret]", "\n"))
        elif not re.search(r"[A-Za-z0-9+/_-]{20}", text or ""):
            assert row.text == text


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["password=12345678"] * 2, doc_id=[None, None]).withColumns({"base_spans": F.lit(1), "hex": F.lit(2)})
    assert [len(r.base_spans) for r in find_secrets(docs).collect()] == [1, 1]
    assert mask_secrets(docs).columns == docs.columns and mask_secrets(docs).first().base_spans == 1
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [(20, 100, 700, 1624)])
def test_random_strings_of_any_length(spark, sizes):
    rng = random.Random(2)
    both = string.ascii_letters + string.digits
    alphabets = [both, both + "+/", both + "-_", string.ascii_uppercase + "234567"]
    secrets = ["".join(rng.choices(x, k=size)) for size in sizes for x in alphabets for _ in range(4)]
    found = {r.doc_id for r in find_secrets(documents(spark, [f"see {x} here" for x in secrets])).where(F.size("secret_spans") > 0).collect()}
    for i in range(0, len(secrets), 16):
        assert len(found & set(range(i, i + 16))) >= 13, len(secrets[i])


def plain_chance(token):
    """The tests of one string, in plain Python."""
    alphabets = [string.hexdigits[:16], "0123456789ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_lowercase + "234567",
                 string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits]
    both = string.ascii_uppercase + string.ascii_lowercase + string.digits
    alphabet = next(x for x in [*alphabets, both, both + "+/", both + "-_", both + "+/-_"] if set(token) <= set(x))
    n, k, places = len(token), len(alphabet), [alphabet.index(c) + 1 for c in token]

    def tail(z):
        z = max(-30.0, min(30.0, z))
        return 1 / (1 + math.exp(1.5976 * z + 0.070566 * z ** 3))

    squares = sum((places.count(s) - n / k) ** 2 / (n / k) for s in range(1, k + 1))
    wide = 2 / (9 * (k - 1))
    even = tail(((max(squares, 0) / (k - 1)) ** (1 / 3) - (1 - wide)) / math.sqrt(wide))
    sides = [p > k / 2 for p in places]
    up, down = sum(sides), n - sum(sides)
    spread = 2 * up * down * (2 * up * down - n) / (n * n * (n - 1))
    changes = sum(a != b for a, b in zip(sides, sides[1:], strict=False))
    runs = 2 * tail(abs(changes - 2 * up * down / n) / math.sqrt(spread)) if spread > 0 else 0
    mean = sum(places) / n
    varied = sum((p - mean) ** 2 for p in places)
    together = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:], strict=False))
    serial = 2 * tail(abs(together / varied + 1 / n) * math.sqrt(n)) if varied > 0 else 0
    if min(even, runs, serial) < REJECT or not re.search("[^0-9/_-]", token):
        return 1.0
    mixed = re.search("[a-z]", token) and re.search("[A-Z]", token)
    usual = 0
    for c in token:
        share = LETTERS[ord(c.lower()) - 97] / 1000 if c.isalpha() else (DIGIT if c.isdigit() else SIGN) / 1000
        usual += math.log(share * ((CAPITAL if c.isupper() else 1000 - CAPITAL) / 1000 if mixed and c.isalpha() else 1))
    return math.exp(min(0.0, usual + n * math.log(k)))


def test_randomness_tests_equal_plain_python(spark):
    rng = random.Random(5)
    both = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(x, k=rng.randrange(20, 90))) for x in
              ("0123456789abcdef", string.ascii_uppercase, string.ascii_lowercase + "234567", both, both + "+/", both + "-_", "ab", "0189", both[:30])
              for _ in range(12)]
    tokens += ["a" * 30, "0" * 25, "abcdefghijklmnopqrstuvwxyz", "getElementsByClassNameFromDocument"]
    rows = spark.createDataFrame([(x,) for x in tokens], "token string").select("token", looks_random(F.col("token")).alias("chance")).collect()
    assert [x.chance for x in rows] == pytest.approx([plain_chance(x.token) for x in rows], rel=1e-6)
    assert 20 < len([x for x in rows if x.chance < 1]) < len(rows)


def test_a_hundred_thousand_secrets_in_one_text(spark):
    rng = random.Random(7)
    lines = [rng.choice([f"password=é{i}", f"token: abcdefgh{i}", f"AKIA{'Q7' * 6}", f"{i:032x}", f"secret={i:040x}"]) for i in range(100_000)]
    text = "\n".join(lines)
    docs = documents(spark, [text])
    expected = known_shapes(text)
    started = time.monotonic()
    row = find_secrets(docs).first()
    assert [tuple(x) for x in row.base_spans] == expected
    assert set(expected) <= {tuple(x) for x in row.secret_spans}
    masked, at = [], 0
    for start, _, end in map(tuple, row.secret_spans):
        if end > at:
            masked += [text[at:max(start, at)], "[secret]"]
            at = end
    assert mask_secrets(docs).first().text == "".join(masked) + text[at:]
    assert time.monotonic() - started < 120
