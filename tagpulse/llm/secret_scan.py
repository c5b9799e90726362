"""Secret scan: known shapes of secrets and strings that look random, in built-in expressions only.

Known shapes are assignments to names like ``password`` or ``api_key``, access
keys that start with ``AKIA``, and long hexadecimal strings.

Further strings of ``MIN_RANDOM`` or more characters are tested.  Their encoding
is inferred from their characters (hexadecimal, one-case letters, base 32, letters
and digits of one or both cases, or a form of base 64) and gives the alphabet.  A random string must
stand three tests against that alphabet: chi-squared for even use of its
symbols, runs above and below its middle, and correlation of neighbours.

Short words pass such tests by chance, so a string also needs evidence against
being ordinary text: the likelihood of its characters if drawn evenly, over
their likelihood in text.  By Markov's inequality the inverse of that ratio
bounds the chance that ordinary text looks so; it falls with the length.  Over
all strings of the corpus, Benjamini and Hochberg's rule then picks the largest
chance accepted such that at most ``FALSE_SHARE`` of the findings are false.

Null and empty texts have no secrets; repeated rows are each scanned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.matches import apart, mask_spans, match_spans, once, split_matches

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
MIN_RANDOM = 20
RANDOM = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}"
# Test results below this chance mean that a string is not random.
REJECT = 0.001
FALSE_SHARE = 0.01
KINDS = ("assign", "access", "hex", "random")
# Letters of English text in per mille, from a to z.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
# Per mille of digits and signs among the characters of ordinary words and names.
DIGIT, SIGN = 10, 10
# Per mille of capitals among the letters of names that mix capitals and small letters.
CAPITAL = 150
_BOTH_CASES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[a-z]+$": "abcdefghijklmnopqrstuvwxyz",
    r"^[A-Z]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"^[a-z2-7]+$": "abcdefghijklmnopqrstuvwxyz234567",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[a-z0-9]+$": "abcdefghijklmnopqrstuvwxyz0123456789",
    r"^[A-Z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    r"^[A-Za-z0-9]+$": _BOTH_CASES,
    r"^[A-Za-z0-9+/]+$": _BOTH_CASES + "+/",
    r"^[A-Za-z0-9_-]+$": _BOTH_CASES + "-_",
}
_ALL_SIGNS = _BOTH_CASES + "+/-_"


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z`` (a logistic curve, within 0.0002)."""
    z = F.least(F.greatest(z, F.lit(-30.0)), F.lit(30.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x))


def looks_random(token: Column) -> Column:
    """The bound on the chance that ordinary text looks like ``token``; 1 if a randomness test fails."""
    letters = F.array(*(F.lit(math.log(x / 1000)) for x in LETTERS))

    def tests(x):
        """x: the token's characters, their places in the alphabet and the sizes of both."""
        n, k, places, mixed = x["n"], x["k"], x["places"], x["mixed"]
        uses = _sum(F.sequence(F.lit(1), x["k"].cast("int")), lambda s: F.pow(F.size(F.filter(places, lambda p: p == s)), F.lit(2)))
        free = k - 1
        cube = F.pow(F.greatest(uses * k / n - n, F.lit(0.0)) / free, F.lit(1 / 3))  # Wilson and Hilferty
        even = _tail((cube - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        high = _sum(places, lambda p: (p > k / 2).cast("double"))
        pairs = F.arrays_zip(F.slice(places, 1, F.size(places) - 1).alias("a"), F.slice(places, 2, F.size(places)).alias("b"))
        changes = _sum(pairs, lambda p: ((p["a"] > k / 2) != (p["b"] > k / 2)).cast("double"))
        sides = 2 * high * (n - high)
        spread = sides * (sides - n) / (n * n * (n - 1))
        runs = F.when(spread > 0, 2 * _tail(F.abs(changes - sides / n) / F.sqrt(spread))).otherwise(F.lit(0.0))
        # Sums of products, so that no step over the characters computes the mean again.
        total = _sum(places, lambda p: p)
        mean = total / n
        varied = _sum(places, lambda p: p * p) - total * total / n
        together = _sum(pairs, lambda p: p["a"] * p["b"]) - mean * (2 * total - places[0] - F.element_at(places, -1)) + (n - 1) * mean * mean
        serial = F.when(varied > 0, 2 * _tail(F.abs(together / varied + 1 / n) * F.sqrt(n))).otherwise(F.lit(0.0))
        usual = _sum(x["characters"], lambda c: (
            F.when(c.rlike("[a-z]"), letters[F.ascii(c) - 97] + F.when(mixed, math.log(1 - CAPITAL / 1000)).otherwise(0.0))
             .when(c.rlike("[A-Z]"), letters[F.ascii(c) - 65] + F.when(mixed, math.log(CAPITAL / 1000)).otherwise(0.0))
             .when(c.rlike("[0-9]"), math.log(DIGIT / 1000)).otherwise(math.log(SIGN / 1000))))
        chance = F.exp(F.least(usual + n * F.log(k), F.lit(0.0)))
        return F.when(x["worded"] & (F.least(even, runs, serial) >= REJECT), chance).otherwise(F.lit(1.0))

    def facts(x):
        token, alphabet = x["token"], x["alphabet"]
        return F.struct(F.length(token).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"),
                        F.transform(x["characters"], lambda c: F.instr(alphabet, c)).alias("places"), x["characters"].alias("characters"),
                        (token.rlike("[a-z]") & token.rlike("[A-Z]")).alias("mixed"), token.rlike("[^0-9/_-]").alias("worded"))

    def parts(token):
        alphabet = F.coalesce(*(F.when(token.rlike(x), F.lit(y)) for x, y in _ALPHABETS.items()), F.lit(_ALL_SIGNS))
        return F.struct(token.alias("token"), alphabet.alias("alphabet"), F.split(token, "").alias("characters"))

    return once(token, lambda t: once(parts(t), lambda x: once(facts(x), tests)))


def _scan(documents: DataFrame) -> DataFrame:
    """The documents with ``_base``, spans of known shapes, and ``_tested``, other long strings with their chance."""
    text = F.coalesce("text", F.lit(""))
    cut = documents.withColumns({f"_{kind}": split_matches(text, pattern) for kind, pattern in
                                 zip(KINDS, (ASSIGN, ACCESS, HEX, RANDOM), strict=True)})
    base = F.concat(match_spans(F.col("_assign"), "assign", lambda x: F.length(F.regexp_extract(x, ASSIGN, 2)) >= 8),
                    match_spans(F.col("_access"), "access"), match_spans(F.col("_hex"), "hex"))
    cut = cut.withColumns({"_base": base, "_strings": match_spans(F.col("_random"), "random")})
    chance = F.transform(apart(F.col("_strings"), F.col("_base")), lambda x: F.struct(x.alias("span"), looks_random(x["found"]).alias("chance")))
    return cut.withColumn("_tested", F.when(F.size("_strings") > 0, chance)).drop(*(f"_{x}" for x in KINDS), "_strings")


def accepted_chance(documents: DataFrame) -> float:
    """The largest chance at which at most ``FALSE_SHARE`` of the strings found in the corpus are false."""
    tested = _scan(documents.select("text")).select(F.explode("_tested.chance").alias("chance"))
    # Chances are counted by tenths of a power of ten, so only a bounded table is ranked.
    level = F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-300)))), F.lit(3000))
    levels = tested.groupBy(level.alias("level")).agg(F.count("*").alias("n"))
    ranked = levels.select("level", F.sum("n").over(Window.orderBy(F.desc("level"))).alias("found"),
                           F.sum("n").over(Window.partitionBy()).alias("all"))
    most = F.pow(F.lit(10.0), -F.col("level") / 10)
    return ranked.where(most <= FALSE_SHARE * F.col("found") / F.col("all")).agg(F.max(most)).first()[0] or 0.0


def find_secrets(documents: DataFrame) -> DataFrame:
    """The documents' columns with ``base_spans`` (known shapes) and ``secret_spans`` (all), by start, then kind.

    Spans have ``start``, ``kind`` and ``end`` in code points, end exclusive.
    Input columns of these names are replaced.
    """
    most, scanned = accepted_chance(documents), _scan(documents)
    found = F.transform(F.filter(F.coalesce("_tested", F.array()), lambda x: x["chance"] <= most), lambda x: x["span"])

    def in_order(spans):
        rank = F.array(*map(F.lit, KINDS))
        keyed = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.array_position(rank, x["kind"]).alias("rank"),
                                                      x["kind"].alias("kind"), x["end"].alias("end")))
        return F.transform(F.sort_array(keyed), lambda x: F.struct(
                               x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))

    spans = {"base_spans": F.col("_base"), "secret_spans": F.concat("_base", found) if most else F.col("_base")}
    return scanned.withColumns({k: in_order(v) for k, v in spans.items()}).drop("_base", "_tested")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; other columns and clean texts stay."""
    # The other columns travel as one value, so that none can clash with the spans.
    others = [x for x in documents.columns if x != "text"]
    found = find_secrets(documents.select("text", F.struct(*others).alias("others")))
    return found.select(mask_spans(F.col("text"), F.col("secret_spans"), mask).alias("text"), "others.*").select(documents.columns)
