"""All personal data here is made up for the tests."""

import datetime
import hashlib
import re

from pyspark.sql import functions as F

from tagpulse.llm import pseudonyms as P
from tagpulse.llm.matches import split_matches
from tagpulse.llm.pseudonyms import permute, pseudonym, replace_personal_data
from tests.llm.samples import documents


def valid_card(text):
    digits = [int(x) for x in re.sub(r"\D", "", text)][::-1]
    return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits)) % 10 == 0


VALUES = {
    "jane.doe7@mail.example.com": r"[a-z]{4}\.[a-z]{3}\d@mail\.example\.com",
    "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
    "+1 (988) 555-2485": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "10.1.255.7": r"\d+\.\d+\.\d+\.\d+",
    "123-45-6789": r"123-\d\d-\d{4}",
    "1987-02-28": r"\d{4}-\d\d-\d\d",
    "28.02.1987": r"\d\d\.\d\d\.\d{4}",
    "a@example.com": r"[a-z]@example\.com",
    "4155552671": r"[2-9]\d\d[2-9]\d{6}",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "5/3/1980": r"\d\d?/\d\d?/\d{4}",
    "1980/12/25": r"\d{4}/\d\d/\d\d",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "2001:db8::1": r"\d{4}:[a-f]{2}\d::\d",
}
KEPT = ["DE88 3704 0044 0532 0130 00", "std::list", "12:30", "1980/13/25", "4111 1111 1111 1112", "1987-02-30", "300.1.1.1", "version 1.2.3", "in 1999", "a @ b", "12345"]


def test_values_keep_their_format_and_stay_linked(spark):
    texts = [f"É {x}, and {x}." for x in VALUES] + KEPT + [None, "", "call 988-555-2485 or (988) 555-2485", " ".join(VALUES)]
    rows = {r.doc_id: r.text for r in replace_personal_data(documents(spark, texts), "k").collect()}
    for i, (value, pattern) in enumerate(VALUES.items()):
        first, second = re.fullmatch(r"É (.*), and (.*)\.", rows[i]).groups()
        assert first == second != value and re.fullmatch(pattern, first), (value, first)
        assert first in rows[len(texts) - 1]
    assert valid_card(re.search(r"4[\d ]+", rows[1])[0])
    datetime.date.fromisoformat(re.search(r"[\d-]+", rows[5])[0])
    assert [rows[len(VALUES) + i] for i in range(len(KEPT) + 2)] == [*KEPT, None, ""]
    one, two = re.findall(r"[\d(][\d() -]+\d", rows[len(texts) - 2])
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) == re.sub(r"\D", "", rows[2])[1:11]
    other = {r.doc_id: r.text for r in replace_personal_data(documents(spark, texts), "another").collect()}
    assert other[0] != rows[0]


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("x"))
    assert numbers.select(permute(F.col("x"), "k", ("0123456789",)).alias("y")).distinct().count() == 1000
    days = spark.range(146097).select(F.date_format(F.date_add(F.lit("1700-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("x"))
    found = days.where("x >= '1990' and x < '1995'").select(pseudonym(F.col("x"), "k").alias("y"))
    assert found.distinct().count() == found.count() == 1826


def undone(value, key, group):
    """The value whose pseudonym is ``value``: the steps of ``permute`` in plain Python, in reverse."""
    left, right = value[:len(value) // 2], value[len(value) // 2:]
    for step in range(8, 0, -1):
        shifts = [int(hashlib.sha256("|".join([key, str(step), str(i), left, key]).encode()).hexdigest()[:7], 16) for i in range(len(right))]
        left, right = "".join(group[(group.index(c) - shift) % len(group)] for c, shift in zip(right, shifts, strict=True)), left
    return left + right


def test_short_names_are_one_to_one_and_can_be_undone_with_the_key(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [*letters, *(x + y for x in letters for y in letters), *(x + "q" + y for x in letters for y in letters)]
    rows = spark.createDataFrame([(x,) for x in names], "x string").select("x", permute(F.col("x"), "k", (letters,)).alias("y")).collect()
    assert len({r.y for r in rows}) == len(names) and all(len(r.x) == len(r.y) and undone(r.y, "k", letters) == r.x for r in rows)


def test_account_numbers_keep_right_check_digits(spark):
    values = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"]  # examples from the standard
    for row in replace_personal_data(documents(spark, values), "k").collect():
        plain = row.text.replace(" ", "")
        assert row.text != values[row.doc_id] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_other_columns_and_empty_table(spark):
    docs = documents(spark, ["10.1.2.3"] * 2).withColumns({"pieces": F.lit(1), "others": F.lit(2)})
    found = replace_personal_data(docs, "k")
    assert found.columns == docs.columns and len({r.text for r in found.collect()}) == 1
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_numbers_beside_other_numbers_are_replaced(spark):
    values = ["415-555-2671", "123-45-6789", "1987-02-28", "4111 1111 1111 1111"]
    texts = values[:3] + [f"{x} 94103" for x in values[:3]] + [f"94103 {x}" for x in values[:3]] + ["415-555-2671 415-555-2672", " ".join(values)]
    rows = {r.doc_id: r.text for r in replace_personal_data(documents(spark, texts), "k").collect()}
    for i, value in enumerate(values[:3]):
        assert rows[i] != value and rows[3 + i] == f"{rows[i]} 94103" and rows[6 + i] == f"94103 {rows[i]}"
    assert rows[9].startswith(rows[0] + " ") and "415-555-2672" not in rows[9]
    assert rows[10].startswith(" ".join(rows[i] for i in range(3))) and values[3] not in rows[10]


def test_day_first_dates_stay_day_first_and_one_to_one(spark):
    days = spark.range(146097).select(F.date_add(F.lit("1700-01-01").cast("date"), F.col("id").cast("int")).alias("x"))
    late = days.where("day(x) > 12 and year(x) between 1980 and 1999").select(F.date_format("x", "dd/MM/yyyy").alias("x"))
    found = [(r.x, r.y) for r in late.select("x", pseudonym(F.col("x"), "k").alias("y")).collect()]
    assert len({y for _, y in found}) == len(found) and sum(x == y for x, y in found) < 5
    assert all(datetime.datetime.strptime(y, "%d/%m/%Y").day > 12 for _, y in found)


def test_matches_are_those_of_all_patterns_tried_at_every_character(spark):
    every = "|".join([P.EMAIL, P.ADDRESS, P.LONG_ADDRESS, P.DATE, P.SECURITY, P.PHONE, P.ACCOUNT, P.CARD])
    values = [*VALUES, *KEPT, ".a@example.com", "%+-_@example.com", "(415) 555-2671", "fe80::1"]
    between = ["", " ", "x", "X", "é", "7", *".,:;+-_%/()@#\n"]
    rows = spark.createDataFrame([(f"{x}{sign}{y}", x == "") for x in ["", *values] for sign in between for y in values] + [("", False), (None, False)], "text string, first boolean")
    found = rows.select("text", "first", split_matches(F.col("text"), P._ANY).alias("own"), split_matches(F.col("text"), every).alias("all"))
    assert found.where("NOT own <=> all").count() == 0 and found.where("first AND size(own) > 1").count() > 100
    # Within a word, and at spaces and commas, no pattern is tried.
    assert P._ANY.startswith("(?<![A-Za-z0-9])(?=[A-Za-z])(?:") and "|(?=[0-9+(._%-])(?:" in P._ANY
