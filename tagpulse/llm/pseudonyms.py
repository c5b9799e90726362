"""Format-preserving pseudonyms for personal data, in built-in expressions only.

E-mail addresses, phone numbers, payment card numbers, bank accounts, social security
numbers, network addresses and dates are found by pattern and validated (check digits,
calendar).  Each is replaced by another value of its format, permuted by a keyed
Feistel network: equal values get equal pseudonyms in all documents, however
they are punctuated, and different values get different ones.  Card numbers keep
a right check digit, phone numbers their country, dates stay dates between 1700 and 2099.  Slashed dates are
read as month/day/year, or as day/month/year if the first number is over 12.

Whoever holds the key can undo the permutation, so keep it secret.  Null texts
stay null; texts without personal data stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.matches import replace_matches, split_matches

ROUNDS = 8  # even, so that both halves end where they began
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = rf"(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?[0-9])"
_YEAR = "(?:1[789]|20)[0-9]{2}"
DATE = (rf"(?<![0-9./-])(?:{_YEAR}-[01][0-9]-[0-3][0-9]|{_YEAR}/[01][0-9]/[0-3][0-9]|[0-3][0-9]\.[0-3][0-9]\.{_YEAR}|[0-3]?[0-9]/[0-3]?[0-9]/{_YEAR})"
        r"(?![0-9]|[./-][0-9])")
SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])"
PHONE = (r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9])"
         r"|(?<![0-9+])\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{2,5}\)?){2,4}(?![0-9])|(?<![0-9A-Za-z.,/_-])[2-9][0-9]{2}[2-9][0-9]{6}(?![0-9A-Za-z/_-]|[.,][0-9])")
# Country codes of international phone numbers; all others have three digits.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*[0-9])(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![0-9A-Za-z:])"
# A card number ends before a phone number, social security number or date that follows other digits.
CARD = rf"(?<![0-9.])[0-9](?:(?![ -](?:{PHONE}|{SECURITY}|[12][0-9]{{3}}-[01][0-9]-[0-3][0-9](?![0-9])))[ -]?[0-9]){{12,18}}(?![0-9])"
# A match begins at a letter with no letter or digit before it, at a digit, or at one of a few signs.  Each place is
# tested for that first, as trying all patterns at every character of a text takes most of the time.
_WITH_LETTER = "|".join([EMAIL, LONG_ADDRESS, ACCOUNT])
_WITH_OTHERS = "|".join([EMAIL, ADDRESS, LONG_ADDRESS, DATE, SECURITY, PHONE, CARD])
_ANY = rf"(?<![A-Za-z0-9])(?=[A-Za-z])(?:{_WITH_LETTER})|(?=[0-9+(._%-])(?:{_WITH_OTHERS})"
# Digits and letters move only within their group, which keeps area codes and the like valid.
_GROUPS = ("01", "23456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_FREE = ("0123456789",)
_NONZERO = ("0", "123456789")
_HEXADECIMAL = ("0123456789", "abcdef", "ABCDEF")


def _number(key: str, *parts) -> Column:
    """A number below 2^28 from a keyed hash."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(key)), 256), 1, 7), 16, 10).cast("long")


def permute(value: Column, key: str, groups: tuple[str, ...]) -> Column:
    """``value`` with each character moved within its group; one-to-one for values with the same pattern of groups."""
    half = F.floor(F.length(value) / 2).cast("int")

    def move(character, shift):
        # A half of a short value may be empty.
        return F.coalesce(*(F.when((character != "") & F.contains(F.lit(group), character), F.substring(
            F.lit(group), ((F.instr(F.lit(group), character) - 1 + shift) % len(group) + 1).cast("int"), F.lit(1)))
            for group in groups), character)

    def turn(state, step):
        moved = F.transform(F.split(state["left"], ""), lambda c, i: move(c, _number(key, step, i, state["right"])))
        return F.struct(state["right"].alias("left"), F.array_join(moved, "").alias("right"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: F.concat(x["left"], x["right"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column, places: str = "[0-9]") -> Column:
    """``value`` with its digits, or other ``places``, replaced in order by the characters of ``digits``."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.when(c.rlike(places), F.struct(
        F.concat(s["done"], F.substring(digits, s["at"], F.lit(1))).alias("done"), (s["at"] + 1).alias("at"))).otherwise(
        F.struct(F.concat(s["done"], c).alias("done"), s["at"].alias("at"))), lambda s: s["done"])


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` a valid card number."""
    doubled = F.transform(F.split(F.reverse(payload), ""), lambda c, i: F.when(
        i % 2 == 0, F.when(c.cast("int") > 4, 2 * c.cast("int") - 9).otherwise(2 * c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _account_check(account: Column) -> Column:
    """The two check digits of an account number given as country, any two digits, and the rest."""
    moved = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 2), F.lit("00")), "")
    rest = F.aggregate(moved, F.lit(0), lambda total, c: F.when(c.rlike("[0-9]"), total * 10 + c.cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _account(value: Column, key: str) -> Column:
    """Another account number of the same country and form, with right check digits."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    other = F.concat(F.substring(plain, 1, 4), permute(F.substring(plain, F.lit(5), F.length(plain)), key, (*_FREE, *_GROUPS[2:])))
    checked = F.transform(F.array(other), lambda x: F.concat(F.substring(x, 1, 2), _account_check(x), F.substring(x, F.lit(5), F.length(x))))[0]
    return F.when(_account_check(plain) == F.substring(plain, 3, 2), _refill(value, checked, "[A-Z0-9]")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day, written in the same way: year first with slashes, or day and month without zeros in front."""
    year_first, short = value.rlike("^[0-9]{4}/"), value.rlike(r"(?:^|/)[0-9]/")
    plain = F.when(year_first, F.translate(value, "/", "-")).when(short, F.regexp_replace(value, "(?<![0-9])([0-9])(?=/)", "0$1")).otherwise(value)
    moved = F.transform(F.array(plain), lambda x: _padded_date(x, key))[0]
    return (F.when(moved == plain, value).when(year_first, F.translate(moved, "-", "/"))
             .when(short, F.regexp_replace(moved, "(^|/)0", "$1")).otherwise(moved))


def _padded_date(value: Column, key: str) -> Column:
    """Another day between 1700 and 2099; 146,097 days are 189 x 773, so both parts can be moved in turn.

    Day-first slashed dates move among the 88,497 = 9 x 9833 days after the 12th of a month, so that they stay day-first.
    """
    forms = {r"^[0-9]{4}-": "yyyy-MM-dd", r"^..\.": "dd.MM.yyyy", r"^(?:0.|1[0-2])/": "MM/dd/yyyy", r"^(?:1[3-9]|[23].)/": "dd/MM/yyyy"}
    first, out = F.lit("1700-01-01").cast("date"), value

    def late_days(month):
        """Days after the 12th in the months before ``month``, counted from 1700."""
        return F.datediff(F.add_months(first, month), first) - 12 * month

    def late_day(number):
        near = (number * 4800 / 88497).cast("int")
        month = F.array_max(F.filter(F.array(near - 1, near, near + 1), lambda m: late_days(m) <= number))
        return F.transform(F.array(month), lambda m: number + 12 * (m + 1))[0]

    for pattern, form in forms.items():
        date = F.try_to_timestamp(value, F.lit(form)).cast("date")
        day, high, low = F.datediff(date, first).cast("long"), 189, 773
        if form == "dd/MM/yyyy":
            day, high, low = day - 12 * (12 * (F.year(date) - 1700) + F.month(date)), 9, 9833
        start = F.struct(F.floor(day / low).alias("a"), (day % low).alias("b"))
        moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, lambda s, i: F.transform(
            F.array((s["a"] + _number(key, F.lit("a"), i, s["b"])) % high), lambda a: F.struct(
                a.alias("a"), ((s["b"] + _number(key, F.lit("b"), i, a)) % low).alias("b")))[0], lambda s: s["a"] * low + s["b"])
        if form == "dd/MM/yyyy":
            moved = F.transform(F.array(moved), late_day)[0]
        out = F.when(value.rlike(pattern), F.coalesce(F.date_format(F.date_add(first, moved.cast("int")), form), value)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same format; values that fail their validation stay."""
    digits = _digits(value)
    own = F.substring(digits, F.lit(1), F.length(digits) - 1)
    payload = F.concat(F.substring(own, 1, 1), permute(F.substring(own, F.lit(2), F.length(own)), key, _FREE))
    card = F.when(_check_digit(own) == F.right(digits, F.lit(1)), F.transform(
        F.array(payload), lambda x: _refill(value, F.concat(x, _check_digit(x))))[0]).otherwise(value)
    local = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, f"^(?:{COUNTRY})", 0))).otherwise(F.greatest(F.length(digits) - 10, F.lit(0)))
    phone = _refill(value, F.concat(F.substring(digits, F.lit(1), local), permute(F.substring(digits, local + 1, F.length(digits)), key, _GROUPS)))
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = F.struct((parts[0] * 256 + parts[1]).alias("a"), (parts[2] * 256 + parts[3]).alias("b"))
    address = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, lambda s, i: F.struct(
        s["b"].alias("a"), ((s["a"] + _number(key, i, s["b"])) % 65536).alias("b")), lambda s: F.concat_ws(
        ".", *(x for y in (s["a"], s["b"]) for x in (F.floor(y / 256), y % 256))))
    security = _refill(value, F.concat(F.substring(digits, 1, 3), permute(F.substring(digits, F.lit(4), F.length(digits)), key, _NONZERO)))
    name = F.substring_index(value, "@", 1)
    email = F.concat(permute(name, key, _GROUPS), F.substring(value, F.length(name) + 1, F.length(value)))
    return (F.when(F.contains(value, F.lit("@")), email).when(value.rlike(f"^{ADDRESS}$"), address)
             .when(value.rlike(f"^{DATE}$"), _date(value, key)).when(value.rlike(f"^{SECURITY}$"), security)
             .when(value.rlike(f"^{LONG_ADDRESS}$"), permute(value, key, _HEXADECIMAL)).when(value.rlike(f"^{ACCOUNT}$"), _account(value, key))
             .when(value.rlike(f"^(?:{PHONE})$"), phone).when(value.rlike(f"^{CARD}$"), card).otherwise(value))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced; all other columns stay."""
    others = [x for x in documents.columns if x != "text"]
    pieces = documents.select(split_matches(F.col("text"), _ANY).alias("pieces"), F.struct(*others).alias("others"))
    text = replace_matches(F.col("pieces"), lambda x: pseudonym(x, key))
    return pieces.select(text.alias("text"), "others.*").select(documents.columns)
