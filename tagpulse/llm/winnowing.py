"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in expressions only.

A text is cut into tokens: runs of characters other than white space, lower-cased
and at most 16 long, with each East Asian character on its own.  Every run of
``GRAM`` tokens has a hash; hashes of longer runs are combined from those of
shorter ones.  Of every ``WINDOW`` consecutive hashes the smallest is kept, the
rightmost of equal ones, with its position.  Two texts that share a passage of
``GRAM + WINDOW - 1`` tokens or more therefore always share a kept hash.

A text of fewer tokens has one hash over all of them.  Null and empty texts, and
texts of white space, have empty fingerprints, which are alike (1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4    # tokens; a power of two
WINDOW = 8  # hashes; a power of two
_EAST_ASIAN = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
TOKEN = rf"[{_EAST_ASIAN}]|[^\s{_EAST_ASIAN}]{{1,16}}"
# Bounds compared one by one when a document's range is looked up in two steps.
_STRIDE = 64


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _combine(values: Column, width: int, how) -> Column:
    """``how`` over each run of ``width`` values, doubling the width each time; one run if there are fewer values."""
    def widen(reach):
        return lambda v: F.zip_with(v, F.slice(v, reach + 1, F.size(v)), how)

    for power in range(width.bit_length() - 1):
        values = _let(values, widen(1 << power))
    return _let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (width - 1), F.lit(1))))


def fingerprint(text: Column) -> Column:
    """``array<long>`` of kept hashes in text order: 32 bits of hash, then 32 bits that fall with the position."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))
    grams = _combine(F.transform(tokens, lambda x: F.xxhash64(x)), GRAM, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(grams, lambda x, i: x.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.lit((1 << 32) - 1) - i))
    return F.array_distinct(_combine(placed, WINDOW, lambda a, b: F.least(a, b)))


def fingerprint_text(kept: Column) -> Column:
    """``hash@position`` of each kept hash, comma-joined; hashes in hexadecimal, positions in tokens from 0."""
    return F.array_join(F.transform(kept, lambda x: F.concat(
        F.hex(F.shiftrightunsigned(x, 32)), F.lit("@"), F.lit((1 << 32) - 1) - x.bitwiseAND(F.lit((1 << 32) - 1)))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a share of all hashes of two fingerprints, from 0 to 1."""
    one, two = (F.transform(x, lambda y: F.shiftright(y, 32)) for x in (a, b))
    sizes = F.struct(F.size(F.array_intersect(one, two)).alias("shared"), F.size(F.array_union(one, two)).alias("all"))
    return _let(sizes, lambda x: F.when(x["all"] == 0, F.lit(1.0)).otherwise(x["shared"] / x["all"]))


def _range_starts(documents: DataFrame, ranges: int) -> list[int]:
    """The smallest doc_id of each of at most ``ranges`` ranges with about as many documents each."""
    cuts = documents.agg(F.percentile_approx("doc_id", [x / ranges for x in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    starts = documents.groupBy(_range_of(F.col("doc_id"), sorted(set(cuts or [])))).agg(F.min("doc_id")).collect()
    return sorted(x[1] for x in starts if x[1] is not None)


def _range_of(doc_id: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at or below ``doc_id``."""
    def literal(values):
        return F.array(*map(F.lit, values)).cast("array<bigint>")

    steps = F.size(F.filter(literal(starts[::_STRIDE]), lambda x: x <= doc_id))
    near = F.slice(literal(starts), F.greatest(steps - 1, F.lit(0)) * _STRIDE + 1, _STRIDE)
    return F.greatest(steps - 1, F.lit(0)) * _STRIDE + F.size(F.filter(near, lambda x: x <= doc_id))


def with_next(rows: DataFrame, columns: dict[str, str], ranges: int) -> DataFrame:
    """``rows`` with values of the next row by ``doc_id``; the first row follows the last.

    ``columns`` maps new names to existing ones.  Rows are shuffled once, by
    ranges of ids; the first row of each range also visits the range before.
    """
    starts = _range_starts(rows.select("doc_id"), ranges)
    own, last = _range_of(F.col("doc_id"), starts), len(starts)
    is_start = F.array_contains(F.array(*map(F.lit, starts)).cast("array<bigint>"), F.col("doc_id")) if starts else F.lit(False)
    home = F.struct(F.lit(False).alias("visits"), own.alias("range"))
    before = F.struct(F.lit(True).alias("visits"), F.when(own > 1, own - 1).otherwise(F.lit(last)).alias("range"))
    places = F.when(is_start, F.array(home, before)).otherwise(F.array(home))
    order = Window.partitionBy("place.range").orderBy("place.visits", "doc_id", "text")
    return (rows.withColumn("place", F.explode(places))
                .withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
                .where(~F.col("place.visits")).drop("place"))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited text, and how alike they are.

    In the edited text, the second half is replaced by the beginning of the next
    document by ``doc_id``.  Documents without an id have no next one.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("kept", fingerprint(F.col("text"))), {"next_text": "text", "next_kept": "kept"}, ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "kept", "next_kept", edited.alias("edited"))
    rows = rows.select("*", fingerprint(F.col("edited")).alias("edited_kept"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint_text(F.col("kept")).alias("fingerprint"),
                       fingerprint_text(F.col("edited_kept")).alias("edited_fingerprint"),
                       likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                       likeness(F.col("kept"), F.coalesce("next_kept", F.expr("cast(array() as array<bigint>)"))).alias("near_next"))
