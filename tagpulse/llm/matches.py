"""Finding and replacing pattern matches with positions, in built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that mark the ends of matches; texts that hold one get another in its place for the search.
_MARK, _OTHER = "\x01", "\x02"
# Array items handled together, and code points of a text looked up together.
SLICE, BLOCK = 64, 1024


def split_matches(text: Column, pattern: str) -> Column:
    """The text cut at the ends of all matches: every second piece, from the second on, is a match.

    Patterns must not match control characters.
    """
    clean = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, _OTHER)).otherwise(text)
    return F.split(F.regexp_replace(clean, pattern, f"{_MARK}$0{_MARK}"), _MARK)


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` reads it."""
    return F.transform(F.array(value), then)[0]


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states of ``step`` over ``items``: before each item, and after the last.

    States are gathered in slices, as adding to one long array copies it each time.
    """
    def slices(x):
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / SLICE).cast("int")), lambda i: F.slice(x, i * SLICE + 1, SLICE))

    def add(states, item):
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def add_slice(done, part):
        last = F.element_at(F.element_at(done, -1), -1)
        return F.concat(done, F.array(once(F.aggregate(part, F.array(last), add), lambda x: F.slice(x, 2, SLICE))))

    # Only the last slice can be empty, so every other one ends with a state.
    return F.flatten(F.aggregate(once(items, slices), F.array(F.array(first)), add_slice))


def match_spans(pieces: Column, kind: str, keep: Callable[[Column], Column] = lambda piece: F.lit(True)) -> Column:
    """``array<struct<start, kind, end, found>>`` in code points, for the matches among ``pieces`` that pass ``keep``."""
    def spans(ends):
        every = F.transform(pieces, lambda piece, i: F.struct(
            ends[i].alias("start"), F.lit(kind).alias("kind"), ends[i + 1].alias("end"), piece.alias("found")))
        return F.filter(every, lambda x, i: (i % 2 == 1) & keep(x["found"]))

    none = F.expr("cast(array() as array<struct<start:int,kind:string,end:int,found:string>>)")
    return F.when(F.size(pieces) > 1, once(running(pieces, F.lit(0), lambda at, x: at + F.length(x)), spans)).otherwise(none)


def apart(spans: Column, others: Column) -> Column:
    """The ``spans``, which must not overlap each other, that overlap none of ``others``."""
    def marked(x, own):
        return F.transform(x, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span")))

    def reach(end, x):
        return F.when(x["own"], end).otherwise(F.greatest(end, x["span"]["end"]))

    def free(x):
        """x: all spans by start, and how far the others before each of them reach."""
        def alone(s, i):
            after = F.get(x["all"], i + 1)
            return s["own"] & (x["ends"][i] <= s["start"]) & F.coalesce(after["own"] | (after["start"] >= s["span"]["end"]), F.lit(True))
        return F.transform(F.filter(x["all"], alone), lambda s: s["span"])

    ordered = F.sort_array(F.concat(marked(others, False), marked(spans, True)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), once(ordered, lambda x: once(
        F.struct(x.alias("all"), running(x, F.lit(0), reach).alias("ends")), free))).otherwise(spans)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every one of ``spans``, ordered by start, replaced by ``mask``; spans inside earlier ones add none."""
    def between(blocks, start, end):
        """Code points from ``start`` to ``end``, looked up in their own blocks only."""
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def masked(x):
        parts = F.transform(spans, lambda s, i: F.when(s["end"] <= x["ends"][i], F.lit("")).otherwise(F.concat(
            between(x["blocks"], x["ends"][i], F.greatest(s["start"], x["ends"][i])), F.lit(mask))))
        return F.concat(F.array_join(parts, ""), between(x["blocks"], F.element_at(x["ends"], -1), F.length(text)))

    return F.when(F.size(spans) > 0, once(F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
        running(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"])).alias("ends")), masked)).otherwise(text)


def replace_matches(pieces: Column, replacement: Callable[[Column], Column]) -> Column:
    """The text of ``pieces`` with every match replaced."""
    return F.when(F.size(pieces) > 1, F.array_join(F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 1, replacement(piece)).otherwise(piece)), "")).otherwise(pieces[0])
