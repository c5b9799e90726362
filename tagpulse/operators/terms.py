"""Finding many tracked terms in many texts.

The terms are searched all at once by an Aho-Corasick automaton, so the work for a text
follows its length and its matches, not the number of terms.  Terms go to the tasks in
blocks of at most ``BLOCK_CHARS`` characters; each further block reads the texts once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An automaton takes about 100 bytes for a character.
BLOCK_CHARS = 1_000_000
# Matches that a task gathers before it hands them on.
ROWS_AT_ONCE = 50_000
BREAKS = " \r\n"


def blocks(terms: DataFrame, size: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The distinct terms of the one column of ``terms``, in lists of at most ``size`` characters (or one term)."""
    block, chars = [], 0
    for (term,) in terms.dropna().distinct().toLocalIterator():
        if block and chars + len(term) > size:
            yield block
            block, chars = [], 0
        block.append(term)
        chars += len(term)
    yield block


def matches_in(text: str, automaton: ahocorasick.Automaton, with_empty: bool) -> dict[str, bool]:
    """The terms that ``text`` contains; True for those that also stand alone between breaks."""
    found = {}
    if with_empty:
        edges = f" {text} ".translate(str.maketrans("\r\n", "  "))
        found[""] = "  " in edges
    for end, term in automaton.iter(text) if len(automaton) else ():
        if not found.get(term):
            start = end + 1 - len(term)
            alone = (start == 0 or text[start - 1] in BREAKS) and (end + 1 == len(text) or text[end + 1] in BREAKS)
            found[term] = alone and not any(x in term for x in BREAKS)
    return found


def _search(block: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term in block.value:
            if term:
                automaton.add_word(term, term)
        automaton.make_automaton()
        with_empty = "" in block.value
        rows = []

        def gathered():
            keys, terms, alone = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(terms, pa.string()), pa.array(alone, pa.bool_())],
                                              ["post_id", "term", "mentioned"])

        for batch in batches:
            for key, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                rows += [(key, term, alone) for term, alone in matches_in(text, automaton, with_empty).items()]
                if len(rows) >= ROWS_AT_ONCE:
                    yield gathered()
                    rows = []
        if rows:
            yield gathered()

    return search


def find_terms(posts: DataFrame, terms: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``post_id, term, mentioned`` for every row of ``posts`` and term that its text contains.

    ``mentioned`` tells whether the term is a whole piece of the text.  Null texts contain no term.
    """
    texts = posts.where("text is not null").select("post_id", "text")
    share = posts.sparkSession.sparkContext.broadcast
    return reduce(DataFrame.unionByName, (
        texts.mapInArrow(_search(share(block)), "post_id long, term string, mentioned boolean") for block in blocks(terms, block_chars)))


def term_yield(posts: DataFrame, terms: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per term: the posts that contain it and those that mention it as a whole piece.

    Rows with one ``post_id`` are one post.  Matches are grouped by term and post first, so a
    term that all posts contain is counted on all tasks.
    """
    per_post = find_terms(posts, terms, block_chars).groupBy("term", "post_id").agg(F.max("mentioned").alias("mentioned"))
    counts = per_post.groupBy("term").agg(F.count(F.lit(1)).alias("matching_posts"), F.count_if("mentioned").alias("mentioning_posts"))
    return terms.toDF("term").join(counts, "term", "left").na.fill(0, ["matching_posts", "mentioning_posts"])
