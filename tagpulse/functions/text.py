"""Splitting post text into pieces and picking out hashtag mentions.

A piece is what lies between separators.  Post text splits at the space
(U+0020), CR and LF only: tabs, no-break and zero-width spaces stay inside a
piece, and CRLF counts as two separators.  Relayed lines never hold a line
break and split at the space alone.  A piece is a hashtag mention when it
contains '#' (U+0023) anywhere; it is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line-break characters that separate pieces in post text, besides the space.
LINE_BREAKS = "\r\n"
LINE_BREAK_PATTERN = "[\r\n]"
HASH = "#"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text, line_breaks: bool = True) -> Column:
    """Array of all pieces of ``text``, empty ones included; null stays null.

    Line breaks are first turned into spaces (one compiled pattern for the
    whole task) so that the split runs on a single literal character.
    """
    text = _col(text)
    if line_breaks:
        text = F.regexp_replace(text, LINE_BREAK_PATTERN, " ")
    return F.split(text, " ", -1)


def mention_array(text, line_breaks: bool = True) -> Column:
    """Array of the hashtag mentions in ``text``, in order, repeats kept."""
    return F.filter(pieces(text, line_breaks), lambda p: p.contains(HASH))


def has_hash(text) -> Column:
    """Cheap pre-filter: a text without '#' has no mentions."""
    return _col(text).contains(HASH)
