"""Paragraph cleaning as native Spark ``Column`` expressions.

The cleaning turns OCR text into the lower-case, comma-aware form the
classifier is trained on.  The stages run in a fixed order:

1. ``normalise``: keep word characters, commas and whitespace; glue commas
   to their neighbours; collapse whitespace runs; trim.
2. ``drop_short_words``: delete words of one to three characters, also
   inside comma-glued chunks.
3. ``drop_stop_words``: drop whitespace-separated chunks equal to a stop
   word (case-sensitive), then lower-case and join with single spaces.
4. ``comma_format``: split at commas and write every non-empty piece
   followed by ``", "``.

A paragraph that is empty or only whitespace skips stages 1 to 3 unchanged.
A *word character* is a Unicode letter, a Unicode number or ``_``;
combining marks are not.  *Whitespace* is the Unicode White_Space set plus
the four separators U+001C to U+001F.  All patterns are Java regular
expressions evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
NOT_KEPT = r"[^\p{L}\p{N}_,]+"
SHORT_WORD = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]{1,3}(?![\p{L}\p{N}_])"
ASCII_WS = r"[ \t\n\x0B\f\r]"
PARAGRAPH_BREAK = "\n\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for an empty string or one made only of whitespace."""
    return _col(text).rlike(r"\A" + WS + r"*\z")


def _normalise_body(text: Column) -> Column:
    # White space becomes one space here too, so each comma has one at most on either side.
    kept = F.regexp_replace(text, NOT_KEPT, " ")
    comma = F.lit(",")
    return F.trim(F.replace(F.replace(kept, F.lit(" ,"), comma), F.lit(", "), comma))


def _short_words_body(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, SHORT_WORD, ""))


def _stop_words_body(text: Column, stop_words: list[str]) -> Column:
    # Between two spaces lies an empty chunk, which is dropped like a stop word.  To split
    # at " +" would compile that pattern anew for every paragraph.
    kept = F.filter(F.split(text, " "), lambda c: ~c.isin("", *stop_words))
    return F.lower(F.array_join(kept, " "))


def normalise(text: Column | str) -> Column:
    """Stage 1: 'The Senate met, and voted.' -> 'The Senate met,and voted'."""
    t = _col(text)
    return F.when(is_blank(t), t).otherwise(_normalise_body(t))


def drop_short_words(text: Column | str) -> Column:
    """Stage 2: 'Don t elect Grant in 1869' -> 'elect Grant  1869'."""
    t = _col(text)
    return F.when(is_blank(t), t).otherwise(_short_words_body(t))


def drop_stop_words(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Stage 3: 'Senate , voted   tariff' -> 'senate , voted tariff'."""
    t = _col(text)
    return F.when(is_blank(t), t).otherwise(_stop_words_body(t, sorted(set(stop_words))))


def clean(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Stages 1 to 3 in order, with a single blank check on the input."""
    t = _col(text)
    body = _stop_words_body(_short_words_body(_normalise_body(t)), sorted(set(stop_words)))
    return F.when(is_blank(t), t).otherwise(body)


def has_several_chunks(cleaned: Column | str) -> Column:
    """Keep test: splitting at ASCII whitespace runs gives more than one piece.

    Equivalent to ``size(split(text, '[ \\t\\n\\x0B\\f\\r]+')) > 1`` with empty
    leading and trailing pieces kept, without building the array.
    """
    return _col(cleaned).rlike(ASCII_WS)


def comma_format(cleaned: Column | str) -> Column:
    """Stage 4: every non-empty comma piece, trimmed, followed by ', '.

    'senate , voted tariff' -> 'senate, voted tariff, '; blank and
    comma-only texts become ''.
    """
    t = _col(cleaned)
    # With a comma at the end every piece has one after it; what a leading comma leaves is trimmed.
    # Each step is named once, as Spark works out again what both branches of a condition name.
    pieces = F.regexp_replace(F.concat(t, F.lit(",")), " *,[ ,]*", ", ")
    return F.when(is_blank(t), F.lit("")).otherwise(F.ltrim(pieces, F.lit(", ")))
