"""String functions: tokenizers and substring search.

Patterns are Java regular expressions, evaluated by Spark on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace: space, tab, line feed, vertical tab, form feed,
# carriage return.  No-break spaces, zero-width spaces and byte-order marks
# are not separators and stay inside tokens.
WHITESPACE = r"[ \t\n\x0B\f\r]+"

# One space character, U+0020, and nothing else.
SPACE = " "

# A single space, carriage return or line feed: how post texts are cut into
# words for the top-terms table.
POST_BREAK = r"[ \r\n]"

# Line breaks of text files: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# Runs of characters that are not Unicode letters, digits or underscore: the
# separators used when looking for whole-word keywords.
NON_WORD = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on(c: Column | str, pattern: str) -> Column:
    """Split at every match of ``pattern``, keeping empty leading and trailing tokens.

    An empty string gives ``[""]`` and NULL gives NULL.
    """
    return F.split(_col(c), pattern, -1)


def split_whitespace(c: Column | str) -> Column:
    """Split at runs of ASCII whitespace (see ``WHITESPACE``)."""
    return split_on(c, WHITESPACE)


def split_space(c: Column | str) -> Column:
    """Split at every single space; two spaces give an empty token between them."""
    return split_on(c, SPACE)


def lower_all(tokens: Column) -> Column:
    """Lower-case every element of an array of strings (full Unicode rules)."""
    return F.transform(tokens, lambda t: F.lower(t))


def substring_position(c: Column | str, needle: str) -> Column:
    """1-based character position of the first ``needle`` in ``c``; 0 if absent, NULL for NULL.

    The match is literal and case-sensitive and ignores word boundaries.
    """
    return F.instr(_col(c), needle)


def substring_flag(c: Column | str, needle: str, empty_is_null: bool = True) -> Column:
    """True if ``c`` holds ``needle``, false if not, NULL when ``c`` is NULL.

    With ``empty_is_null`` an empty string is treated like a missing value, as
    CSV readers do for empty fields.
    """
    c = _col(c)
    flag = substring_position(c, needle) >= 1
    if empty_is_null:
        return F.when(c != "", flag)
    return flag
