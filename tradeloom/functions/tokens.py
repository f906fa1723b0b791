"""Tokenizers for word counts, as native regular-expression columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, Unicode numbers (any number
# category, so "x²" is one word) and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# A whitespace token: a maximal run of anything but space, tab, line feed,
# carriage return and form feed.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def word_tokens(c: str | Column) -> Column:
    """Array of lower-cased word tokens of a text column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def whitespace_tokens(c: str | Column) -> Column:
    """Array of whitespace-separated tokens, case and punctuation kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit(WHITESPACE_TOKEN_PATTERN), 0)
