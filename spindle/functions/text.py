"""Text helpers as native Spark expressions (Java regex with Unicode classes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.functions.columns import col_or

# A word character: any Unicode letter or number, or underscore.
WORD_CLASS = r"\p{L}\p{N}_"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def post_tokens(c: str | Column) -> Column:
    """Trim, then split on single spaces; two adjacent spaces give an empty token."""
    return F.split(trim_whitespace(c), " ", -1)


def normalize_text(c: Column) -> Column:
    """Non-word characters to spaces, lone one-character words dropped, white
    space collapsed, a leading 'b ' dropped, lower-cased and trimmed."""
    spaced = F.regexp_replace(c, f"[^{WORD_CLASS}]", " ")
    words = F.filter(F.split(spaced, " ", -1), lambda w: F.length(w) != 1)
    collapsed = F.regexp_replace(F.array_join(words, " "), r"\s+", " ")
    no_b = F.regexp_replace(collapsed, "^b ", "")
    return F.trim(F.lower(no_b))
