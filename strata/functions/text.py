"""Text analysis as column expressions (JVM-side, no Python per row).

* ``words``: maximal runs of non-white-space characters, case and punctuation
  kept (white space is space, tab, line break, carriage return, form feed and
  vertical tab).
* ``analyzed_terms``: standard search analysis - Unicode lower case, terms are
  maximal runs of Unicode letters and digits; the array index is the position.
* ``keywords``: verbatim values of a delimited list, case kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space class \s is exactly [ \t\n\x0B\f\r].
WHITESPACE_RUN = r"\s+"
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of white-space separated words; empty for null or blank text."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE_RUN)
    return F.filter(parts, lambda w: F.length(w) > 0)


def analyzed_terms(text: Column | str) -> Column:
    """Standard analysis: lower-cased runs of letters and digits, in order."""
    terms = F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)
    return F.coalesce(terms, F.array().cast("array<string>"))


def keywords(text: Column | str, sep: str = "|") -> Column:
    """Verbatim keyword list split on a single-character separator."""
    return F.split(_col(text), "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep)


def decode_utf8(binary: Column | str) -> Column:
    """UTF-8 text of a binary column, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
