"""Whitespace handling shared by the masking rules.

"White space" follows Python's definition of Unicode white space, which is
Java's Unicode white space plus the four separators U+001C to U+001F.
Patterns are Java regular expressions; ``(?U)`` makes ``\\s`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of white space, for use inside (?U) patterns.
WS = r"[\s\x{1c}-\x{1f}]"


def strip(col: Column) -> Column:
    """Remove Unicode white space from both ends (NULL stays NULL)."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def collapse(col: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(col, rf"(?U){WS}+", " ")


def is_blank(col: Column) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | (F.length(strip(col)) == 0)


RESIDENTIAL_CATEGORIES = ("квартира", "мхиг")  # flat, multi-flat house: residential


def is_residential(category: Column) -> Column:
    """True when the stripped, lowercased category name is a home; NULL is not."""
    return F.coalesce(F.lower(strip(category)).isin(*RESIDENTIAL_CATEGORIES), F.lit(False))
