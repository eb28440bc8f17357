"""Column expressions for titles and genre lists.

All are built-in JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A movie title ends in a four-digit release year in parentheses, preceded by a space.
# Greedy and anchored: only the last parenthesis is the year.
TITLE_YEAR_PATTERN = r"^(.*) \(([0-9]{4})\)$"

# Unicode white space at either end (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

GENRE_SEPARATOR = "|"


def unicode_trim(col: Column | str) -> Column:
    """Strip Unicode white space from both ends (Spark's ``trim`` only strips spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_and_year(raw_title: Column | str) -> tuple[Column, Column]:
    """Split ``Name (YYYY)`` into a trimmed title and an integer year.

    When the trimmed text does not match, both are null.
    """
    trimmed = unicode_trim(raw_title)
    matches = trimmed.rlike(TITLE_YEAR_PATTERN)
    title = F.when(matches, unicode_trim(F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 1)))
    year = F.when(matches, F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 2).try_cast("int"))
    return title, year


def genre_tokens(genres: Column | str) -> Column:
    """Split a ``|``-separated genre list, keeping empty tokens; null stays null."""
    c = F.col(genres) if isinstance(genres, str) else genres
    return F.split(c, r"\|", -1)
