"""Release-year derivation.

Release dates stay text.  The year of a movie is the text before the first
``/`` of its release date (the whole text when there is no ``/``), so
``1995/10/30`` gives ``1995`` while ``1995-10-30`` is a year of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_DIGITS = r"\A[0-9]{4}\z"


def release_year(c: str | Column = "release_date", sep: str = "/") -> Column:
    """Text before the first ``sep``; null for a null date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, sep, 1)


def is_numeric_year(year: str | Column) -> Column:
    """True when the year text is exactly four ASCII digits."""
    col = F.col(year) if isinstance(year, str) else year
    return col.rlike(FOUR_DIGITS)
