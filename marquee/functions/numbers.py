"""Validation and conversion of numeric text cells.

A plain ``try_cast`` is too lenient for export cells (it accepts signs, spaces,
exponents and ``NaN``), so each conversion is guarded by an anchored pattern.
``\\z`` is used instead of ``$`` so a trailing line break does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"\A[0-9]+\z"
RATING_TEXT = r"\A[0-9.]+\z"
RUNTIME_TEXT = r"\A([+-]?[0-9]+)(?:\.0+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """bigint of a cell of ASCII digits fitting signed 64 bits, else null (revenue, budget, vote_count)."""
    text = _col(c)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def rating(c: str | Column) -> Column:
    """double of a cell of digits and dots reading as one number (``.5`` and ``5.`` count), else null."""
    text = _col(c)
    return F.when(text.rlike(RATING_TEXT), text.try_cast("double"))


def runtime_minutes(c: str | Column) -> Column:
    """int of an optionally signed whole number, optionally followed by a dot and zeros, else null.

    ``81.0`` reads as 81; ``81.5``, ``abc`` and ``120 min`` are invalid.  Zero
    and negative values are returned; reports keep only positive ones.
    """
    text = _col(c)
    return F.regexp_extract(text, RUNTIME_TEXT, 1).try_cast("int")


def is_invalid_whole_number(c: str | Column) -> Column:
    return _col(c).isNotNull() & whole_number(c).isNull()


def is_invalid_rating(c: str | Column) -> Column:
    return _col(c).isNotNull() & rating(c).isNull()


def is_invalid_runtime(c: str | Column) -> Column:
    return _col(c).isNotNull() & runtime_minutes(c).isNull()
