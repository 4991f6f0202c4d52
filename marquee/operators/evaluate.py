"""Evaluate expensive expressions once per row.

When a projected expression is filtered on, the optimizer pushes the filter
below the projection and copies the expression into it, so a list cell would
be decoded twice.  Projecting through a one-element ``inline`` generator keeps
the values as generator output: filters on them stay above it and read the
computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)`` whose results are computed once even when later filtered on.

    Every column must carry a name (``alias``).
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
