"""Unnesting of list cells into one row per element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import decode_raw


def list_elements(df: DataFrame, list_col: str, keep: list[str] | tuple[str, ...] = (), kind: str | None = None) -> DataFrame:
    """One row per non-null element of the list in ``list_col``: ``(*keep, pos, e)``.

    ``pos`` is the 0-based position in the written list, counting null elements
    that are skipped.  Empty lists and unusable cells give no rows.  The list is
    decoded and exploded in the same projection, so decoding runs once per row.
    """
    exploded = df.select(*keep, F.posexplode(decode_raw(list_col, kind or list_col)).alias("pos", "e"))
    return exploded.where(F.col("e").isNotNull())
