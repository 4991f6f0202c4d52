"""Latest version of each key.

A whole-row ``max`` over a struct that starts with the ordering column picks
the newest row of each key.  Unlike a window, it aggregates partially before the
shuffle, so a key holding a large share of all rows does not land whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value (assumed unique per key).

    ``columns`` selects what to keep (default: all columns), in that order.
    """
    cols = columns or df.columns
    payload = [c for c in cols if c not in (key, order)]
    newest = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in payload])).alias("r")
    out = df.groupBy(key).agg(newest)
    return out.select(*[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in cols])
