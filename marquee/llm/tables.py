"""Reading input tables and saving intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.exports import load

__all__ = ["load", "rows_of", "saved", "shared_path"]


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder of ``spark.checkpoint.dir``, removed when the application ends.

    Where that setting is absent, as in local tests, the folder lies under the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def saved(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once and read it back: later uses neither recompute it nor depend on lost executors."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(docs: DataFrame, ids: DataFrame, column: str = "doc_id", most_broadcast: int = 1_000_000) -> DataFrame:
    """Rows of ``docs`` whose id is in the distinct ``ids``, saved; up to ``most_broadcast`` ids go to every task."""
    small = ids.limit(most_broadcast + 1).count() <= most_broadcast
    return saved(docs.join(F.broadcast(ids) if small else ids, column, "left_semi"), "rows")
