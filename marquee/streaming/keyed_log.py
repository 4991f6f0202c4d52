"""Keyed result tables written by streaming micro-batches.

Each micro-batch writes its updated rows as partition ``batch_id=<n>`` of a
Parquet folder, replacing that partition if the batch is replayed after a
restart, so every batch lands exactly once.  The current table is the newest
row of each key across partitions, resolved when the table is read with a
partial aggregate (no window, so a hot key is not gathered in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.operators.latest import latest_per_key


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's rows as partition ``batch_id`` of the log at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_current(spark: SparkSession, path: str, key: list[str], schema: StructType, order: str = "batch_id") -> DataFrame:
    """Newest row per ``key`` by ``order`` (default: the latest batch), without ``batch_id``.

    ``schema`` is that of the written rows; a log without any file reads as empty.
    """
    log = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    if order == "batch_id" and len(key) == 1:
        return latest_per_key(log, key[0], "batch_id", columns=cols + ["batch_id"]).select(*cols)
    payload = [c for c in log.columns if c not in key and c != order]
    newest = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in payload])).alias("r")
    out = log.groupBy(*key).agg(newest)
    return out.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols if c not in key])
