"""Keyed tables kept as snapshots in a shared folder.

A keyed report table (one row per key) is stored as a folder of snapshots,
``<table>/snapshot=<n>``.  A writer always writes a complete new snapshot and
Spark's job commit marks it finished with ``_SUCCESS``; readers take the newest
finished snapshot.  A run that stops midway therefore leaves no partial or
duplicated rows behind - its unfinished snapshot is ignored and replaced by
the rerun.  Files are listed with Hadoop's FileSystem API, so the folder can be
on any storage Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name.split("=", 1)[1]), done))
    return sorted(out)


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    finished = [n for n, done in _snapshots(spark, path) if done]
    return finished[-1] if finished else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished snapshot of the table at ``path``, or None when there is none."""
    n = latest_snapshot(spark, path)
    return None if n is None else spark.read.parquet(f"{path}/snapshot={n}")


def write_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next snapshot of the table at ``path`` and return its number."""
    spark = df.sparkSession
    taken = [n for n, _ in _snapshots(spark, path)]
    n = (taken[-1] + 1) if taken else 0
    df.write.mode("overwrite").parquet(f"{path}/snapshot={n}")
    return n
