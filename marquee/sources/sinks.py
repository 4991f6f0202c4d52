"""Writers for report tables.

Reports are appended to a database over JDBC, or to Parquet tables in a
shared folder.  Parquet report tables are partitioned by ``run_id``: a run
writes its own partition with dynamic partition overwrite, so rerunning or
restarting a run replaces that run's rows instead of duplicating them, and
Spark's job commit makes each table's write all-or-nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    num_partitions: int | None = None,
) -> None:
    """Write a report to a database table over JDBC.

    ``mode='append'`` adds the rows again on every run, as a plain report log
    does; pass ``mode='overwrite'`` to replace the table.  ``num_partitions``
    caps the number of concurrent connections.
    """
    writer = df.write.mode(mode)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, mode=mode, properties=properties or {})


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write text cells as CSV that :mod:`marquee.sources.exports` reads back unchanged: null is empty, empty text is quoted."""
    options = {"escape": '"', "nullValue": None, "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.csv(path, header=header, **options)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to the SQL warehouse folder when no checkpoint folder is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base.removeprefix("file:"), *parts) if base.startswith("file:") else os.path.join(base, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the cluster's shared checkpoint folder.

    The folder is read from ``spark.checkpoint.dir``.  Where the session does
    not set it, a folder already set on the SparkContext stays, or else a
    ``_checkpoints`` folder under the SQL warehouse folder (shared storage on a
    cluster) is used.
    """
    present = spark.sparkContext.getCheckpointDir()
    if present and not spark.conf.get("spark.checkpoint.dir", None):
        return present
    location = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(location)
    return location


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_run_partition(df: DataFrame, path: str, run_id: str, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``run_id=<run_id>`` of the table at ``path``, replacing only that partition."""
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .format(fmt)
        .save(path)
    )
