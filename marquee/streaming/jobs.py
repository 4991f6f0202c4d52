"""Streaming jobs over the exports and the rating feed.

Each job reads its input with ``readStream`` in stored order, keeps its state
in the checkpoint folder given by the caller (on the cluster's shared
storage), and writes its result table next to it.  ``run_until_caught_up``
processes everything available and stops; starting the same job again with the
same folders resumes from the checkpoint without losing or re-counting rows.
State is kept in RocksDB so it can exceed executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import decode_raw
from marquee.operators.latest import latest_per_key
from marquee.streaming.keyed_log import read_current, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_until_caught_up(writer, checkpoint: str, trigger_once: bool = False):
    """Start ``writer`` with ``checkpoint``, process all available input, wait, and return the query."""
    trig = {"once": True} if trigger_once else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _genre_elements(stream: DataFrame) -> DataFrame:
    e = stream.select("export_line", F.posexplode(decode_raw("genres", "genres")).alias("pos", "e"))
    return e.where(F.col("e").isNotNull() & F.col("e.name").isNotNull())


def genre_counts_stream(stream: DataFrame) -> DataFrame:
    """Running genre counts with the id of each name's last element (update mode)."""
    e = _genre_elements(stream)
    return e.groupBy(F.col("e.name").alias("name")).agg(
        F.max_by("e.id", F.struct("export_line", "pos")).alias("id"), F.count(F.lit(1)).alias("num")
    )


def keyword_counts_stream(stream: DataFrame) -> DataFrame:
    """Running keyword counts; a null name is its own group (update mode)."""
    e = stream.select(F.explode(decode_raw("keywords", "keywords")).alias("e")).where(F.col("e").isNotNull())
    return e.groupBy(F.col("e.name").alias("keyword")).agg(F.count(F.lit(1)).alias("num"))


def _keyed_update_job(spark: SparkSession, agg: DataFrame, table: str, checkpoint: str, trigger_once: bool = False):
    _use_rocksdb(spark)
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, bid, table))
    return run_until_caught_up(writer, checkpoint, trigger_once)


def streaming_genre_counts(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> DataFrame:
    """Keep genre counts current in the keyed table at ``table``; return the current table."""
    counts = genre_counts_stream(stream)
    _keyed_update_job(spark, counts, table, checkpoint, trigger_once)
    return read_current(spark, table, ["name"], counts.schema).select("name", "id", "num")


def streaming_keyword_counts(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> DataFrame:
    """Keep keyword counts current in the keyed table at ``table``; return the current table."""
    counts = keyword_counts_stream(stream)
    _keyed_update_job(spark, counts, table, checkpoint, trigger_once)
    return read_current(spark, table, ["keyword"], counts.schema).select("keyword", "num")


def streaming_movie_upsert(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> DataFrame:
    """Upsert export rows into a movies table keyed by id, the greatest export_line winning.

    Each batch keeps its newest row per id; reading takes the greatest
    export_line across batches, so an older line arriving later never wins.
    """
    columns = stream.columns

    def upsert(df: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(df, "id", "export_line", columns=columns), batch_id, table)

    writer = stream.writeStream.foreachBatch(upsert)
    run_until_caught_up(writer, checkpoint, trigger_once)
    return read_current(spark, table, ["id"], stream.schema, order="export_line").select(*columns)


def streaming_rating_dedup(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger_once: bool = False,
    copy_horizon: str | None = None,
) -> DataFrame:
    """Append each distinct rating event once to the Parquet table at ``table``.

    By default redelivered copies are dropped however late they arrive: the
    dedup state keeps every event key (in RocksDB, spread over the shuffle
    partitions).  With ``copy_horizon`` (for example ``"7 days"``) the state
    only covers copies received within that delay of the first delivery,
    which bounds it by the feed's rate times the horizon.  The file sink's
    commit log makes the output exactly-once across restarts.
    """
    _use_rocksdb(spark)
    keys = ["user_id", "movie_id", "rated_at"]
    if copy_horizon:
        deduped = stream.withWatermark("received_at", copy_horizon).dropDuplicatesWithinWatermark(keys)
    else:
        deduped = stream.dropDuplicates(keys)
    writer = deduped.writeStream.format("parquet").option("path", table).outputMode("append")
    run_until_caught_up(writer, checkpoint, trigger_once)
    return spark.read.parquet(table)


HOUR_MICROS = 3_600_000_000


def _hour_start(ts: str):
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_MICROS) * HOUR_MICROS)


def hourly_ratings_batch(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Batch form of the hourly counts: distinct events accepted by the lateness rule."""
    e = events.dropDuplicates(["user_id", "movie_id", "rated_at"]).withColumn("window_start", _hour_start("rated_at"))
    limit = F.unix_micros("window_start") + HOUR_MICROS + lateness_seconds * 1_000_000
    return e.where(F.unix_micros("received_at") < limit).groupBy("movie_id", "window_start").agg(
        F.count(F.lit(1)).alias("num")
    )


def streaming_hourly_movie_ratings(
    spark: SparkSession, stream: DataFrame, source: DataFrame, table: str, checkpoint: str, trigger_once: bool = False
) -> DataFrame:
    """Rating events per movie and UTC hour of ``rated_at``, accepting events up to an hour late.

    An event counts when its ``received_at`` is before the end of its window
    plus one hour, so up to two hours after ``rated_at``.  The stream uses a
    watermark of two hours on ``rated_at`` and append mode, so each window is written once, after it closes.  When the
    input is caught up, windows the watermark has not yet closed are computed
    from ``source`` (the same input as a batch, read only from those hours) so
    the returned table covers everything processed so far.
    """
    _use_rocksdb(spark)
    events = stream.withWatermark("rated_at", "2 hours").withColumn("window_start", _hour_start("rated_at"))
    limit = F.unix_micros("window_start") + 2 * HOUR_MICROS
    # Copies of an event fall into one window, so its set of events drops them without a state of their own.
    counted = events.where(F.unix_micros("received_at") < limit).groupBy(
        "movie_id", F.window("rated_at", "1 hour").alias("w")
    ).agg(F.size(F.collect_set(F.struct("user_id", "rated_at"))).cast("long").alias("num"))
    out = counted.select("movie_id", F.col("w.start").alias("window_start"), "num")
    writer = out.writeStream.format("parquet").option("path", table).outputMode("append")
    query = run_until_caught_up(writer, checkpoint, trigger_once)
    closed = spark.read.schema(out.schema).parquet(table)
    watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark")
    open_from = F.to_timestamp(F.lit(watermark or "1970-01-01T00:00:00.000Z"))
    recent = source.where(F.col("rated_at") >= open_from - F.expr("INTERVAL 1 HOUR"))
    still_open = hourly_ratings_batch(recent).where(
        F.unix_micros("window_start") + HOUR_MICROS > F.unix_micros(open_from)
    )
    return closed.unionByName(still_open.join(closed.select("movie_id", "window_start"), ["movie_id", "window_start"], "left_anti"))


def streaming_movie_rating_stats(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = False) -> DataFrame:
    """Per-movie raters and mean current rating, kept current from the rating stream.

    The stream keeps each (user, movie) pair's current rating as state - the
    latest ``rated_at`` wins even if it arrives first - and writes changed
    pairs to a keyed log; per-movie statistics aggregate the current pairs.
    """
    _use_rocksdb(spark)
    current = stream.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at")
    )
    writer = current.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, bid, table))
    run_until_caught_up(writer, checkpoint, trigger_once)
    pairs = read_current(spark, table, ["user_id", "movie_id"], current.schema, order="rated_at")
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"))


def job_folders(base: str, name: str) -> tuple[str, str]:
    """``(table, checkpoint)`` folders of streaming job ``name`` under ``base``."""
    return os.path.join(base, name, "table"), os.path.join(base, name, "checkpoint")
