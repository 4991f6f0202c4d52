"""Streaming jobs: results after stop-and-restart equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import ratings as rating_plans
from marquee.plans import reports, staging
from marquee.schemas import KEYWORD_SCHEMA, MOVIE_SCHEMA, RATING_SCHEMA
from marquee.sources import exports
from marquee.streaming import jobs as streaming
from marquee.streaming.jobs import hourly_ratings_batch


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, order: str, parts: int, folder: str) -> str:
    """Write ``df`` as ``parts`` files in ``order`` so a stream sees several arrivals."""
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        bounded.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    return folder


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    return os.path.join(data_root, request.param)


def _run_in_steps(run, parts):
    out = None
    for _ in range(parts + 1):
        out = run()
    return out


def test_genre_counts_resume_after_stops(spark, sample, scratch_dir):
    movies = exports.movies(spark, sample)
    src = _split(movies, "export_line", 3, os.path.join(scratch_dir, "in"))
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    out = _run_in_steps(
        lambda: streaming.streaming_genre_counts(spark, _stream_of(spark, src, MOVIE_SCHEMA), table, ck, trigger_once=True), 3
    )
    assert _rows(out) == _rows(reports.genre_counts(movies))


def test_keyword_counts_resume_after_stops(spark, sample, scratch_dir):
    kw = exports.keywords(spark, sample)
    src = _split(kw.withColumn("_o", F.monotonically_increasing_id()), "_o", 3, os.path.join(scratch_dir, "in"))
    stream = lambda: _stream_of(spark, src, KEYWORD_SCHEMA)
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    out = _run_in_steps(lambda: streaming.streaming_keyword_counts(spark, stream(), table, ck, trigger_once=True), 3)
    assert _rows(out) == _rows(reports.keyword_counts(kw))


def test_movie_upsert_newest_line_wins_even_when_older_arrives_later(spark, sample, scratch_dir):
    movies = exports.movies(spark, sample)
    # Newest lines first, so older versions of a movie arrive after newer ones.
    src = _split(movies.withColumn("_o", -F.col("export_line")), "_o", 3, os.path.join(scratch_dir, "in"))
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    run = lambda: streaming.streaming_movie_upsert(
        spark, _stream_of(spark, src, T.StructType(MOVIE_SCHEMA.fields + [T.StructField("_o", T.LongType())])).drop("_o"), table, ck, trigger_once=True
    )
    out = _run_in_steps(run, 3)
    assert _rows(out) == _rows(staging.movie_latest_versions(movies))


def test_rating_streams_resume_after_stops(spark, sample, scratch_dir):
    feed = exports.ratings(spark, sample)
    src = _split(feed, "received_at", 4, os.path.join(scratch_dir, "in"))
    stream = lambda: _stream_of(spark, src, RATING_SCHEMA)
    base = scratch_dir
    dedup = _run_in_steps(lambda: streaming.streaming_rating_dedup(
        spark, stream(), os.path.join(base, "d"), os.path.join(base, "dck"), trigger_once=True), 4)
    assert _rows(dedup) == _rows(feed.dropDuplicates(["user_id", "movie_id", "rated_at"]))
    stats = _run_in_steps(lambda: streaming.streaming_movie_rating_stats(
        spark, stream(), os.path.join(base, "s"), os.path.join(base, "sck"), trigger_once=True), 4)
    expected = rating_plans.movie_rating_stats(feed).select("movie_id", "raters", "mean_rating")
    got = {r.movie_id: (r.raters, r.mean_rating) for r in stats.collect()}
    want = {r.movie_id: (r.raters, r.mean_rating) for r in expected.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)
    hourly = _run_in_steps(lambda: streaming.streaming_hourly_movie_ratings(
        spark, stream(), feed, os.path.join(base, "h"), os.path.join(base, "hck"), trigger_once=True), 4)
    assert _rows(hourly) == _rows(hourly_ratings_batch(feed))


def test_rating_dedup_with_bounded_state(spark, sample, scratch_dir):
    feed = exports.ratings(spark, sample)
    src = _split(feed, "received_at", 3, os.path.join(scratch_dir, "in"))
    out = _run_in_steps(lambda: streaming.streaming_rating_dedup(
        spark, _stream_of(spark, src, RATING_SCHEMA), os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "ck"),
        trigger_once=True, copy_horizon="30 days"), 3)
    assert _rows(out) == _rows(feed.dropDuplicates(["user_id", "movie_id", "rated_at"]))
