"""Long and malformed cells, extreme numbers, empty exports and repeated calls of saving jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions.lists import decode_list
from marquee.plans import catalogue, reports
from marquee.plans.approximate import approx_revenue_quartiles_per_genre
from marquee.schemas import MOVIE_SCHEMA
from marquee.sources.exports import ratings_stream
from marquee.streaming.jobs import hourly_ratings_batch, streaming_hourly_movie_ratings


def movies_of(spark, rows):
    """Made-up export rows; columns not given are null."""
    names = MOVIE_SCHEMA.fieldNames()
    full = [tuple({"export_line": i, "id": i, **row}.get(n) for n in names) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, MOVIE_SCHEMA)


def test_long_and_trailing_list_cells(spark):
    element = "{'id': 1, 'name': 'None \\' of \"these\"'}, "
    cells = ["[" + element * 25_000 + "None, {'id': None, 'name': 'xNone None'}]"]
    cells += ["[{'id': 1, 'name': 'a'}]]", "[{'id': 1, 'name': 'a'}] junk ]", "{'id': 1, 'name': 'a'}, {'id': 2, 'name': 'b'}", "{'id': 1, 'name': 'a'}"]
    df = spark.createDataFrame(list(enumerate(cells)), "n int, genres string").select("n", decode_list("genres").alias("e"))
    found = {r.n: r.e for r in df.collect()}
    assert len(cells[0]) > 1_000_000 and len(found[0]) == 25_001
    assert found[0][-1].name == "xNone None" and found[0][-1].id is None
    assert found[1] is None and found[2] is None and found[3] is None
    assert [e.name for e in found[4]] == ["a"]


def test_growth_joins_calendar_years(spark):
    rows = [{"release_date": f"{y}/1/1", "revenue": r} for y, r in (("0999", "10"), ("1000", "20"), ("9999", "30"), ("9998", "15"))]
    out = {r.year: r.prev_revenue for r in catalogue.yearly_revenue_growth(movies_of(spark, rows)).collect()}
    assert out == {"0999": None, "1000": 10, "9998": None, "9999": 15}


def test_quartiles_are_observed_values(spark):
    big = 2**53 + 1
    rows = [{"genres": "[{'id': 1, 'name': 'A'}]", "revenue": str(big)}] * 3
    row = approx_revenue_quartiles_per_genre(movies_of(spark, rows)).first()
    assert (row.num, row.q1, row.q2, row.q3) == (3, big, big, big)


def test_saving_jobs_on_clean_and_empty_exports(spark, scratch_dir):
    for name, rows in (("clean", [{"revenue": "1", "genres": "[]"}]), ("empty", [])):
        folder = os.path.join(scratch_dir, name)
        movies_of(spark, rows).write.parquet(f"{folder}/movies.parquet")
        first = jobs.numeric_cell_rejects(spark, folder)
        jobs.numeric_cell_rejects(spark, folder)
        assert first.collect() == []
        staged = jobs.movie_staging(spark, folder)
        jobs.movie_staging(spark, folder)
        assert staged.count() == len(rows)
        assert jobs.streaming_genre_counts(spark, folder).collect() == []
        assert jobs.streaming_movie_upsert(spark, folder).count() == len(rows)


def test_report_jobs_save_their_rows_and_read_csv(spark, scratch_dir, data_root):
    data = f"{data_root}/sf0.001"
    for name, (report, source) in reports.SAVED_REPORTS.items():
        table = {"movies": "movies", "keywords": "movie_keywords"}[source]
        expected = report(spark.read.parquet(f"{data}/{table}.parquet"))
        job = next(j for j in vars(jobs).values() if callable(j) and report.__name__ in getattr(j, "__code__", jobs.movies.__code__).co_names and "_save_report" in j.__code__.co_names)
        for _ in range(2):
            saved = job(spark, data)
            assert saved.columns == expected.columns, name
            assert saved.exceptAll(expected).isEmpty() and expected.exceptAll(saved).isEmpty(), name
    raw = movies_of(spark, [{"genres": "[{'id': 18, 'name': 'Drama'}]", "overview": 'Two\nlines, "quoted"'}] * 2)
    raw.coalesce(1).write.csv(f"{scratch_dir}/movies.csv", header=True, escape='"')
    assert [tuple(r) for r in jobs.genre_count_report(spark, scratch_dir).collect()] == [("Drama", 18, 2)] or jobs.genre_count_report(
        spark, scratch_dir
    ).select("name", "num").collect() == [("Drama", 2)]


def test_late_events_in_separate_files_count(spark, scratch_dir):
    at = lambda h, m: dt.datetime(2018, 1, 1, h, m)
    events = [(1, 7, 4.0, at(10, 5), at(10, 6)), (2, 7, 3.0, at(11, 30), at(11, 31)), (3, 7, 5.0, at(10, 5), at(11, 35)), (4, 7, 2.0, at(15, 0), at(15, 1))]
    schema = "user_id long, movie_id long, rating double, rated_at timestamp, received_at timestamp"
    for i, event in enumerate(events):
        spark.createDataFrame([event], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ratings.parquet")
    batch = spark.read.parquet(f"{scratch_dir}/ratings.parquet")
    found = streaming_hourly_movie_ratings(
        spark, ratings_stream(spark, scratch_dir, max_files_per_trigger=1), batch, f"{scratch_dir}/table", f"{scratch_dir}/ck"
    )
    expected = hourly_ratings_batch(batch)
    assert sorted(found.select("window_start", "num").collect()) == sorted(expected.select("window_start", "num").collect())
    assert found.agg(F.sum("num")).first()[0] == 4


def test_hourly_ratings_drop_copies_in_the_state_of_their_window(spark, scratch_dir, monkeypatch):
    from marquee.streaming import jobs

    at = dt.datetime(2016, 5, 1, 10, 5)  # made-up events, one delivered twice
    schema = "user_id long, movie_id long, rating double, rated_at timestamp, received_at timestamp"
    rows = [(1, 7, 3.0, at, at), (1, 7, 3.0, at, at), (2, 7, 4.0, at, at), (2, 8, 4.0, at + dt.timedelta(days=1), at + dt.timedelta(days=1))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in")
    queries, run = [], jobs.run_until_caught_up
    monkeypatch.setattr(jobs, "run_until_caught_up", lambda *a: queries.append(run(*a)) or queries[-1])
    source = spark.read.parquet(f"{scratch_dir}/in")
    found = streaming_hourly_movie_ratings(
        spark, spark.readStream.schema(schema).parquet(f"{scratch_dir}/in"), source, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    assert sorted((r.movie_id, r.num) for r in found.collect()) == [(7, 2), (8, 1)]
    assert len(queries[0].lastProgress["stateOperators"]) == 1
