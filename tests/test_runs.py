"""Report runs: saved tables stay equal to a full recount across reruns, stops and increments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import reports, runs
from marquee.plans.staging import upsert_movies_by_id
from marquee.plans.staging import movie_latest_versions
from marquee.schemas import REPORT_TABLES
from marquee.sources import exports, snapshots


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_counts_equal_full_recount(spark, sample, scratch_dir):
    movies = exports.movies(spark, sample)
    middle = movies.agg(F.percentile_approx("export_line", 0.5)).first()[0]
    state = os.path.join(scratch_dir, "state")
    first = runs.incremental_genre_counts(movies.where(F.col("export_line") <= middle), state)
    assert _rows(first) == _rows(reports.genre_counts(movies.where(F.col("export_line") <= middle)))
    full = runs.incremental_genre_counts(movies, state)
    assert _rows(full) == _rows(reports.genre_counts(movies))
    again = runs.incremental_genre_counts(movies, state)
    assert _rows(again) == _rows(full)


def test_upsert_replaces_stale_and_partial_state(spark, sample, scratch_dir):
    movies = exports.movies(spark, sample)
    table = os.path.join(scratch_dir, "movies_type_num")
    # A stale finished snapshot with a name that no longer exists and a wrong count.
    stale = spark.createDataFrame([("Gone", 1, 5), ("Drama", 18, 1)], "name string, id int, num bigint")
    snapshots.write_snapshot(stale, table)
    # An unfinished snapshot of a stopped run: files without the commit marker.
    partial = os.path.join(table, "snapshot=1")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-0.txt"), "w") as f:
        f.write("not a finished snapshot")
    out = runs.report_rerun_upsert(spark, movies, table)
    assert _rows(out) == _rows(reports.genre_counts(movies))
    assert _rows(runs.report_rerun_upsert(spark, movies, table)) == _rows(out)


def test_all_reports_run_counts_and_rerun(spark, sample, scratch_dir):
    movies, keywords = exports.movies(spark, sample), exports.keywords(spark, sample)
    out_dir = os.path.join(scratch_dir, "reports")
    result = runs.all_reports_run(spark, movies, keywords, out_dir, run_id="r1")
    written = {r.report: r.rows for r in result.collect()}
    assert set(written) == set(REPORT_TABLES.values())
    for name, (fn, source) in reports.SAVED_REPORTS.items():
        expected = fn(movies if source == "movies" else keywords)
        saved = runs.read_report(spark, out_dir, REPORT_TABLES[name], "r1").drop("run_id")
        assert written[REPORT_TABLES[name]] == expected.count()
        assert _rows(saved) == _rows(expected)
    decode = result.schema["report"].metadata["decode_counts"]
    assert decode["genres_cells"] == movies.where(F.col("genres").isNotNull()).count()
    runs.all_reports_run(spark, movies, keywords, out_dir, run_id="r1")
    table = REPORT_TABLES["genre_count_report"]
    assert runs.read_report(spark, out_dir, table).count() == written[table]
    runs.all_reports_run(spark, movies, keywords, out_dir, run_id="r2")
    assert runs.read_report(spark, out_dir, table).count() == 2 * written[table]


def test_movie_upsert_keeps_newest_line(spark, sample, scratch_dir):
    movies = exports.movies(spark, sample)
    table = os.path.join(scratch_dir, "movies_by_id")
    newer = movies.where(F.col("export_line") > 300)
    older = movies.where(F.col("export_line") <= 300)
    upsert_movies_by_id(newer, table)
    out = upsert_movies_by_id(older, table)
    assert _rows(out) == _rows(movie_latest_versions(movies))


def test_latest_versions_after_a_changed_export(spark, sample, scratch_dir):
    from marquee import jobs

    table = exports.movies(spark, sample)
    table.where("export_line <= 300").write.parquet(f"{scratch_dir}/movies.parquet")
    assert _rows(jobs.movie_latest_versions(spark, scratch_dir)) == _rows(movie_latest_versions(table.where("export_line <= 300")))
    changed = table.where("export_line > 100").withColumn("title", F.lit("New title"))
    changed.write.mode("overwrite").parquet(f"{scratch_dir}/movies.parquet")
    assert _rows(jobs.movie_latest_versions(spark, scratch_dir)) == _rows(movie_latest_versions(changed))


def test_all_reports_run_to_a_database(spark, sample, scratch_dir):
    from marquee.sources.sinks import read_jdbc

    movies, keywords = exports.movies(spark, sample), exports.keywords(spark, sample)
    # A database of its own per run: appends to a table accumulate by design.
    url = f"jdbc:derby:memory:{os.path.basename(scratch_dir).replace('-', '_')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    only = ["genre_count_report", "keyword_count_report", "runtime_vote_points"]
    result = runs.all_reports_run(spark, movies, keywords, os.path.join(scratch_dir, "r"), only=only,
                                  writer=runs.jdbc_report_writer(url, props))
    written = {r.report: r.rows for r in result.collect()}
    assert set(written) == {REPORT_TABLES[n] for n in only}
    for name in only:
        fn, source = reports.SAVED_REPORTS[name]
        back = read_jdbc(spark, url, REPORT_TABLES[name], props)
        assert back.count() == written[REPORT_TABLES[name]]
        assert _rows(back) == _rows(fn(movies if source == "movies" else keywords))


def test_failed_report_leaves_no_partial_table(spark, sample, scratch_dir, monkeypatch):
    movies, keywords = exports.movies(spark, sample), exports.keywords(spark, sample)
    out_dir = os.path.join(scratch_dir, "reports")

    def failing(m):
        # Fails inside the tasks, after the job has started writing.
        return m.select(F.when(F.col("export_line") > 0, F.raise_error(F.lit("report failed"))).alias("x"))

    monkeypatch.setitem(reports.SAVED_REPORTS, "genre_vote_report", (failing, "movies"))
    with pytest.raises(Exception, match="report failed"):
        runs.all_reports_run(spark, movies, keywords, out_dir, run_id="bad")
    failed_table = os.path.join(out_dir, REPORT_TABLES["genre_vote_report"])
    assert not os.path.exists(os.path.join(failed_table, "run_id=bad"))
    for name, (fn, source) in reports.SAVED_REPORTS.items():
        if name == "genre_vote_report":
            continue
        path = os.path.join(out_dir, REPORT_TABLES[name], "run_id=bad")
        if os.path.exists(path):
            saved = runs.read_report(spark, out_dir, REPORT_TABLES[name], "bad").drop("run_id")
            assert _rows(saved) == _rows(fn(movies if source == "movies" else keywords))
