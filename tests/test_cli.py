"""The command line runs jobs and writes their results."""

from __future__ import annotations

import os

from marquee.__main__ import available_jobs, main
from marquee.plans import reports
from marquee.sources import exports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_job_is_offered():
    jobs = available_jobs()
    assert {"genre_count_report", "all_reports_run", "streaming_genre_counts"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_job_result_written_as_parquet(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "genres")
    main(["genre_count_report", data, "--out", out])
    assert _rows(spark.read.parquet(out)) == _rows(reports.genre_counts(exports.movies(spark, data)))


def test_sql_command(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "sql")
    main(["sql", data, "--out", out, "--sql", "SELECT name, num FROM genre_counts"])
    expected = reports.genre_counts(exports.movies(spark, data)).select("name", "num")
    assert _rows(spark.read.parquet(out)) == _rows(expected)
