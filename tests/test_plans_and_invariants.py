"""Physical-plan checks and invariants of the saved reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import ratings, reports
from marquee.sources import exports
from tests.helpers import bag


def _rounded(df):
    """Bag of rows with doubles rounded to 9 places (sums of doubles depend on order in the last bits)."""
    return bag(df).__class__(
        {tuple(round(v, 9) if isinstance(v, float) else v for v in k): c for k, c in bag(df).items()}
    )


@pytest.fixture(scope="module")
def tables(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    return {"movies": exports.movies(spark, path), "keywords": exports.keywords(spark, path)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports.SAVED_REPORTS))
def test_report_plan_is_one_shuffle_without_python(tables, name):
    fn, source = reports.SAVED_REPORTS[name]
    plan = _plan(fn(tables[source]))
    assert plan.count("Exchange ") <= 1, plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_report_scan_reads_only_needed_columns(spark, tables):
    df = reports.genre_revenue(tables["movies"])
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<genres:string,revenue:string>" in explained


@pytest.mark.parametrize("name", sorted(reports.SAVED_REPORTS))
def test_reports_do_not_depend_on_partitioning(spark, tables, name):
    fn, source = reports.SAVED_REPORTS[name]
    base = _rounded(fn(tables[source]))
    for parts in (1, 5):
        shuffled = tables[source].repartition(parts, F.rand(seed=parts))
        assert _rounded(fn(shuffled)) == base


def test_genre_years_sum_to_genre_counts(tables):
    dated = tables["movies"].where(F.col("release_date").isNotNull())
    by_year = reports.genre_year_counts(dated).where(F.col("type").isNotNull())
    summed = {r.type: r.n for r in by_year.groupBy("type").agg(F.sum("num").alias("n")).collect()}
    assert summed == {r.name: r.num for r in reports.genre_counts(dated).collect()}


def test_named_country_counts_agree_with_plain_counts(tables):
    named = {r.short: r.num for r in reports.country_counts_named(tables["movies"]).collect()}
    plain = {r.short: r.num for r in reports.country_counts(tables["movies"]).collect() if r.short is not None}
    assert named == plain


RATINGS = "movie_id long, user_id long, rating double, rated_at timestamp"


def test_rating_history_shuffles_single_ratings_once(spark):
    """One exchange by user and movie, one of the sums by month, one for the running sums."""
    plan = _plan(ratings.movie_rating_history(spark.createDataFrame([], RATINGS)))
    assert plan.count("Exchange ") == 3, plan


def test_rating_history_of_copies_and_rows_with_nulls(spark):
    """Made-up ratings: copies, a re-rating within a month, and a null in each column."""
    at = lambda month, day: dt.datetime(2020, month, day, 12, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, 4.0, at(1, 5)), (1, 1, 3.0, at(1, 20)), (1, 1, 3.0, at(1, 20)), (1, 1, 5.0, at(3, 1)),
        (1, 2, 2.0, None), (1, 2, 2.0, None), (1, 2, 4.0, at(2, 1)),
        (1, 3, 1.0, None), (1, 3, 1.0, None),
        (1, 4, None, at(1, 9)), (1, 4, 3.0, at(2, 9)),
        (1, None, 2.0, at(1, 7)), (None, 1, 1.0, at(1, 8)),
    ]
    feed = spark.createDataFrame(rows, RATINGS).repartition(3)
    found = {tuple(r) for r in ratings.movie_rating_history(feed).collect()}
    assert found == {
        (None, dt.date(2020, 1, 1), 1, 1.0),
        (1, None, 2, None), (1, dt.date(2020, 1, 1), 5, 1.0), (1, dt.date(2020, 2, 1), 7, 12 / 7), (1, dt.date(2020, 3, 1), 7, 2.0),
    }
