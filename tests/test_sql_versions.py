"""Each query against its DuckDB SQL version over the same sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from marquee import jobs
from marquee.plans import catalogue, discovery, ratings, reports, staging, validation

# query -> (SQL version, key columns; None for a bag of rows)
CASES = {
    "genre_count_report": (reports.GENRE_COUNTS_SQL, ["name"]),
    "yearly_count_revenue_report": (reports.YEARLY_COUNT_REVENUE_SQL, ["year"]),
    "genre_year_count_report": (reports.GENRE_YEAR_COUNTS_SQL, ["type", "year"]),
    "country_count_report": (reports.COUNTRY_COUNTS_SQL, ["short"]),
    "country_counts_named": (reports.COUNTRY_COUNTS_NAMED_SQL, ["short"]),
    "genre_revenue_report": (reports.GENRE_REVENUE_SQL, ["type"]),
    "genre_vote_report": (reports.GENRE_AVG_VOTE_SQL, ["type"]),
    "runtime_revenue_points": (reports.RUNTIME_REVENUE_SQL, None),
    "runtime_vote_points": (reports.RUNTIME_VOTE_SQL, None),
    "keyword_count_report": (reports.KEYWORD_COUNTS_SQL, ["keyword"]),
    "country_company_report": (reports.COUNTRY_COMPANY_COUNTS_SQL, ["country", "company"]),
    "numeric_cell_rejects": (staging.NUMERIC_CELL_REJECTS_SQL, ["export_line", "column_name"]),
    "list_decode_failures": (staging.LIST_DECODE_FAILURES_SQL, ["column_name"]),
    "movie_genre_rows": (staging.MOVIE_GENRE_ROWS_SQL, ["export_line", "pos"]),
    "first_country_company": (staging.FIRST_COUNTRY_COMPANY_SQL, ["export_line"]),
    "movie_latest_versions": (staging.MOVIE_LATEST_VERSIONS_SQL, ["id"]),
    "duplicate_movie_ids": (validation.DUPLICATE_MOVIE_IDS_SQL, ["id"]),
    "movies_without_keywords": (validation.MOVIES_WITHOUT_KEYWORDS_SQL, ["id"]),
    "keywords_without_movies": (validation.KEYWORDS_WITHOUT_MOVIES_SQL, ["id"]),
    "genre_id_conflicts": (validation.GENRE_ID_CONFLICTS_SQL, ["name"]),
    "country_name_conflicts": (validation.COUNTRY_NAME_CONFLICTS_SQL, ["short"]),
    "genre_year_revenue": (catalogue.GENRE_YEAR_REVENUE_SQL, ["type", "year"]),
    "genre_cooccurrence": (catalogue.GENRE_COOCCURRENCE_SQL, ["genre_a", "genre_b"]),
    "company_counts": (catalogue.COMPANY_COUNTS_SQL, ["company"]),
    "company_revenue": (catalogue.COMPANY_REVENUE_SQL, ["company"]),
    "country_revenue": (catalogue.COUNTRY_REVENUE_SQL, ["short"]),
    "country_genre_counts": (catalogue.COUNTRY_GENRE_COUNTS_SQL, ["short", "type"]),
    "country_year_counts": (catalogue.COUNTRY_YEAR_COUNTS_SQL, ["short", "year"]),
    "genre_runtime_stats": (catalogue.GENRE_RUNTIME_STATS_SQL, ["type"]),
    "genre_median_runtime": (catalogue.GENRE_MEDIAN_RUNTIME_SQL, ["type"]),
    "yearly_avg_vote": (catalogue.YEARLY_AVG_VOTE_SQL, ["year"]),
    "runtime_bucket_revenue": (catalogue.RUNTIME_BUCKET_REVENUE_SQL, ["bucket"]),
    "runtime_bucket_vote": (catalogue.RUNTIME_BUCKET_VOTE_SQL, ["bucket"]),
    "vote_histogram": (catalogue.VOTE_HISTOGRAM_SQL, ["bin"]),
    "language_counts": (catalogue.LANGUAGE_COUNTS_SQL, ["original_language"]),
    "top_revenue_per_year": (catalogue.TOP_REVENUE_PER_YEAR_SQL, ["year", "rank"]),
    "genre_keyword_counts": (catalogue.GENRE_KEYWORD_COUNTS_SQL, ["type", "keyword"]),
    "top_keywords_per_genre": (catalogue.TOP_KEYWORDS_PER_GENRE_SQL, ["type", "rank"]),
    "keyword_year_trends": (catalogue.KEYWORD_YEAR_TRENDS_SQL, ["keyword", "year"]),
    "genre_share_per_year": (catalogue.GENRE_SHARE_PER_YEAR_SQL, ["year", "type"]),
    "yearly_revenue_growth": (catalogue.YEARLY_REVENUE_GROWTH_SQL, ["year"]),
    "cumulative_movies_per_year": (catalogue.CUMULATIVE_MOVIES_PER_YEAR_SQL, ["year"]),
    "genre_weighted_vote": (catalogue.GENRE_WEIGHTED_VOTE_SQL, ["type"]),
    "genre_return_on_budget": (catalogue.GENRE_RETURN_ON_BUDGET_SQL, ["type"]),
    "top_companies_per_country": (catalogue.TOP_COMPANIES_PER_COUNTRY_SQL, ["country", "rank"]),
    "current_ratings": (ratings.CURRENT_RATINGS_SQL, ["user_id", "movie_id"]),
    "movie_rating_stats": (ratings.MOVIE_RATING_STATS_SQL, ["movie_id"]),
    "vote_average_check": (ratings.VOTE_AVERAGE_CHECK_SQL, ["id"]),
    "genre_rating_mean": (ratings.GENRE_RATING_MEAN_SQL, ["type"]),
    "daily_rating_activity": (ratings.DAILY_RATING_ACTIVITY_SQL, ["day"]),
    "late_rating_report": (ratings.LATE_RATING_REPORT_SQL, ["day"]),
    "rating_feed_health": (ratings.RATING_FEED_HEALTH_SQL, ["day"]),
    "genre_rating_trend": (ratings.GENRE_RATING_TREND_SQL, ["type", "year"]),
    "user_rating_profile": (ratings.USER_RATING_PROFILE_SQL, ["user_id"]),
    "movie_rating_history": (ratings.MOVIE_RATING_HISTORY_SQL, ["movie_id", "month"]),
    "weekly_movie_chart": (ratings.WEEKLY_MOVIE_CHART_SQL, ["week", "rank"]),
    "rater_retention": (ratings.RATER_RETENTION_SQL, ["cohort", "month_offset"]),
    "also_liked_movies": (discovery.ALSO_LIKED_MOVIES_SQL, ["movie_id", "rank"]),
    "movie_search_index": (discovery.MOVIE_SEARCH_INDEX_SQL, ["word", "id"]),
    "movie_profiles": (discovery.MOVIE_PROFILES_SQL, ["id"]),
    "top_rated_per_genre": (discovery.TOP_RATED_PER_GENRE_SQL, ["type", "rank"]),
    "keyword_cooccurrence_top": (discovery.KEYWORD_COOCCURRENCE_TOP_SQL, ["keyword", "rank"]),
    "movie_change_log": (validation.MOVIE_CHANGE_LOG_SQL, ["export_line", "field"]),
    "company_year_revenue": (catalogue.COMPANY_YEAR_REVENUE_SQL, ["company", "year"]),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(cols, tuples):
    return [tuple(_norm(v) for v in t) for t in tuples]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("movies", "movie_keywords", "ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_version(spark, duck, name):
    path, con = duck
    sql, key = CASES[name]
    df = getattr(jobs, name)(spark, path)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    expected = _rows(cols, res.fetchall())
    actual = _rows(cols, [tuple(r) for r in df.collect()])
    if key is None:
        assert Counter(actual) == Counter(expected)
    else:
        idx = [cols.index(k) for k in key]
        exp = {tuple(r[i] for i in idx): r for r in expected}
        act = {tuple(r[i] for i in idx): r for r in actual}
        assert len(exp) == len(expected) and len(act) == len(actual)
        assert set(act) == set(exp), (sorted(set(act) - set(exp), key=str)[:5], sorted(set(exp) - set(act), key=str)[:5])
        bad = [(k, act[k], exp[k]) for k in exp if act[k] != exp[k]]
        assert not bad, bad[:3]
