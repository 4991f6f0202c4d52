"""Jobs compared with brute-force Python versions over the sample tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from marquee import jobs
from tests import brute
from tests.helpers import assert_same, bag, keyed

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    frames = {
        t: pd.read_parquet(os.path.join(path, f"{t}.parquet"))
        for t in ("movies", "movie_keywords", "ratings")
    }
    for df in frames.values():
        df.replace({float("nan"): None}, inplace=True)
    return path, frames


CASES = [
    ("genre_count_report", ["name"], lambda f: brute.genre_counts(f["movies"])),
    ("yearly_count_revenue_report", ["year"], lambda f: brute.yearly_count_revenue(f["movies"])),
    ("genre_year_count_report", ["type", "year"], lambda f: brute.genre_year_counts(f["movies"])),
    ("country_count_report", ["short"], lambda f: brute.country_counts(f["movies"])),
    ("country_counts_named", ["short"], lambda f: brute.country_counts_named(f["movies"])),
    ("genre_revenue_report", ["type"], lambda f: brute.genre_revenue(f["movies"])),
    ("genre_vote_report", ["type"], lambda f: brute.genre_avg_vote(f["movies"])),
    ("keyword_count_report", ["keyword"], lambda f: brute.keyword_counts(f["movie_keywords"])),
    ("country_company_report", ["country", "company"], lambda f: brute.country_company_counts(f["movies"])),
    ("list_decode_failures", ["column_name"], lambda f: brute.list_decode_failures(f["movies"], f["movie_keywords"])),
    ("numeric_cell_rejects", ["export_line", "column_name"], lambda f: brute.numeric_cell_rejects(f["movies"])),
    ("duplicate_movie_ids", ["id"], lambda f: brute.duplicate_movie_ids(f["movies"])),
    ("genre_median_runtime", ["type"], lambda f: brute.genre_median_runtime(f["movies"])),
    ("genre_keyword_counts", ["type", "keyword"], lambda f: brute.genre_keyword_counts(f["movies"], f["movie_keywords"])),
    ("movie_rating_stats", ["movie_id"], lambda f: brute.movie_rating_stats(f["ratings"])),
    ("keyword_name_variants", ["norm"], lambda f: brute.keyword_name_variants(f["movie_keywords"])),
]


@pytest.mark.parametrize("name,key,oracle", CASES, ids=[c[0] for c in CASES])
def test_keyed_results(spark, sample, name, key, oracle):
    path, frames = sample
    actual = keyed(getattr(jobs, name)(spark, path), key)
    assert_same(actual, oracle(frames))


def test_current_ratings(spark, sample):
    path, frames = sample
    actual = keyed(jobs.current_ratings(spark, path), ["user_id", "movie_id"])
    expected = brute.current_ratings(frames["ratings"])
    assert set(actual) == set(expected)
    for k, (rating, rated_at, versions) in expected.items():
        got = actual[k]
        assert got[0] == rating and got[2] == versions
        assert pd.Timestamp(got[1]).tz_localize(None) == pd.Timestamp(rated_at).tz_localize(None)


@pytest.mark.parametrize("name,oracle", [
    ("runtime_revenue_points", brute.runtime_revenue),
    ("runtime_vote_points", brute.runtime_vote),
])
def test_point_bags(spark, sample, name, oracle):
    path, frames = sample
    assert bag(getattr(jobs, name)(spark, path)) == oracle(frames["movies"])
