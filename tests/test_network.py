"""Similarity, components and approximate queries against brute force."""

from __future__ import annotations

import math
import os
from random import Random

import pandas as pd
import pytest
from marquee.plans import approximate
from marquee.sources import exports
from marquee.sources.sinks import ensure_checkpoint_dir
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    path = os.path.join(data_root, request.param)
    frames = {t: pd.read_parquet(os.path.join(path, f"{t}.parquet")) for t in ("movies", "movie_keywords", "ratings")}
    for df in frames.values():
        df.replace({float("nan"): None}, inplace=True)
    return path, frames


def test_components_on_a_chain(spark):
    ensure_checkpoint_dir(spark)
    from marquee.operators.components import connected_components

    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("lonely",)], "node string")
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1)], "u string, v string")
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert out["lonely"] == "lonely"
    assert {out[f"n{i:03d}"] for i in range(n)} == {"n000"}


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    from marquee.operators import components

    def no_round(edges):
        raise AssertionError("another round")

    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(components, "_large_star", no_round)
    nodes = spark.range(9).toDF("node")
    edges = spark.createDataFrame([(1, 0), (0, 2), (3, 0), (3, 0), (5, 4), (6, 6), (7, None)], "u long, v long")
    out = {r.node: r.component for r in components.connected_components(nodes, edges).collect()}
    assert out == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_approx_top_keywords_bounds(spark, sample):
    path, frames = sample
    exact = {k[0]: v[0] for k, v in brute.keyword_counts(frames["movie_keywords"]).items() if k[0] is not None}
    total = sum(exact.values())
    got = {r.keyword: r.est for r in approximate.approx_top_keywords(exports.keywords(spark, path)).collect()}
    assert len(got) == 100
    assert all(abs(exact[k] - v) <= 0.001 * total for k, v in got.items())
    hundredth = sorted(exact.values(), reverse=True)[99]
    must = [k for k, v in exact.items() if v > hundredth + 0.001 * total]
    assert set(must) <= set(got)


def test_approx_raters_within_five_percent(spark, sample):
    path, frames = sample
    exact = frames["ratings"].groupby("movie_id")["user_id"].nunique().to_dict()
    got = {r.movie_id: r.raters for r in approximate.approx_raters_per_movie(exports.ratings(spark, path)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quartiles_ranks(spark, sample):
    path, frames = sample
    vals = {}
    for r in brute.records(frames["movies"]):
        rev = brute.whole(r["revenue"])
        if rev is None or rev <= 0:
            continue
        for _, e in brute.elements(r["genres"], "genres"):
            vals.setdefault(e["name"], []).append(rev)
    out = approximate.approx_revenue_quartiles_per_genre(exports.movies(spark, path)).collect()
    assert {r.type for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.type])
        n = len(v)
        assert r.num == n
        for p, q in [(0.25, r.q1), (0.5, r.q2), (0.75, r.q3)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_approx_distinct_keywords_within_five_percent(spark, sample):
    path, frames = sample
    pairs = brute.genre_keyword_counts(frames["movies"], frames["movie_keywords"])
    exact = {}
    for (genre, keyword) in pairs:
        exact.setdefault(genre, set()).add(keyword)
    got = {r.type: r.keywords for r in approximate.approx_distinct_keywords_per_genre(
        exports.movies(spark, path), exports.keywords(spark, path)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - len(k)) <= 0.05 * len(k) for g, k in exact.items())
