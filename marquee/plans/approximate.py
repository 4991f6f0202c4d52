"""Aggregates that may be approximate, each with its error bound.

* distinct keywords per genre and raters per movie are counted exactly: distinct
  pairs are removed map-side and spread over tasks by the whole pair;
* quartiles come from KLL sketches of whole numbers, which merge map-side and
  return observed values;
* the top keywords come from Spark's frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import whole_number
from marquee.operators.unnest import list_elements
from marquee.plans.catalogue import genre_keyword_pairs

# Size of the quantile sketches: a rank error of about 0.06 %.
QUANTILE_K = 4096


def approx_distinct_keywords_per_genre(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(type, keywords)``: distinct keyword names over each genre's movies."""
    pairs = genre_keyword_pairs(movies, keywords).select("type", "keyword").distinct()
    return pairs.groupBy("type").agg(F.count("keyword").alias("keywords"))


def approx_revenue_quartiles_per_genre(movies: DataFrame) -> DataFrame:
    """``(type, num, q1, q2, q3)``: approximate quartiles of positive revenue per genre element."""
    rows = movies.select("genres", whole_number("revenue").alias("r")).where(F.col("r") > 0)
    e = list_elements(rows, "genres", keep=["r"])
    g = e.groupBy(F.col("e.name").alias("type")).agg(
        F.count(F.lit(1)).alias("num"), F.expr(f"kll_sketch_agg_bigint(r, {QUANTILE_K})").alias("sketch")
    )
    quartiles = [F.expr(f"kll_sketch_get_quantile_bigint(sketch, {i / 4}D)").alias(f"q{i}") for i in (1, 2, 3)]
    return g.select("type", "num", *quartiles)


def approx_top_keywords(keywords: DataFrame, n: int = 100, tracked: int = 100_000) -> DataFrame:
    """``(keyword, est)``: the ``n`` most frequent keyword names, estimated in one pass.

    Counts are exact while there are fewer than three quarters of ``tracked``
    different keywords; beyond, each is off by at most ``3.5 / tracked`` of all.
    """
    names = list_elements(keywords, "keywords").select(F.col("e.name").alias("keyword")).where("keyword is not null")
    top = names.agg(F.expr(f"approx_top_k(keyword, {10 * n}, {tracked})").alias("top"))
    est = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("keyword"), F.col("t.count").alias("est"))
    return est.orderBy(F.col("est").desc(), F.col("keyword").asc()).limit(n)


def approx_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, raters)``: distinct users per movie.

    Counted exactly: (movie, user) pairs are deduplicated map-side and
    shuffled on the pair, so the most-rated movie is spread over many tasks,
    and the per-movie counts are then combined from partial counts.
    """
    pairs = ratings.select("movie_id", "user_id").distinct()
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
