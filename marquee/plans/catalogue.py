"""Catalogue analytics over genres, years, countries, companies and keywords.

All measures follow the cleaning rules of the saved reports: numbers are valid
only when their text passes validation, years are the text before the first
``/`` of the release date, and every movie row counts unless a query says it
uses each movie's latest export.  Joins between keyword lists and movies go
through each movie id's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import is_numeric_year, release_year
from marquee.functions.lists import decode_list, decode_raw, distinct_names
from marquee.functions.lists_sql import elements_sql
from marquee.functions.numbers import rating, runtime_minutes, whole_number
from marquee.operators.latest import latest_per_key
from marquee.operators.evaluate import select_once
from marquee.operators.ranking import top_n_per_group
from marquee.operators.unnest import list_elements
from marquee.plans.reports import COUNTRY_COMPANY_COUNTS_SQL, country_company_counts


def _count():
    return F.count(F.lit(1)).alias("num")


def genre_year_revenue(movies: DataFrame) -> DataFrame:
    """``(type, year, num, revenue)`` over dated rows with a valid revenue."""
    rows = movies.select(
        "genres", release_year("release_date").alias("year"), whole_number("revenue").alias("r")
    ).where(F.col("year").isNotNull() & F.col("r").isNotNull())
    e = list_elements(rows, "genres", keep=["year", "r"])
    return e.groupBy(F.col("e.name").alias("type"), "year").agg(_count(), F.sum("r").alias("revenue"))


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """``(genre_a, genre_b, num)``: rows listing both of two different genres, ``genre_a < genre_b``.

    Pairs are formed within one row's small genre set, then counted with a
    partial aggregate.
    """
    names = F.array_sort(distinct_names(decode_list("genres")))
    rows = select_once(movies, names.alias("g")).where(F.size("g") >= 2)
    pairs = F.flatten(
        F.transform(
            "g",
            lambda a, i: F.transform(
                F.slice("g", i + 2, F.size("g")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
            ),
        )
    )
    return rows.select(F.explode(pairs).alias("p")).groupBy("p.genre_a", "p.genre_b").agg(_count())


def company_counts(movies: DataFrame) -> DataFrame:
    """``(company, num)``: every listed production company element."""
    e = list_elements(movies, "production_companies")
    return e.groupBy(F.col("e.name").alias("company")).agg(_count())


def company_revenue(movies: DataFrame) -> DataFrame:
    """``(company, num, revenue)``: each listed company gets the row's full revenue."""
    rows = movies.select("production_companies", whole_number("revenue").alias("r")).where(F.col("r").isNotNull())
    e = list_elements(rows, "production_companies", keep=["r"])
    return e.groupBy(F.col("e.name").alias("company")).agg(_count(), F.sum("r").alias("revenue"))


def country_revenue(movies: DataFrame) -> DataFrame:
    """``(short, num, revenue)``: each listed country code gets the row's full revenue."""
    rows = movies.select("production_countries", whole_number("revenue").alias("r")).where(F.col("r").isNotNull())
    e = list_elements(rows, "production_countries", keep=["r"])
    return e.groupBy(F.col("e.iso_3166_1").alias("short")).agg(_count(), F.sum("r").alias("revenue"))


def country_genre_counts(movies: DataFrame) -> DataFrame:
    """``(short, type, num)``: every (country element, genre element) pair of a row counts once."""
    rows = select_once(
        movies,
        F.transform(decode_list("production_countries"), lambda c: c["iso_3166_1"]).alias("c"),
        F.transform(decode_list("genres"), lambda g: g["name"]).alias("g"),
    ).where((F.size("c") > 0) & (F.size("g") > 0))
    pairs = rows.select(F.explode("c").alias("short"), "g").select("short", F.explode("g").alias("type"))
    return pairs.groupBy("short", "type").agg(_count())


def country_year_counts(movies: DataFrame) -> DataFrame:
    """``(short, year, num)``: country elements per release year."""
    dated = movies.select("production_countries", release_year("release_date").alias("year")).where(
        F.col("year").isNotNull()
    )
    e = list_elements(dated, "production_countries", keep=["year"])
    return e.groupBy(F.col("e.iso_3166_1").alias("short"), "year").agg(_count())


def _positive_runtime_genres(movies: DataFrame) -> DataFrame:
    rows = movies.select("genres", runtime_minutes("runtime").alias("t")).where(F.col("t") > 0)
    return list_elements(rows, "genres", keep=["t"]).select(F.col("e.name").alias("type"), "t")


def genre_runtime_stats(movies: DataFrame) -> DataFrame:
    """``(type, num, avg_time, min_time, max_time)`` over rows with a positive runtime."""
    e = _positive_runtime_genres(movies)
    return e.groupBy("type").agg(
        _count(), F.avg("t").alias("avg_time"), F.min("t").alias("min_time"), F.max("t").alias("max_time")
    )


def genre_median_runtime(movies: DataFrame) -> DataFrame:
    """``(type, num, median_time)``: exact lower median (rank ``ceil(n/2)``) of positive runtimes.

    Runtimes are first counted per (genre, runtime); a running sum over those
    few distinct values per genre then locates the median rank, so no genre's
    values are ever gathered in one place.
    """
    e = _positive_runtime_genres(movies)
    counts = e.groupBy("type", "t").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("type").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy("type")
    ranked = counts.select(
        "type", "t", F.sum("c").over(w).alias("cum"), F.sum("c").over(wt).alias("n")
    ).where(F.col("cum") >= F.ceil(F.col("n") / 2))
    return ranked.groupBy("type").agg(F.first("n").alias("num"), F.min("t").alias("median_time"))


def yearly_avg_vote(movies: DataFrame) -> DataFrame:
    """``(year, num, vote)``: rated rows and their mean rating per release year."""
    rows = movies.select(release_year("release_date").alias("year"), rating("vote_average").alias("v"))
    return (
        rows.where(F.col("year").isNotNull() & F.col("v").isNotNull())
        .groupBy("year")
        .agg(_count(), F.avg("v").alias("vote"))
    )


def _bucket(t):
    return (F.floor(t / 10) * 10).cast("int")


def runtime_bucket_revenue(movies: DataFrame) -> DataFrame:
    """``(bucket, num, revenue, avg_revenue)`` per ten-minute runtime bucket."""
    rows = movies.select(runtime_minutes("runtime").alias("t"), whole_number("revenue").alias("r")).where(
        (F.col("t") > 0) & F.col("r").isNotNull()
    )
    return rows.groupBy(_bucket(F.col("t")).alias("bucket")).agg(
        _count(), F.sum("r").alias("revenue"), F.avg("r").alias("avg_revenue")
    )


def runtime_bucket_vote(movies: DataFrame) -> DataFrame:
    """``(bucket, num, vote)``: mean rating per ten-minute runtime bucket."""
    rows = movies.select(runtime_minutes("runtime").alias("t"), rating("vote_average").alias("v")).where(
        (F.col("t") > 0) & F.col("v").isNotNull()
    )
    return rows.groupBy(_bucket(F.col("t")).alias("bucket")).agg(_count(), F.avg("v").alias("vote"))


def vote_histogram(movies: DataFrame) -> DataFrame:
    """``(bin, num)``: valid ratings in half-point bins ``floor(vote*2)/2``."""
    # Ratings have no sign, so subtracting the fraction is floor; it stays in
    # double arithmetic and cannot overflow for very large valid ratings.
    twice = rating("vote_average") * 2
    rows = movies.select(((twice - twice % 1) / 2).alias("bin")).where(F.col("bin").isNotNull())
    return rows.groupBy("bin").agg(_count())


def latest_movies(movies: DataFrame, columns: list[str]) -> DataFrame:
    """Latest export row per movie id, restricted to ``columns`` (id and export_line added)."""
    cols = ["id", "export_line"] + [c for c in columns if c not in ("id", "export_line")]
    return latest_per_key(movies.select(*cols), "id", "export_line")


def language_counts(movies: DataFrame) -> DataFrame:
    """``(original_language, num)``: movie ids per language of their latest export."""
    latest = latest_movies(movies, ["original_language"])
    return latest.groupBy("original_language").agg(_count())


def top_revenue_per_year(movies: DataFrame, n: int = 10) -> DataFrame:
    """``(year, rank, id, title, revenue)``: the ``n`` highest-revenue movies of each year."""
    latest = latest_movies(movies, ["title", "release_date", "revenue"])
    rows = latest.select(
        release_year("release_date").alias("year"), "id", "title", whole_number("revenue").alias("revenue")
    ).where(F.col("year").isNotNull() & (F.col("revenue") > 0))
    top = top_n_per_group(rows, ["year"], [F.col("revenue").desc(), F.col("id").asc()], n)
    return top.select("year", F.col("rank").cast("int"), "id", "title", "revenue")


def _movie_keyword_names(keywords: DataFrame) -> DataFrame:
    """Distinct ``(id, keyword)`` pairs over all keyword rows of each movie id."""
    e = list_elements(keywords, "keywords", keep=["id"]).where(F.col("e.name").isNotNull())
    return e.select("id", F.col("e.name").alias("keyword")).distinct()


def _latest_genre_sets(movies: DataFrame) -> DataFrame:
    """``(id, types)``: distinct non-null genre names of each movie id's latest row."""
    latest = latest_movies(movies, ["genres"])
    return select_once(latest, F.col("id"), distinct_names(decode_list("genres")).alias("types"))


def genre_keyword_pairs(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(id, type, keyword)``: each movie's distinct genres crossed with its distinct keywords.

    Repeated keyword rows collapse in the distinct; ids without a movie drop out of the join.
    """
    kw = _movie_keyword_names(keywords)
    genres = _latest_genre_sets(movies).where(F.size("types") > 0)
    joined = kw.join(genres, "id")
    return joined.select("id", F.explode("types").alias("type"), "keyword")


def genre_keyword_counts(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(type, keyword, num)``: movies carrying both a genre and a keyword."""
    return genre_keyword_pairs(movies, keywords).groupBy("type", "keyword").agg(_count())


def top_keywords_per_genre(movies: DataFrame, keywords: DataFrame, n: int = 20) -> DataFrame:
    """``(type, rank, keyword, num)``: the ``n`` most frequent keywords of each genre."""
    counts = genre_keyword_counts(movies, keywords)
    top = top_n_per_group(counts, ["type"], [F.col("num").desc(), F.col("keyword").asc()], n)
    return top.select("type", F.col("rank").cast("int"), "keyword", "num")


def keyword_year_trends(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, year, num)``: movies of each release year carrying each keyword."""
    latest = latest_movies(movies, ["release_date"])
    years = latest.select("id", release_year("release_date").alias("year")).where(F.col("year").isNotNull())
    joined = _movie_keyword_names(keywords).join(years, "id")
    return joined.groupBy("keyword", "year").agg(_count())


def genre_share_per_year(movies: DataFrame) -> DataFrame:
    """``(year, type, num, share)``: genre elements per year and their share of the year's elements."""
    from marquee.plans.reports import genre_year_counts

    counts = genre_year_counts(movies)
    w = Window.partitionBy("year")
    return counts.select("year", "type", "num", (F.col("num") / F.sum("num").over(w)).alias("share"))


def yearly_revenue_growth(movies: DataFrame) -> DataFrame:
    """``(year, revenue, prev_revenue, growth)`` for four-digit years with a valid revenue.

    The previous calendar year is joined by value, so a gap year gives a null.
    """
    rows = movies.select(release_year("release_date").alias("year"), whole_number("revenue").alias("r")).where(
        is_numeric_year("year") & F.col("r").isNotNull()
    )
    per_year = rows.groupBy("year").agg(F.sum("r").alias("revenue"))
    prev = per_year.select(
        (F.col("year").cast("int") + 1).alias("next_year"), F.col("revenue").alias("prev_revenue")
    )
    out = per_year.join(prev, F.col("year").cast("int") == F.col("next_year"), "left")
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("year", "revenue", "prev_revenue", growth.alias("growth"))


def cumulative_movies_per_year(movies: DataFrame) -> DataFrame:
    """``(year, num, total)``: movie ids released per four-digit year and the running total.

    There are at most 10,000 four-digit years, so the final running sum over
    the per-year counts is a bounded single-partition window.
    """
    latest = latest_movies(movies, ["release_date"])
    years = latest.select(release_year("release_date").alias("year")).where(is_numeric_year("year"))
    per_year = years.groupBy("year").agg(_count())
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("year", "num", F.sum("num").over(w).alias("total"))


def genre_weighted_vote(movies: DataFrame) -> DataFrame:
    """``(type, votes, vote)``: rating per genre weighted by vote count."""
    rows = movies.select("genres", rating("vote_average").alias("v"), whole_number("vote_count").alias("c")).where(
        F.col("v").isNotNull() & F.col("c").isNotNull()
    )
    e = list_elements(rows, "genres", keep=["v", "c"])
    g = e.groupBy(F.col("e.name").alias("type")).agg(
        F.sum("c").alias("votes"), F.sum(F.col("v") * F.col("c")).alias("wsum")
    )
    return g.select("type", "votes", F.when(F.col("votes") != 0, F.col("wsum") / F.col("votes")).alias("vote"))


def genre_return_on_budget(movies: DataFrame) -> DataFrame:
    """``(type, num, budget, revenue, ratio)`` over rows with positive valid budget and revenue."""
    rows = movies.select(
        "genres", whole_number("budget").alias("b"), whole_number("revenue").alias("r")
    ).where((F.col("b") > 0) & (F.col("r") > 0))
    e = list_elements(rows, "genres", keep=["b", "r"])
    g = e.groupBy(F.col("e.name").alias("type")).agg(
        _count(), F.sum("b").alias("budget"), F.sum("r").alias("revenue")
    )
    return g.withColumn("ratio", F.col("revenue") / F.col("budget"))


def top_companies_per_country(movies: DataFrame, n: int = 10) -> DataFrame:
    """``(country, rank, company, num)``: companies most often listed first beside each first country."""
    counts = country_company_counts(movies)
    order = [F.col("num").desc(), F.col("company").asc_nulls_last()]
    top = top_n_per_group(counts, ["country"], order, n)
    return top.select("country", F.col("rank").cast("int"), "company", "num")


# DuckDB SQL versions, used to check the DataFrame plans.
_YEAR = "split_part(release_date, '/', 1)"
_REV = "CASE WHEN regexp_full_match(revenue, '[0-9]+') THEN TRY_CAST(revenue AS BIGINT) END"
_BUDGET = "CASE WHEN regexp_full_match(budget, '[0-9]+') THEN TRY_CAST(budget AS BIGINT) END"
_VCOUNT = "CASE WHEN regexp_full_match(vote_count, '[0-9]+') THEN TRY_CAST(vote_count AS BIGINT) END"
_VOTE = "CASE WHEN regexp_full_match(vote_average, '[0-9.]+') THEN TRY_CAST(vote_average AS DOUBLE) END"
_RT = "TRY_CAST(regexp_extract(runtime, '^([+-]?[0-9]+)(\\.0+)?$', 1) AS INTEGER)"
_LATEST = "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)"


def _sub(select: str) -> str:
    return f"({select})"


GENRE_YEAR_REVENUE_SQL = f"""
SELECT e_name AS "type", year, count(*) AS num, CAST(sum(r) AS BIGINT) AS revenue
FROM {elements_sql(_sub(f"SELECT genres, {_YEAR} AS year, {_REV} AS r FROM movies"), 'genres', 'year, r')}
WHERE year IS NOT NULL AND r IS NOT NULL GROUP BY e_name, year"""

GENRE_COOCCURRENCE_SQL = f"""
WITH g AS (SELECT DISTINCT export_line, e_name FROM {elements_sql('movies', 'genres', 'export_line')} WHERE e_name IS NOT NULL)
SELECT a.e_name AS genre_a, b.e_name AS genre_b, count(*) AS num
FROM g a JOIN g b ON a.export_line = b.export_line AND a.e_name < b.e_name GROUP BY 1, 2"""

COMPANY_COUNTS_SQL = f"""
SELECT e_name AS company, count(*) AS num FROM {elements_sql('movies', 'production_companies', 'export_line')} GROUP BY e_name"""

COMPANY_REVENUE_SQL = f"""
SELECT e_name AS company, count(*) AS num, CAST(sum(r) AS BIGINT) AS revenue
FROM {elements_sql(_sub(f"SELECT production_companies, {_REV} AS r FROM movies"), 'production_companies', 'r')}
WHERE r IS NOT NULL GROUP BY e_name"""

COUNTRY_REVENUE_SQL = f"""
SELECT e_iso_3166_1 AS short, count(*) AS num, CAST(sum(r) AS BIGINT) AS revenue
FROM {elements_sql(_sub(f"SELECT production_countries, {_REV} AS r FROM movies"), 'production_countries', 'r')}
WHERE r IS NOT NULL GROUP BY e_iso_3166_1"""

COUNTRY_GENRE_COUNTS_SQL = f"""
SELECT c.e_iso_3166_1 AS short, g.e_name AS "type", count(*) AS num
FROM {elements_sql('movies', 'production_countries', 'export_line')} c
JOIN {elements_sql('movies', 'genres', 'export_line')} g USING (export_line) GROUP BY 1, 2"""

COUNTRY_YEAR_COUNTS_SQL = f"""
SELECT e_iso_3166_1 AS short, year, count(*) AS num
FROM {elements_sql(_sub(f"SELECT production_countries, {_YEAR} AS year FROM movies"), 'production_countries', 'year')}
WHERE year IS NOT NULL GROUP BY 1, 2"""

_GENRE_RUNTIMES = f"""(SELECT e_name AS "type", t FROM {elements_sql(_sub(f"SELECT genres, {_RT} AS t FROM movies"), 'genres', 't')} WHERE t > 0)"""

GENRE_RUNTIME_STATS_SQL = f"""
SELECT "type", count(*) AS num, avg(t) AS avg_time, min(t) AS min_time, max(t) AS max_time FROM {_GENRE_RUNTIMES} GROUP BY 1"""

GENRE_MEDIAN_RUNTIME_SQL = f"""
SELECT "type", count(*) AS num, quantile_disc(t, 0.5) AS median_time FROM {_GENRE_RUNTIMES} GROUP BY 1"""

YEARLY_AVG_VOTE_SQL = f"""
SELECT year, count(*) AS num, avg(v) AS vote FROM (SELECT {_YEAR} AS year, {_VOTE} AS v FROM movies)
WHERE year IS NOT NULL AND v IS NOT NULL GROUP BY year"""

RUNTIME_BUCKET_REVENUE_SQL = f"""
SELECT CAST(floor(t / 10) * 10 AS INTEGER) AS bucket, count(*) AS num, CAST(sum(r) AS BIGINT) AS revenue, avg(r) AS avg_revenue
FROM (SELECT {_RT} AS t, {_REV} AS r FROM movies) WHERE t > 0 AND r IS NOT NULL GROUP BY 1"""

RUNTIME_BUCKET_VOTE_SQL = f"""
SELECT CAST(floor(t / 10) * 10 AS INTEGER) AS bucket, count(*) AS num, avg(v) AS vote
FROM (SELECT {_RT} AS t, {_VOTE} AS v FROM movies) WHERE t > 0 AND v IS NOT NULL GROUP BY 1"""

VOTE_HISTOGRAM_SQL = f"""
SELECT floor(v * 2) / 2 AS bin, count(*) AS num FROM (SELECT {_VOTE} AS v FROM movies) WHERE v IS NOT NULL GROUP BY 1"""

LANGUAGE_COUNTS_SQL = f"""SELECT original_language, count(*) AS num FROM {_LATEST} GROUP BY 1"""

TOP_REVENUE_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, id, title, revenue FROM (
  SELECT year, id, title, revenue, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, id) AS rank
  FROM (SELECT {_YEAR} AS year, id, title, {_REV} AS revenue FROM {_LATEST})
  WHERE year IS NOT NULL AND revenue > 0) WHERE rank <= 10"""

_GENRE_KEYWORD_PAIRS = f"""(
  SELECT DISTINCT g.id, g.e_name AS "type", k.e_name AS keyword
  FROM {elements_sql(_LATEST, 'genres', 'id')} g
  JOIN {elements_sql('movie_keywords', 'keywords', 'id')} k USING (id)
  WHERE g.e_name IS NOT NULL AND k.e_name IS NOT NULL)"""

GENRE_KEYWORD_COUNTS_SQL = f"""SELECT "type", keyword, count(*) AS num FROM {_GENRE_KEYWORD_PAIRS} GROUP BY 1, 2"""

TOP_KEYWORDS_PER_GENRE_SQL = f"""
SELECT "type", CAST(rank AS INTEGER) AS rank, keyword, num FROM (
  SELECT *, row_number() OVER (PARTITION BY "type" ORDER BY num DESC, keyword) AS rank FROM ({GENRE_KEYWORD_COUNTS_SQL}))
WHERE rank <= 20"""

KEYWORD_YEAR_TRENDS_SQL = f"""
SELECT keyword, year, count(*) AS num FROM (
  SELECT DISTINCT m.id, m.year, k.e_name AS keyword
  FROM (SELECT id, {_YEAR} AS year FROM {_LATEST}) m
  JOIN {elements_sql('movie_keywords', 'keywords', 'id')} k USING (id)
  WHERE m.year IS NOT NULL AND k.e_name IS NOT NULL) GROUP BY 1, 2"""

GENRE_SHARE_PER_YEAR_SQL = f"""
SELECT year, "type", num, num / sum(num) OVER (PARTITION BY year) AS share FROM (
  SELECT e_name AS "type", year, count(*) AS num
  FROM {elements_sql(_sub(f"SELECT genres, {_YEAR} AS year FROM movies WHERE release_date IS NOT NULL"), 'genres', 'year')}
  GROUP BY 1, 2)"""

YEARLY_REVENUE_GROWTH_SQL = f"""
WITH y AS (
  SELECT year, CAST(sum(r) AS BIGINT) AS revenue FROM (SELECT {_YEAR} AS year, {_REV} AS r FROM movies)
  WHERE regexp_full_match(year, '[0-9]{{4}}') AND r IS NOT NULL GROUP BY year)
SELECT y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN y.revenue / p.revenue - 1 END AS growth
FROM y LEFT JOIN y p ON CAST(p.year AS INTEGER) = CAST(y.year AS INTEGER) - 1"""

CUMULATIVE_MOVIES_PER_YEAR_SQL = f"""
SELECT year, num, CAST(sum(num) OVER (ORDER BY year) AS BIGINT) AS total FROM (
  SELECT {_YEAR} AS year, count(*) AS num FROM {_LATEST}
  WHERE regexp_full_match({_YEAR}, '[0-9]{{4}}') GROUP BY 1)"""

GENRE_WEIGHTED_VOTE_SQL = f"""
SELECT e_name AS "type", CAST(sum(c) AS BIGINT) AS votes,
       CASE WHEN sum(c) <> 0 THEN sum(v * c) / sum(c) END AS vote
FROM {elements_sql(_sub(f"SELECT genres, {_VOTE} AS v, {_VCOUNT} AS c FROM movies"), 'genres', 'v, c')}
WHERE v IS NOT NULL AND c IS NOT NULL GROUP BY 1"""

GENRE_RETURN_ON_BUDGET_SQL = f"""
SELECT e_name AS "type", count(*) AS num, CAST(sum(b) AS BIGINT) AS budget, CAST(sum(r) AS BIGINT) AS revenue,
       sum(r) / sum(b) AS ratio
FROM {elements_sql(_sub(f"SELECT genres, {_BUDGET} AS b, {_REV} AS r FROM movies"), 'genres', 'b, r')}
WHERE b > 0 AND r > 0 GROUP BY 1"""

TOP_COMPANIES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, company, num FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY num DESC, company NULLS LAST) AS rank
  FROM ({COUNTRY_COMPANY_COUNTS_SQL})) WHERE rank <= 10"""


def company_year_revenue(movies: DataFrame) -> DataFrame:
    """``(company, year, num, revenue)``: rows and total revenue per first-listed company and release year.

    Over rows with a release date, a valid revenue and a non-null object at
    position 0 of a usable company list; the company name may be null.
    """
    first = F.get(decode_raw("production_companies", "production_companies"), 0)
    rows = select_once(
        movies, first.alias("m"), release_year("release_date").alias("year"), whole_number("revenue").alias("r")
    ).where(F.col("m").isNotNull() & F.col("year").isNotNull() & F.col("r").isNotNull())
    return rows.groupBy(F.col("m.name").alias("company"), "year").agg(_count(), F.sum("r").alias("revenue"))


COMPANY_YEAR_REVENUE_SQL = f"""
SELECT c.e_name AS company, m.year, count(*) AS num, CAST(sum(m.r) AS BIGINT) AS revenue
FROM (SELECT * FROM {elements_sql('movies', 'production_companies', 'export_line')} WHERE pos = 0) c
JOIN (SELECT export_line, {_YEAR} AS year, {_REV} AS r FROM movies) m USING (export_line)
WHERE m.year IS NOT NULL AND m.r IS NOT NULL GROUP BY 1, 2"""
