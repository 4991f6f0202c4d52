"""The ten saved catalogue reports.

Each report is a function of the raw export DataFrame(s) returning the report
rows.  Cells are validated per report, so a bad cell only removes its row from
the reports that need that cell.  Every movie row counts, repeated exports
included, and names compare exactly.  "Last" labels are those of the element
with the greatest ``(export_line, position in list)``, which is independent of
partitioning and shuffle order.

Each plan is scan -> decode/filter -> partial aggregate -> one shuffle -> final
aggregate; the two point reports need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import release_year
from marquee.functions.lists import decode_raw
from marquee.functions.lists_sql import elements_sql as _el
from marquee.functions.numbers import rating, runtime_minutes, whole_number
from marquee.operators.evaluate import select_once
from marquee.operators.unnest import list_elements

def num():
    """Row count named ``num``."""
    return F.count(F.lit(1)).alias("num")


def _last(value: str):
    """Value of the element with the greatest (export_line, pos)."""
    return F.max_by(value, F.struct("export_line", "pos"))


def _order_key():
    """(export_line, pos) as one decimal(38,0) number, ordered the same way.

    Positions are below 2**31, and any 64-bit export line times 2**31 stays
    within 29 digits.  A numeric ordering key lets ``max_by`` with a numeric
    value run as a hash aggregate instead of sorting every element.
    """
    return (F.col("export_line").cast("decimal(38,0)") * F.lit(2**31) + F.col("pos")).cast("decimal(38,0)")


def genre_counts(movies: DataFrame) -> DataFrame:
    """``(name, id, num)``: occurrences of each genre name, with the id of its last element.

    A genre listed twice in one movie counts twice; elements without a name are left out.
    """
    e = list_elements(movies, "genres", keep=["export_line"])
    return (
        e.where(F.col("e.name").isNotNull())
        .groupBy(F.col("e.name").alias("name"))
        .agg(F.max_by("e.id", _order_key()).alias("id"), num())
    )


def yearly_count_revenue(movies: DataFrame, sep: str = "/") -> DataFrame:
    """``(year, num, revenue)`` over rows with a release date and a valid revenue (zero is valid)."""
    rows = movies.select(release_year("release_date", sep).alias("year"), whole_number("revenue").alias("r"))
    return (
        rows.where(F.col("year").isNotNull() & F.col("r").isNotNull())
        .groupBy("year")
        .agg(num(), F.sum("r").alias("revenue"))
    )


def genre_year_counts(movies: DataFrame, sep: str = "/") -> DataFrame:
    """``(type, year, num)``: genre elements per release year; a null name is its own group."""
    dated = movies.where(F.col("release_date").isNotNull()).withColumn("year", release_year("release_date", sep))
    e = list_elements(dated, "genres", keep=["year"])
    return e.groupBy(F.col("e.name").alias("type"), "year").agg(num())


def country_counts(movies: DataFrame) -> DataFrame:
    """``(short, num)``: every listed production-country code; elements without a code group as null."""
    e = list_elements(movies, "production_countries")
    return e.groupBy(F.col("e.iso_3166_1").alias("short")).agg(num())


def country_counts_named(movies: DataFrame) -> DataFrame:
    """``(short, name, num)``: country-code counts with the name of the code's last element."""
    e = list_elements(movies, "production_countries", keep=["export_line"])
    return (
        e.where(F.col("e.iso_3166_1").isNotNull())
        .groupBy(F.col("e.iso_3166_1").alias("short"))
        .agg(_last("e.name").alias("name"), num())
    )


def genre_revenue(movies: DataFrame) -> DataFrame:
    """``(type, revenue)``: each genre element gets its movie's full revenue, so totals overlap."""
    rows = movies.select("genres", whole_number("revenue").alias("r")).where(F.col("r").isNotNull())
    e = list_elements(rows, "genres", keep=["r"])
    return e.groupBy(F.col("e.name").alias("type")).agg(F.sum("r").alias("revenue"))


def genre_avg_vote(movies: DataFrame) -> DataFrame:
    """``(type, vote)``: unweighted mean rating per genre element over rows with a valid rating."""
    rows = movies.select("genres", rating("vote_average").alias("v")).where(F.col("v").isNotNull())
    e = list_elements(rows, "genres", keep=["v"])
    return e.groupBy(F.col("e.name").alias("type")).agg(F.avg("v").alias("vote"))


def runtime_revenue(movies: DataFrame) -> DataFrame:
    """``(time, revenue)``: one point per row with a positive runtime and a valid revenue."""
    rows = movies.select(runtime_minutes("runtime").alias("time"), whole_number("revenue").alias("revenue"))
    return rows.where((F.col("time") > 0) & F.col("revenue").isNotNull())


def runtime_vote(movies: DataFrame) -> DataFrame:
    """``(time, vote)``: one point per row with a positive runtime and a valid rating."""
    rows = movies.select(runtime_minutes("runtime").alias("time"), rating("vote_average").alias("vote"))
    return rows.where((F.col("time") > 0) & F.col("vote").isNotNull())


def keyword_counts(keywords: DataFrame) -> DataFrame:
    """``(keyword, num)``: occurrences of each whole keyword phrase (case-sensitive, untrimmed)."""
    e = list_elements(keywords, "keywords")
    return e.groupBy(F.col("e.name").alias("keyword")).agg(num())


def first_country_and_company(movies: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows whose country and company lists both have a non-null object at position 0.

    Returns ``(*keep, c, m)`` with ``c`` the first country and ``m`` the first company.
    """
    rows = select_once(
        movies,
        *[F.col(k) for k in keep],
        F.get(decode_raw("production_countries", "production_countries"), 0).alias("c"),
        F.get(decode_raw("production_companies", "production_companies"), 0).alias("m"),
    )
    return rows.where(F.col("c").isNotNull() & F.col("m").isNotNull())


def country_company_counts(movies: DataFrame) -> DataFrame:
    """``(country, company, num)``: rows per first-listed country name and first-listed company name."""
    firsts = first_country_and_company(movies)
    return firsts.groupBy(F.col("c.name").alias("country"), F.col("m.name").alias("company")).agg(num())


# Report name -> (function, input table) for the saved reports.
SAVED_REPORTS = {
    "genre_count_report": (genre_counts, "movies"),
    "yearly_count_revenue_report": (yearly_count_revenue, "movies"),
    "genre_year_count_report": (genre_year_counts, "movies"),
    "country_count_report": (country_counts, "movies"),
    "genre_revenue_report": (genre_revenue, "movies"),
    "genre_vote_report": (genre_avg_vote, "movies"),
    "runtime_revenue_points": (runtime_revenue, "movies"),
    "runtime_vote_points": (runtime_vote, "movies"),
    "keyword_count_report": (keyword_counts, "keywords"),
    "country_company_report": (country_company_counts, "movies"),
}


# The reports in DuckDB SQL over tables ``movies`` and ``movie_keywords``,
# used to check the DataFrame plans.
_YEAR = "split_part(release_date, '/', 1)"
_REVENUE = "CASE WHEN regexp_full_match(revenue, '[0-9]+') THEN TRY_CAST(revenue AS BIGINT) END"
_VOTE = "CASE WHEN regexp_full_match(vote_average, '[0-9.]+') THEN TRY_CAST(vote_average AS DOUBLE) END"
_RUNTIME = "TRY_CAST(regexp_extract(runtime, '^([+-]?[0-9]+)(\\.0+)?$', 1) AS INTEGER)"

GENRE_COUNTS_SQL = f"""
SELECT e_name AS name, arg_max_null(e_id, (export_line, pos)) AS id, count(*) AS num
FROM {_el('movies', 'genres', 'export_line')} WHERE e_name IS NOT NULL GROUP BY e_name"""

YEARLY_COUNT_REVENUE_SQL = f"""
SELECT year, count(*) AS num, CAST(sum(r) AS BIGINT) AS revenue
FROM (SELECT {_YEAR} AS year, {_REVENUE} AS r FROM movies)
WHERE year IS NOT NULL AND r IS NOT NULL GROUP BY year"""

GENRE_YEAR_COUNTS_SQL = f"""
SELECT e_name AS "type", year, count(*) AS num
FROM {_el('(SELECT genres, ' + _YEAR + ' AS year FROM movies WHERE release_date IS NOT NULL)', 'genres', 'year')}
GROUP BY e_name, year"""

COUNTRY_COUNTS_SQL = f"""
SELECT e_iso_3166_1 AS short, count(*) AS num
FROM {_el('movies', 'production_countries', 'export_line')} GROUP BY e_iso_3166_1"""

COUNTRY_COUNTS_NAMED_SQL = f"""
SELECT e_iso_3166_1 AS short, arg_max_null(e_name, (export_line, pos)) AS name, count(*) AS num
FROM {_el('movies', 'production_countries', 'export_line')} WHERE e_iso_3166_1 IS NOT NULL GROUP BY e_iso_3166_1"""

GENRE_REVENUE_SQL = f"""
SELECT e_name AS "type", CAST(sum(r) AS BIGINT) AS revenue
FROM {_el('(SELECT genres, ' + _REVENUE + ' AS r FROM movies)', 'genres', 'r')} WHERE r IS NOT NULL GROUP BY e_name"""

GENRE_AVG_VOTE_SQL = f"""
SELECT e_name AS "type", avg(v) AS vote
FROM {_el('(SELECT genres, ' + _VOTE + ' AS v FROM movies)', 'genres', 'v')} WHERE v IS NOT NULL GROUP BY e_name"""

RUNTIME_REVENUE_SQL = f"""
SELECT "time", revenue FROM (SELECT {_RUNTIME} AS "time", {_REVENUE} AS revenue FROM movies)
WHERE "time" > 0 AND revenue IS NOT NULL"""

RUNTIME_VOTE_SQL = f"""
SELECT "time", vote FROM (SELECT {_RUNTIME} AS "time", {_VOTE} AS vote FROM movies)
WHERE "time" > 0 AND vote IS NOT NULL"""

KEYWORD_COUNTS_SQL = f"""
SELECT e_name AS keyword, count(*) AS num FROM {_el('movie_keywords', 'keywords', 'id')} GROUP BY e_name"""

_FIRSTS = f"""(
  SELECT c.export_line, c.id, c.e_iso_3166_1 AS country_code, c.e_name AS country_name, m.e_name AS company_name
  FROM (SELECT * FROM {_el('movies', 'production_countries', 'export_line, id')} WHERE pos = 0) c
  JOIN (SELECT * FROM {_el('movies', 'production_companies', 'export_line')} WHERE pos = 0) m USING (export_line)
)"""

COUNTRY_COMPANY_COUNTS_SQL = f"""
SELECT country_name AS country, company_name AS company, count(*) AS num FROM {_FIRSTS}
GROUP BY country_name, company_name"""
