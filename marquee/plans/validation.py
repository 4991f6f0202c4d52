"""Validation reports: repeated exports, orphans and label conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists_sql import elements_sql
from marquee.operators.latest import latest_per_key
from marquee.operators.unnest import list_elements
from marquee.schemas import MOVIE_COLUMNS


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """``(id, lines, first_line, last_line, differs)`` for ids exported more than once.

    ``differs`` compares the smallest and largest whole row (without
    export_line) of the id; they are equal exactly when all rows are equal
    (nulls compare equal).  Both are plain aggregates, so no row set is gathered.
    """
    content = F.struct(*[F.col(c) for c in movies.columns if c not in ("export_line", "id")])
    g = movies.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("export_line").alias("first_line"),
        F.max("export_line").alias("last_line"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
    )
    return g.where(F.col("lines") > 1).select(
        "id", "lines", "first_line", "last_line", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differs")
    )


def movie_change_log(movies: DataFrame) -> DataFrame:
    """``(id, export_line, field, old_value, new_value)``: each cell that a later export of a movie changed.

    Rows are compared with the one before of the same id.  Only rows of ids that
    were exported again are shuffled.
    """
    fields = [c for c in movies.columns if c not in ("export_line", "id")]
    again = movies.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("id")
    cells = F.struct(*[F.col(c).cast("string").alias(c) for c in fields])
    rows = movies.join(again, "id", "left_semi").select("id", "export_line", cells.alias("new"))
    pairs = rows.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("export_line"))).where("old is not null")
    changes = F.filter(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in fields]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]),
    )
    return pairs.select("id", "export_line", F.explode(changes).alias("c")).select("id", "export_line", "c.*")


def movies_without_keywords(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(id, title)`` of the latest row of each movie id that no keyword row names."""
    latest = latest_per_key(movies.select("id", "export_line", "title"), "id", "export_line")
    present = keywords.select("id").distinct()
    return latest.join(present, "id", "left_anti").select("id", "title")


def keywords_without_movies(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(id, rows)``: keyword rows per movie id absent from the movie export."""
    per_id = keywords.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    known = movies.select("id").distinct()
    return per_id.join(known, "id", "left_anti")


def genre_id_conflicts(movies: DataFrame) -> DataFrame:
    """``(name, ids, num)`` for genre names carried under two or more distinct ids."""
    e = list_elements(movies, "genres").where(F.col("e.name").isNotNull())
    g = e.groupBy(F.col("e.name").alias("name")).agg(
        F.array_sort(F.collect_set("e.id")).alias("ids"), F.count(F.lit(1)).alias("num")
    )
    return g.where(F.size("ids") >= 2)


def country_name_conflicts(movies: DataFrame) -> DataFrame:
    """``(short, names, num)`` for country codes listed under two or more distinct names."""
    e = list_elements(movies, "production_countries").where(F.col("e.iso_3166_1").isNotNull())
    g = e.groupBy(F.col("e.iso_3166_1").alias("short")).agg(
        F.array_sort(F.collect_set("e.name")).alias("names"), F.count(F.lit(1)).alias("num")
    )
    return g.where(F.size("names") >= 2)


def keyword_name_variants(keywords: DataFrame) -> DataFrame:
    """``(norm, variants, num)``: phrases equal after trimming white space and lower-casing."""
    e = list_elements(keywords, "keywords").where(F.col("e.name").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("e.name"), r"(?U)^\s+|\s+$", ""))
    g = e.groupBy(norm.alias("norm")).agg(
        F.array_sort(F.collect_set("e.name")).alias("variants"), F.count(F.lit(1)).alias("num")
    )
    return g.where(F.size("variants") >= 2)


# DuckDB SQL versions, used to check the DataFrame plans.
DUPLICATE_MOVIE_IDS_SQL = """
SELECT id, count(*) AS lines, min(export_line) AS first_line, max(export_line) AS last_line,
       count(DISTINCT (imdb_id, title, original_language, overview, genres, production_companies,
                       production_countries, release_date, budget, revenue, runtime, vote_average,
                       vote_count, status)) > 1 AS differs
FROM movies GROUP BY id HAVING count(*) > 1"""

MOVIES_WITHOUT_KEYWORDS_SQL = """
SELECT id, arg_max_null(title, export_line) AS title FROM movies
WHERE id NOT IN (SELECT id FROM movie_keywords) GROUP BY id"""

KEYWORDS_WITHOUT_MOVIES_SQL = """
SELECT id, count(*) AS "rows" FROM movie_keywords WHERE id NOT IN (SELECT id FROM movies) GROUP BY id"""

GENRE_ID_CONFLICTS_SQL = f"""
SELECT e_name AS name, list_sort(list_distinct(list(e_id) FILTER (WHERE e_id IS NOT NULL))) AS ids, count(*) AS num
FROM {elements_sql('movies', 'genres', 'export_line')} WHERE e_name IS NOT NULL GROUP BY e_name
HAVING count(DISTINCT e_id) >= 2"""

COUNTRY_NAME_CONFLICTS_SQL = f"""
SELECT e_iso_3166_1 AS short, list_sort(list_distinct(list(e_name) FILTER (WHERE e_name IS NOT NULL))) AS names,
       count(*) AS num
FROM {elements_sql('movies', 'production_countries', 'export_line')} WHERE e_iso_3166_1 IS NOT NULL
GROUP BY e_iso_3166_1 HAVING count(DISTINCT e_name) >= 2"""

_OLD = "lag({c}) OVER (PARTITION BY id ORDER BY export_line)"
_FIELDS = [c for c in MOVIE_COLUMNS if c not in ("export_line", "id")]

MOVIE_CHANGE_LOG_SQL = f"""
SELECT id, export_line, c.field AS field, c.old_value AS old_value, c.new_value AS new_value FROM (
  SELECT id, export_line, unnest([{", ".join(f"{{'field': '{c}', 'old_value': {_OLD.format(c=c)}, 'new_value': {c}}}" for c in _FIELDS)}]) AS c,
         row_number() OVER (PARTITION BY id ORDER BY export_line) AS n FROM movies)
WHERE n > 1 AND c.old_value IS DISTINCT FROM c.new_value"""
