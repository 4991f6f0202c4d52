"""Typed staging tables and cell-level validation.

Staging parses the raw exports once into typed columns (decoded lists,
validated numbers, release year), so that several reports can read the parsed
table instead of decoding the same text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import release_year
from marquee.functions.lists import decode_list, is_unusable
from marquee.functions.lists_sql import decoded_sql, elements_sql
from marquee.functions.numbers import (
    is_invalid_rating,
    is_invalid_runtime,
    is_invalid_whole_number,
    rating,
    runtime_minutes,
    whole_number,
)
from marquee.operators.latest import latest_per_key
from marquee.operators.unnest import list_elements
from marquee.plans.reports import _FIRSTS, first_country_and_company

MOVIE_LIST_COLUMNS = ["genres", "production_companies", "production_countries"]


def movie_staging(movies: DataFrame) -> DataFrame:
    """One typed row per movie export row (repeats kept).

    Lists hold their decoded non-null elements (``[]`` for an empty list, null
    for an unusable cell); numbers are null when their cell is invalid; runtime
    keeps zero and negative values.
    """
    return movies.select(
        "export_line",
        "id",
        "title",
        "status",
        release_year("release_date").alias("year"),
        whole_number("revenue").alias("revenue"),
        whole_number("budget").alias("budget"),
        runtime_minutes("runtime").alias("runtime"),
        rating("vote_average").alias("vote"),
        whole_number("vote_count").alias("vote_count"),
        decode_list("genres").alias("genres"),
        decode_list("production_countries").alias("countries"),
        decode_list("production_companies").alias("companies"),
    )


def keyword_staging(keywords: DataFrame) -> DataFrame:
    """``(id, keywords)`` with the decoded non-null keyword elements in list order."""
    return keywords.select("id", decode_list("keywords").alias("keywords"))


def decode_failure_counts(df: DataFrame, columns: list[str]) -> list:
    """Aggregate expressions counting non-null and unusable cells of each list column.

    Usable with ``DataFrame.observe`` to count failures while a job writes.
    """
    exprs = []
    for c in columns:
        exprs.append(F.count(c).alias(f"{c}_cells"))
        exprs.append(F.count_if(is_unusable(c)).alias(f"{c}_bad"))
    return exprs


def _long_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    wide = df.agg(*decode_failure_counts(df, columns))
    parts = ", ".join(f"'{c}', `{c}_cells`, `{c}_bad`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, cells, bad)")


def list_decode_failures(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(column_name, cells, bad)`` per list column: non-null cells and those that fail to decode.

    One global aggregate per input; each task returns a single partial row.
    """
    return _long_counts(movies, MOVIE_LIST_COLUMNS).unionByName(_long_counts(keywords, ["keywords"]))


def numeric_cell_rejects(movies: DataFrame) -> DataFrame:
    """``(export_line, id, column_name, value)`` for every non-null numeric cell that fails validation."""
    checks = [
        ("revenue", is_invalid_whole_number("revenue")),
        ("budget", is_invalid_whole_number("budget")),
        ("vote_count", is_invalid_whole_number("vote_count")),
        ("runtime", is_invalid_runtime("runtime")),
        ("vote_average", is_invalid_rating("vote_average")),
    ]
    rejects = F.array(
        *[F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))) for name, bad in checks]
    )
    out = movies.select("export_line", "id", F.explode(rejects).alias("r")).where(F.col("r").isNotNull())
    return out.select("export_line", "id", "r.column_name", "r.value")


def movie_genre_rows(movies: DataFrame) -> DataFrame:
    """``(export_line, id, pos, genre_id, genre_name)``: one row per non-null genre element."""
    e = list_elements(movies, "genres", keep=["export_line", "id"])
    return e.select(
        "export_line", "id", F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("genre_id"), F.col("e.name").alias("genre_name"),
    )


def first_country_company(movies: DataFrame) -> DataFrame:
    """``(export_line, id, country_code, country_name, company_name)`` from the first list elements."""
    firsts = first_country_and_company(movies, keep=["export_line", "id"])
    return firsts.select(
        "export_line", "id",
        F.col("c.iso_3166_1").alias("country_code"), F.col("c.name").alias("country_name"),
        F.col("m.name").alias("company_name"),
    )


def movie_latest_versions(movies: DataFrame) -> DataFrame:
    """One row per movie id: its row with the greatest export_line, unchanged."""
    return latest_per_key(movies, "id", "export_line", columns=movies.columns)


# DuckDB SQL versions, used to check the DataFrame plans.
_NUMERIC_CHECKS = [
    ("revenue", "NOT regexp_full_match(revenue, '[0-9]+') OR TRY_CAST(revenue AS BIGINT) IS NULL"),
    ("budget", "NOT regexp_full_match(budget, '[0-9]+') OR TRY_CAST(budget AS BIGINT) IS NULL"),
    ("vote_count", "NOT regexp_full_match(vote_count, '[0-9]+') OR TRY_CAST(vote_count AS BIGINT) IS NULL"),
    ("runtime", "TRY_CAST(regexp_extract(runtime, '^([+-]?[0-9]+)(\\.0+)?$', 1) AS INTEGER) IS NULL"),
    ("vote_average", "NOT regexp_full_match(vote_average, '[0-9.]+') OR TRY_CAST(vote_average AS DOUBLE) IS NULL"),
]

NUMERIC_CELL_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT export_line, id, '{c}' AS column_name, {c} AS value FROM movies WHERE {c} IS NOT NULL AND ({bad})"
    for c, bad in _NUMERIC_CHECKS
)

LIST_DECODE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(_cell) AS cells, count(_cell) - count(_arr) AS bad "
    f"FROM {decoded_sql(t, c, 'export_line' if t == 'movies' else 'id')}"
    for t, c in [("movies", "genres"), ("movies", "production_companies"), ("movies", "production_countries"),
                 ("movie_keywords", "keywords")]
)

MOVIE_GENRE_ROWS_SQL = f"""
SELECT export_line, id, CAST(pos AS INTEGER) AS pos, e_id AS genre_id, e_name AS genre_name
FROM {elements_sql('movies', 'genres', 'export_line, id')}"""

MOVIE_LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1"""

FIRST_COUNTRY_COMPANY_SQL = "SELECT * FROM " + _FIRSTS


def write_movie_staging(movies: DataFrame, path: str) -> dict:
    """Write the typed movie table as Parquet at ``path``; return unusable-cell counts per list column.

    The counts are observed while the table is written, so the export is
    read once.
    """
    from pyspark.sql import Observation

    obs = Observation("movie_staging")
    bad = [F.count_if(is_unusable(c)).alias(c) for c in MOVIE_LIST_COLUMNS]
    movie_staging(movies.observe(obs, *bad)).write.mode("overwrite").parquet(path)
    return {k: int(v) for k, v in obs.get.items()}


def write_keyword_staging(keywords: DataFrame, path: str) -> None:
    """Write the typed keyword table as Parquet at ``path``."""
    keyword_staging(keywords).write.mode("overwrite").parquet(path)


def write_numeric_rejects(movies: DataFrame, path: str) -> None:
    """Write the numeric-cell quarantine table as Parquet at ``path``, partitioned by column name."""
    numeric_cell_rejects(movies).write.mode("overwrite").partitionBy("column_name").parquet(path)


def upsert_movies_by_id(movies: DataFrame, table_path: str) -> DataFrame:
    """Upsert export rows into the movies table keyed by id; the greatest export_line wins.

    The saved table (newest finished snapshot, if any) and the new rows are
    combined and reduced to one row per id; ids missing from the new rows keep
    their saved row, and a line exported again replaces the saved one.  Written as a new snapshot, so a stopped run leaves the
    previous table intact.
    """
    from marquee.sources import snapshots

    spark = movies.sparkSession
    old = snapshots.read_latest(spark, table_path)
    rows = movies
    if old is not None:
        again = movies.select("id", "export_line")
        rows = old.select(*movies.columns).join(again, ["id", "export_line"], "left_anti").unionByName(movies)
    snapshots.write_snapshot(latest_per_key(rows, "id", "export_line", columns=movies.columns), table_path)
    return snapshots.read_latest(spark, table_path)
