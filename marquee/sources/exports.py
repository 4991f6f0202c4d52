"""Readers for the movie, keyword and rating exports.

Exports arrive either as Parquet tables or as the raw CSV files the catalogue
tool writes.  CSV movie files carry a header and cells spanning several lines;
their columns are bound **by name**, because an explicit CSV schema would bind
by position.  Keyword files have no header: movie id, then the list text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import KEYWORD_SCHEMA, MOVIE_COLUMNS, MOVIE_SCHEMA, RATING_SCHEMA


# An unquoted empty cell is null and a quoted one is empty text, so null needs a text of its own within the reader.
_CELLS = {
    "multiLine": True, "escape": '"', "nullValue": "\x00null\x00", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie export: ``movies.csv`` where the folder holds one, else the Parquet table."""
    raw = os.path.join(data_dir, "movies.csv")
    return read_movies_csv(spark, raw) if _exists(spark, raw) else load(spark, data_dir, "movies")


def keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword export: ``movie_keywords.csv`` where the folder holds one, else the Parquet table."""
    raw = os.path.join(data_dir, "movie_keywords.csv")
    return read_keywords_csv(spark, raw) if _exists(spark, raw) else load(spark, data_dir, "movie_keywords")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings")


def read_movies_csv(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Read a movie export written as CSV with a header and multi-line cells.

    Every cell is read as text.  Columns are selected by header name, so extra
    columns and any column order are accepted; missing export columns become
    null.  Without an ``export_line`` column, the position in the file is used
    (file order within one file; supply ``export_line`` for multi-file exports).
    Multi-line CSV cannot be split, so save large exports as Parquet once and
    run reports on that copy.
    """
    raw = spark.read.csv(path, header=True, **(_CELLS | {"escape": escape}))
    present = set(raw.columns)
    if "export_line" not in present:
        raw = raw.withColumn("export_line", F.monotonically_increasing_id())
    cols = []
    for field in MOVIE_SCHEMA.fields:
        if field.name in present or field.name == "export_line":
            src = F.col(field.name)
            if field.name in ("export_line", "id"):
                src = src.try_cast("bigint")
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_keywords_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a keyword export: movie id, then the list text, which may span lines; no header.

    A non-numeric id (a stray header line) becomes null.
    """
    raw = spark.read.csv(path, schema="id string, keywords string", header=header, **_CELLS)
    return raw.select(F.col("id").try_cast("bigint").alias("id"), "keywords")


def load_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Save the CSV exports in ``csv_dir`` as the Parquet tables that the jobs read, and return the movies.

    ``csv_dir`` holds ``movies.csv`` (header, columns in any order) and
    ``movie_keywords.csv`` (no header), each a file or a folder of files.  Every
    cell keeps its text: line breaks, quotes, backslashes and outer spaces too.
    """
    read_keywords_csv(spark, os.path.join(csv_dir, "movie_keywords.csv")).write.parquet(table_path(out_dir, "movie_keywords"))
    read_movies_csv(spark, os.path.join(csv_dir, "movies.csv")).write.parquet(table_path(out_dir, "movies"))
    return load(spark, out_dir, "movies")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def _stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None):
    """Streaming read of table ``name``: a folder of Parquet files, or a single file.

    A single file is read through its folder with a file-name filter, since
    the file source watches folders.  Files are taken oldest first.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def movies_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the movie export, in stored order."""
    return _stream(spark, data_dir, "movies", MOVIE_SCHEMA, max_files_per_trigger)


def keywords_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the keyword export, in stored order."""
    return _stream(spark, data_dir, "movie_keywords", KEYWORD_SCHEMA, max_files_per_trigger)


def ratings_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the rating feed, in stored order."""
    return _stream(spark, data_dir, "ratings", RATING_SCHEMA, max_files_per_trigger)


__all__ = [
    "MOVIE_COLUMNS",
    "keywords",
    "keywords_stream",
    "load",
    "load_csv_exports",
    "movies",
    "movies_stream",
    "ratings",
    "ratings_stream",
    "read_keywords_csv",
    "read_movies_csv",
    "table_path",
]
