"""Types of decoded list cells, output column orders and report table names."""

from __future__ import annotations

from pyspark.sql import types as T

# Element types of the list cells of the exports.
GENRE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
COUNTRY = T.StructType(
    [T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())]
)
COMPANY = T.StructType([T.StructField("name", T.StringType())])
KEYWORD = GENRE

LIST_TYPES = {
    "genres": T.ArrayType(GENRE),
    "production_companies": T.ArrayType(COMPANY),
    "production_countries": T.ArrayType(COUNTRY),
    "keywords": T.ArrayType(KEYWORD),
}

# Raw movie export columns, all text except the two integer keys.
MOVIE_COLUMNS = [
    "export_line",
    "id",
    "imdb_id",
    "title",
    "original_language",
    "overview",
    "genres",
    "production_companies",
    "production_countries",
    "release_date",
    "budget",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
    "status",
]

MOVIE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("export_line", "id") else T.StringType())
        for c in MOVIE_COLUMNS
    ]
)

KEYWORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("keywords", T.StringType())]
)

RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Table each saved report is appended to.
REPORT_TABLES = {
    "genre_count_report": "movies_type_num",
    "yearly_count_revenue_report": "movies_years_num",
    "genre_year_count_report": "movies_type_time_num",
    "country_count_report": "movies_area_num",
    "genre_revenue_report": "movies_type_revenue",
    "genre_vote_report": "movies_type_vote",
    "runtime_revenue_points": "movies_time_revenue",
    "runtime_vote_points": "movies_time_vote",
    "keyword_count_report": "movies_keywords",
    "country_company_report": "movies_country_company",
}
