"""Jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named ``movies.parquet``,
``movie_keywords.parquet`` and ``ratings.parquet``.  Each job reads only the
tables it needs, over their whole content, and returns a lazy DataFrame; the
caller decides whether to show, collect or save it (see ``marquee.plans.runs``
for the job that saves all reports).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalogue, discovery, ratings, reports, staging, validation
from marquee.sources.exports import keywords, movies
from marquee.sources.exports import ratings as rating_feed
from marquee.sources.sinks import new_run_id

# Saved reports: each job adds its rows to the report's table and returns them.


def _save_report(spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``report`` over its export to its table, as a run of its own, and return that run's rows."""
    from marquee.plans import runs

    name, source = next((n, source) for n, (fn, source) in reports.SAVED_REPORTS.items() if fn is report)
    rows = report((movies if source == "movies" else keywords)(spark, data_dir))
    out_dir, run_id = runs.state_dir(spark, "reports", data_dir), new_run_id()
    runs.parquet_report_writer(out_dir, run_id)(rows, runs.REPORT_TABLES[name])
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/{runs.REPORT_TABLES[name]}/run_id={run_id}")


def genre_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre name counts with the last id seen for each name (table movies_type_num)."""
    return _save_report(spark, data_dir, reports.genre_counts)


def yearly_count_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and total revenue per release year (table movies_years_num)."""
    return _save_report(spark, data_dir, reports.yearly_count_revenue)


def genre_year_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences per genre and release year (table movies_type_time_num)."""
    return _save_report(spark, data_dir, reports.genre_year_counts)


def country_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production-country code occurrences (table movies_area_num)."""
    return _save_report(spark, data_dir, reports.country_counts)


def country_counts_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-code counts with the last name seen for each code (shown, not saved)."""
    return reports.country_counts_named(movies(spark, data_dir))


def genre_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per genre, each genre getting its movie's full revenue (table movies_type_revenue)."""
    return _save_report(spark, data_dir, reports.genre_revenue)


def genre_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean rating per genre (table movies_type_vote)."""
    return _save_report(spark, data_dir, reports.genre_avg_vote)


def runtime_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(runtime, revenue) points for plotting (table movies_time_revenue)."""
    return _save_report(spark, data_dir, reports.runtime_revenue)


def runtime_vote_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(runtime, rating) points for plotting (table movies_time_vote)."""
    return _save_report(spark, data_dir, reports.runtime_vote)


def keyword_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword phrase occurrences across the keyword export (table movies_keywords)."""
    return _save_report(spark, data_dir, reports.keyword_counts)


def country_company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per first-listed country name and company name (table movies_country_company)."""
    return _save_report(spark, data_dir, reports.country_company_counts)


# Staging and validation.


def _saved(spark: SparkSession, data_dir: str, table: str) -> str:
    from marquee.plans.runs import state_dir

    return f"{state_dir(spark, table, data_dir)}/{new_run_id()}"


def movie_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie table (decoded lists, validated numbers, year), written as files and read back.

    Unusable list cells per column are counted while writing and attached as
    metadata of the ``genres`` column.
    """
    path = _saved(spark, data_dir, "movie_staging")
    counts = staging.write_movie_staging(movies(spark, data_dir), path)
    return spark.read.parquet(path).withMetadata("genres", {"unusable_cells": counts})


def keyword_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed keyword table (movie id and decoded keyword list), written as files and read back."""
    path = _saved(spark, data_dir, "keyword_staging")
    staging.write_keyword_staging(keywords(spark, data_dir), path)
    return spark.read.parquet(path)


def list_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null and undecodable cells per list column."""
    return staging.list_decode_failures(movies(spark, data_dir), keywords(spark, data_dir))


def numeric_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null numeric movie cell that fails validation, with its raw text (quarantine table)."""
    path = _saved(spark, data_dir, "numeric_cell_rejects")
    staging.write_numeric_rejects(movies(spark, data_dir), path)
    return spark.read.schema("export_line long, id long, value string, column_name string").parquet(path).select(
        "export_line", "id", "column_name", "value"
    )


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre element with its list position."""
    return staging.movie_genre_rows(movies(spark, data_dir))


def first_country_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-listed country and company of each movie row."""
    return staging.first_country_company(movies(spark, data_dir))


def movie_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row of each movie id in the export, after an upsert into the saved movies table keyed by id.

    The table also keeps movies of earlier exports, which this export no longer lists.
    """
    from marquee.plans.runs import state_dir

    rows = movies(spark, data_dir)
    table = staging.upsert_movies_by_id(rows, state_dir(spark, "movies_by_id", data_dir))
    return table.join(rows.select("id").distinct(), "id", "left_semi").select(rows.columns)


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids exported more than once and whether their rows differ."""
    return validation.duplicate_movie_ids(movies(spark, data_dir))


def movies_without_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with no row in the keyword export."""
    return validation.movies_without_keywords(movies(spark, data_dir), keywords(spark, data_dir))


def keywords_without_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows naming an unknown movie id."""
    return validation.keywords_without_movies(movies(spark, data_dir), keywords(spark, data_dir))


def genre_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names carried under more than one id."""
    return validation.genre_id_conflicts(movies(spark, data_dir))


def country_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes listed under more than one name."""
    return validation.country_name_conflicts(movies(spark, data_dir))


def keyword_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword phrases differing only in case or surrounding white space."""
    return validation.keyword_name_variants(keywords(spark, data_dir))


# Catalogue analytics.


def genre_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre elements and total revenue per genre and release year, over rows with a valid revenue."""
    return catalogue.genre_year_revenue(movies(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie rows listing each pair of different genres (genre_a before genre_b)."""
    return catalogue.genre_cooccurrence(movies(spark, data_dir))


def company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every listed production company, not only the first."""
    return catalogue.company_counts(movies(spark, data_dir))


def company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements and total revenue per production company; each listed company gets the movie's full revenue."""
    return catalogue.company_revenue(movies(spark, data_dir))


def country_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-code x genre pairs per movie row, counted per (code, genre)."""
    return catalogue.country_genre_counts(movies(spark, data_dir))


def country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country elements per release year."""
    return catalogue.country_year_counts(movies(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements and total revenue per production-country code; each listed country gets the full revenue."""
    return catalogue.country_revenue(movies(spark, data_dir))


def genre_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, shortest and longest positive runtime per genre."""
    return catalogue.genre_runtime_stats(movies(spark, data_dir))


def genre_median_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of positive runtimes per genre."""
    return catalogue.genre_median_runtime(movies(spark, data_dir))


def yearly_avg_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie rows and their mean rating per release year."""
    return catalogue.yearly_avg_vote(movies(spark, data_dir))


def runtime_bucket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean revenue per ten-minute runtime bucket."""
    return catalogue.runtime_bucket_revenue(movies(spark, data_dir))


def runtime_bucket_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per ten-minute runtime bucket."""
    return catalogue.runtime_bucket_vote(movies(spark, data_dir))


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings in half-point bins."""
    return catalogue.vote_histogram(movies(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids per original language of their latest export."""
    return catalogue.language_counts(movies(spark, data_dir))


def top_revenue_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue movies (latest exports) of each release year."""
    return catalogue.top_revenue_per_year(movies(spark, data_dir))


def genre_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each (genre, keyword) pair, joining keyword lists to latest movie rows."""
    return catalogue.genre_keyword_counts(movies(spark, data_dir), keywords(spark, data_dir))


def top_keywords_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent keywords of each genre."""
    return catalogue.top_keywords_per_genre(movies(spark, data_dir), keywords(spark, data_dir))


def keyword_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies of each release year carrying each keyword."""
    return catalogue.keyword_year_trends(movies(spark, data_dir), keywords(spark, data_dir))


def genre_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the genre elements of its release year."""
    return catalogue.genre_share_per_year(movies(spark, data_dir))


def yearly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of total revenue for four-digit release years."""
    return catalogue.yearly_revenue_growth(movies(spark, data_dir))


def cumulative_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies released per four-digit year and the running total."""
    return catalogue.cumulative_movies_per_year(movies(spark, data_dir))


def genre_weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per genre weighted by vote count."""
    return catalogue.genre_weighted_vote(movies(spark, data_dir))


def genre_return_on_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over total budget per genre, where both are known and positive."""
    return catalogue.genre_return_on_budget(movies(spark, data_dir))


def company_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total revenue per first-listed production company and release year."""
    return catalogue.company_year_revenue(movies(spark, data_dir))


def top_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-listed country, the ten companies most often listed first beside it."""
    return catalogue.top_companies_per_country(movies(spark, data_dir))


# Rating feed.


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user and movie, written as the current-rating table and read back."""
    path = _saved(spark, data_dir, "current_ratings")
    ratings.current_ratings(rating_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, mean, lowest and highest current rating per movie."""
    return ratings.movie_rating_stats(rating_feed(spark, data_dir))


def vote_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported vote average against twice the mean current user rating, per movie."""
    return ratings.vote_average_check(movies(spark, data_dir), rating_feed(spark, data_dir))


def genre_rating_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current user rating per genre of the rated movies."""
    return ratings.genre_rating_mean(movies(spark, data_dir), rating_feed(spark, data_dir))


def daily_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events and active users per UTC day of rating."""
    return ratings.daily_rating_activity(rating_feed(spark, data_dir))


def late_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events per arrival day and how many arrived over an hour late."""
    return ratings.late_rating_report(rating_feed(spark, data_dir))


# Report runs.


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all ten reports from one read of each export and save them; rows written per table.

    Tables go under the shared checkpoint folder, one folder per input folder.
    """
    from marquee.plans import runs

    out_dir = runs.state_dir(spark, "reports", data_dir)
    return runs.all_reports_run(spark, movies(spark, data_dir), keywords(spark, data_dir), out_dir)


def report_rerun_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly computed genre counts by name into the saved movies_type_num table."""
    from marquee.plans import runs

    table = runs.state_dir(spark, "movies_type_num", data_dir)
    return runs.report_rerun_upsert(spark, movies(spark, data_dir), table)


def incremental_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add counts of export lines newer than the last run to the saved genre counts."""
    from marquee.plans import runs

    state = runs.state_dir(spark, "incremental_genre_counts", data_dir)
    return runs.incremental_genre_counts(movies(spark, data_dir), state)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register exports and reports as views and answer the default genre overview query."""
    from marquee.plans import runs

    return runs.sql_over_views(spark, movies(spark, data_dir), keywords(spark, data_dir),
                               ratings=rating_feed(spark, data_dir))


# Approximate aggregates.


def approx_distinct_keywords_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keywords per genre."""
    from marquee.plans import approximate

    return approximate.approx_distinct_keywords_per_genre(movies(spark, data_dir), keywords(spark, data_dir))


def approx_revenue_quartiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quartiles per genre, as observed values."""
    from marquee.plans import approximate

    return approximate.approx_revenue_quartiles_per_genre(movies(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent keywords estimated in one pass."""
    from marquee.plans import approximate

    return approximate.approx_top_keywords(keywords(spark, data_dir))


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per movie."""
    from marquee.plans import approximate

    return approximate.approx_raters_per_movie(rating_feed(spark, data_dir))


# Companies and similar movies.


def company_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company clusters; iterations are checkpointed to ``spark.checkpoint.dir``."""
    from marquee.plans import network
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return network.company_collaboration_components(movies(spark, data_dir))


def similar_movies_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ten most similar movies by keyword-set Jaccard, exactly."""
    from marquee.plans import network
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return network.similar_movies_by_keywords(keywords(spark, data_dir))


def approx_similar_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie pairs with keyword Jaccard of at least 0.6, found with a prefix-filtered join."""
    from marquee.plans import network
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return network.approx_similar_movie_pairs(keywords(spark, data_dir))


# Streaming: each job processes the export as a stream until caught up and
# returns its result table.  Checkpoints and tables live under the shared
# checkpoint folder, one folder per input folder, so running a job again
# resumes where it stopped.


def _stream_folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    from marquee.plans.runs import state_dir
    from marquee.streaming.jobs import job_folders

    return job_folders(state_dir(spark, "streaming", data_dir), name)


def streaming_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts kept current from the movie export stream (table movies_type_num)."""
    from marquee.sources.exports import movies_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "movies_type_num")
    return streaming.streaming_genre_counts(spark, movies_stream(spark, data_dir), table, checkpoint)


def streaming_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts kept current from the keyword export stream."""
    from marquee.sources.exports import keywords_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "movies_keywords")
    return streaming.streaming_keyword_counts(spark, keywords_stream(spark, data_dir), table, checkpoint)


def streaming_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies table keyed by id maintained from the export stream, newest export line winning."""
    from marquee.sources.exports import movies_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "movies_by_id")
    return streaming.streaming_movie_upsert(spark, movies_stream(spark, data_dir), table, checkpoint)


def streaming_rating_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating feed with redelivered copies dropped, appended once per event."""
    from marquee.sources.exports import ratings_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "rating_events")
    return streaming.streaming_rating_dedup(spark, ratings_stream(spark, data_dir), table, checkpoint)


def streaming_hourly_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events per movie per hour, accepting events up to an hour late."""
    from marquee.sources.exports import ratings_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "hourly_movie_ratings")
    return streaming.streaming_hourly_movie_ratings(
        spark, ratings_stream(spark, data_dir), rating_feed(spark, data_dir), table, checkpoint
    )


def streaming_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie raters and mean current rating kept current from the rating stream."""
    from marquee.sources.exports import ratings_stream
    from marquee.streaming import jobs as streaming

    table, checkpoint = _stream_folders(spark, data_dir, "current_ratings")
    return streaming.streaming_movie_rating_stats(spark, ratings_stream(spark, data_dir), table, checkpoint)


# Statistics and models.


def revenue_runtime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of revenue against runtime over movies that earned revenue."""
    from marquee.plans import models

    return models.revenue_runtime_regression(movies(spark, data_dir))


def genre_runtime_vote_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of runtime and rating per genre."""
    from marquee.plans import models

    return models.genre_runtime_vote_correlation(movies(spark, data_dir))


def vote_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of held-out movies; trees checkpoint to ``spark.checkpoint.dir``."""
    from marquee.plans import models
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return models.vote_prediction_model(movies(spark, data_dir))


def genre_from_overview_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres predicted from overview text for movies whose genre list is empty or unusable."""
    from marquee.plans import models

    return models.genre_from_overview_classifier(movies(spark, data_dir))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unseen movies per user; ALS checkpoints to ``spark.checkpoint.dir``."""
    from marquee.plans import models
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return models.movie_recommendations(movies(spark, data_dir), rating_feed(spark, data_dir))


# Further rating-feed reports.


def rating_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows received, redelivered copies, new events and re-ratings."""
    return ratings.rating_feed_health(rating_feed(spark, data_dir))


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings and their mean per genre and year of rating."""
    return ratings.genre_rating_trend(movies(spark, data_dir), rating_feed(spark, data_dir))


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: current ratings, mean rating and the genre they rated most."""
    return ratings.user_rating_profile(movies(spark, data_dir), rating_feed(spark, data_dir))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of users by their first rating, and how many rate again in each later month."""
    return ratings.rater_retention(rating_feed(spark, data_dir))


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's raters and mean rating as they stood at the end of each month."""
    return ratings.movie_rating_history(rating_feed(spark, data_dir))


def weekly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies rated by most users in each week, with last week's place."""
    return ratings.weekly_movie_chart(rating_feed(spark, data_dir), movies(spark, data_dir))


# Finding movies.


def also_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most liked by the same users as each movie."""
    from marquee.sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return discovery.also_liked_movies(rating_feed(spark, data_dir))


def movie_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of titles and overviews with their weights, written as an index and read back."""
    path = _saved(spark, data_dir, "movie_search_index")
    discovery.write_search_index(discovery.movie_search_index(movies(spark, data_dir)), path)
    return spark.read.parquet(path)


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per movie for movie pages and dashboards, written as a table and read back."""
    path = _saved(spark, data_dir, "movie_profiles")
    profiles = discovery.movie_profiles(movies(spark, data_dir), keywords(spark, data_dir), rating_feed(spark, data_dir))
    profiles.write.parquet(path)
    return spark.read.parquet(path)


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies of each genre, those with few votes drawn towards the overall mean."""
    return discovery.top_rated_per_genre(movies(spark, data_dir))


def keyword_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword, the ten keywords most often listed with it."""
    return discovery.keyword_cooccurrence_top(keywords(spark, data_dir))


def movie_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that a repeated export of a movie changed."""
    return validation.movie_change_log(movies(spark, data_dir))
