"""Reports over the rating feed.

The feed is append-only and arrives out of order: copies are redelivered and
users re-rate.  Per-movie measures are computed from *current* ratings (latest
``rated_at`` per user and movie).  Grouping first by (user, movie) and then by
movie with partial aggregation keeps the hot movie - which can hold a tenth of
all rows - from landing whole in one task; joins to movies happen only after
ratings are reduced to one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import decode_list, distinct_names
from marquee.functions.lists_sql import elements_sql
from marquee.functions.numbers import rating
from marquee.operators.latest import latest_per_key
from marquee.operators.ranking import top_n_per_group
from marquee.operators.evaluate import select_once
from marquee.operators.ratings import current_ratings as _current
from marquee.operators.ratings import rating_events

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at, versions)``: the current rating of each pair."""
    return _current(ratings, with_versions=True)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """``(movie_id, raters, mean_rating, min_rating, max_rating)`` over current ratings."""
    cur = _current(ratings, with_versions=False)
    return cur.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _movie_rating_sums(ratings: DataFrame) -> DataFrame:
    cur = _current(ratings, with_versions=False)
    return cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def vote_average_check(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(id, vote, raters, feed_vote, diff)``: exported vote average against 2 x mean current rating."""
    latest = latest_per_key(movies.select("id", "export_line", "vote_average"), "id", "export_line")
    votes = latest.select("id", rating("vote_average").alias("vote")).where(F.col("vote").isNotNull())
    stats = _movie_rating_sums(ratings).select(
        F.col("movie_id").alias("id"), F.col("n").alias("raters"), (2 * F.col("s") / F.col("n")).alias("feed_vote")
    )
    out = votes.join(stats, "id")
    return out.select("id", "vote", "raters", "feed_vote", (F.col("vote") - F.col("feed_vote")).alias("diff"))


def genre_rating_mean(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(type, n, mean_rating)``: every current rating counts once for each genre of its movie.

    Ratings are summed per movie before the join, so the join is one row per
    movie on both sides and the result equals the mean over individual ratings.
    """
    latest = latest_per_key(movies.select("id", "export_line", "genres"), "id", "export_line")
    genres = select_once(latest, F.col("id").alias("movie_id"), distinct_names(decode_list("genres")).alias("types"))
    joined = _movie_rating_sums(ratings).join(genres.where(F.size("types") > 0), "movie_id")
    per_type = joined.select(F.explode("types").alias("type"), "n", "s").groupBy("type").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return per_type.select("type", "n", (F.col("s") / F.col("n")).alias("mean_rating"))


def daily_rating_activity(ratings: DataFrame) -> DataFrame:
    """``(day, events, users)`` per UTC day of ``rated_at``; copies count once.

    Events are first counted per (day, user) - copies collapse map-side in that
    distinct count - and each (day, user) row is then one active user.
    """
    per_user = ratings.groupBy(utc_day("rated_at").alias("day"), "user_id").agg(
        F.count_distinct("movie_id", "rated_at").alias("ev")
    )
    return per_user.groupBy("day").agg(F.sum("ev").alias("events"), F.count(F.lit(1)).alias("users"))


def late_rating_report(ratings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``(day, events, late)`` per UTC day of ``received_at``; late events arrived over an hour after rating."""
    events = rating_events(ratings.select("user_id", "movie_id", "rated_at", "received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return events.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(delay > late_after_seconds * 1_000_000).alias("late")
    )


# DuckDB SQL versions, used to check the DataFrame plans.
_DAY = "DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER)"
_CURRENT = """(SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at,
               count(DISTINCT rated_at) AS versions FROM ratings GROUP BY 1, 2)"""

CURRENT_RATINGS_SQL = f"SELECT * FROM {_CURRENT}"

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM {_CURRENT} GROUP BY 1"""

VOTE_AVERAGE_CHECK_SQL = f"""
SELECT id, vote, raters, 2 * mean_rating AS feed_vote, vote - 2 * mean_rating AS diff FROM (
  SELECT id, CASE WHEN regexp_full_match(vote_average, '[0-9.]+') THEN TRY_CAST(vote_average AS DOUBLE) END AS vote
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)
) m JOIN ({MOVIE_RATING_STATS_SQL}) s ON s.movie_id = m.id WHERE vote IS NOT NULL"""

GENRE_RATING_MEAN_SQL = f"""
SELECT g."type", count(*) AS n, avg(c.rating) AS mean_rating
FROM (SELECT DISTINCT id, e_name AS "type" FROM {elements_sql(
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)",
    'genres', 'id')} WHERE e_name IS NOT NULL) g
JOIN {_CURRENT} c ON c.movie_id = g.id GROUP BY 1"""

DAILY_RATING_ACTIVITY_SQL = f"""
SELECT {_DAY.format(c='rated_at')} AS day, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings) GROUP BY 1"""

LATE_RATING_REPORT_SQL = f"""
SELECT {_DAY.format(c='received_at')} AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late
FROM (SELECT DISTINCT user_id, movie_id, rated_at, received_at FROM ratings) GROUP BY 1"""


def rating_feed_health(ratings: DataFrame) -> DataFrame:
    """``(day, rows, copies, events, rerates)`` per UTC day of ``received_at``.

    ``rows`` counts received rows; ``copies`` those that repeat an event
    already delivered (same user, movie and rated_at, received earlier or in
    the same row group); ``events`` the distinct events first received that
    day; ``rerates`` the events among them that replace an earlier rating of
    the same user and movie.  An event's first delivery is its earliest
    ``received_at``.
    """
    first = ratings.groupBy("user_id", "movie_id", "rated_at").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n")
    )
    per_pair = first.groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("first_rated"))
    events = first.join(per_pair, ["user_id", "movie_id"]).select(
        utc_day("received_at").alias("day"), "n", (F.col("rated_at") > F.col("first_rated")).alias("rerate")
    )
    per_day = events.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("rerate").alias("rerates"), F.sum("n").alias("first_rows")
    )
    received = ratings.groupBy(utc_day("received_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    out = received.join(per_day, "day", "left")
    return out.select(
        "day",
        "rows",
        (F.col("rows") - F.coalesce("events", F.lit(0))).alias("copies"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("rerates", F.lit(0)).alias("rerates"),
    )


def genre_rating_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(type, year, n, mean_rating)``: current ratings per genre and UTC year of rating.

    Current ratings are summed per (movie, year) before joining the movies'
    latest genre sets, so the join is one row per movie and year.
    """
    cur = _current(ratings, with_versions=False)
    per_movie_year = cur.groupBy("movie_id", F.year(F.date_from_unix_date(
        F.floor(F.unix_micros("rated_at") / MICROS_PER_DAY).cast("int"))).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    latest = latest_per_key(movies.select("id", "export_line", "genres"), "id", "export_line")
    genres = select_once(latest, F.col("id").alias("movie_id"), distinct_names(decode_list("genres")).alias("types"))
    joined = per_movie_year.join(genres.where(F.size("types") > 0), "movie_id")
    g = joined.select(F.explode("types").alias("type"), "year", "n", "s").groupBy("type", "year").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return g.select("type", F.col("year").cast("int"), "n", (F.col("s") / F.col("n")).alias("mean_rating"))


RATING_FEED_HEALTH_SQL = f"""
WITH ev AS (
  SELECT user_id, movie_id, rated_at, min(received_at) AS received_at, count(*) AS n FROM ratings GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, rated_at > min(rated_at) OVER (PARTITION BY user_id, movie_id) AS rerate FROM ev),
per_day AS (
  SELECT {_DAY.format(c='received_at')} AS day, count(*) AS events, count(*) FILTER (WHERE rerate) AS rerates
  FROM flagged GROUP BY 1),
recv AS (SELECT {_DAY.format(c='received_at')} AS day, count(*) AS "rows" FROM ratings GROUP BY 1)
SELECT r.day, r."rows", r."rows" - coalesce(p.events, 0) AS copies, coalesce(p.events, 0) AS events,
       coalesce(p.rerates, 0) AS rerates
FROM recv r LEFT JOIN per_day p USING (day)"""

GENRE_RATING_TREND_SQL = f"""
SELECT g."type", CAST(year(DATE '1970-01-01' + CAST(epoch_us(c.rated_at) // 86400000000 AS INTEGER)) AS INTEGER) AS year,
       count(*) AS n, avg(c.rating) AS mean_rating
FROM (SELECT DISTINCT id, e_name AS "type" FROM {elements_sql(
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)",
    'genres', 'id')} WHERE e_name IS NOT NULL) g
JOIN {_CURRENT} c ON c.movie_id = g.id GROUP BY 1, 2"""


def user_rating_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(user_id, ratings, mean_rating, top_genre, top_genre_ratings)`` per user with a current rating.

    ``top_genre`` is the genre (of the rated movies' latest exports) the user
    rated most often, ties broken by name; null when none of the user's movies
    has a usable genre.  Ratings are joined to one row of genres per movie, and
    the join to the most-rated movie is split by adaptive skew handling.
    """
    cur = _current(ratings, with_versions=False)
    per_user = cur.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    latest = latest_per_key(movies.select("id", "export_line", "genres"), "id", "export_line")
    genres = select_once(latest, F.col("id").alias("movie_id"), distinct_names(decode_list("genres")).alias("types"))
    user_genre = (
        cur.select("user_id", "movie_id")
        .join(genres.where(F.size("types") > 0), "movie_id")
        .select("user_id", F.explode("types").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("top_genre_ratings"))
    )
    top = top_n_per_group(user_genre, ["user_id"], [F.col("top_genre_ratings").desc(), F.col("genre").asc()], 1)
    best = top.select("user_id", F.col("genre").alias("top_genre"), "top_genre_ratings")
    return per_user.join(best, "user_id", "left")


USER_RATING_PROFILE_SQL = f"""
WITH cur AS {_CURRENT},
g AS (SELECT DISTINCT id, e_name AS genre FROM {elements_sql(
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)",
    'genres', 'id')} WHERE e_name IS NOT NULL),
ug AS (SELECT c.user_id, g.genre, count(*) AS k FROM cur c JOIN g ON g.id = c.movie_id GROUP BY 1, 2),
best AS (SELECT user_id, genre, k FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY k DESC, genre) AS rn FROM ug) WHERE rn = 1)
SELECT u.user_id, u.ratings, u.mean_rating, b.genre AS top_genre, b.k AS top_genre_ratings
FROM (SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM cur GROUP BY 1) u
LEFT JOIN best b USING (user_id)"""


def rater_retention(ratings: DataFrame) -> DataFrame:
    """``(cohort, month_offset, users, share)``: of the users who first rated in a month, those who rate so many months later.

    Months are UTC calendar months of ``rated_at``.  Copies and further ratings
    of a month collapse in the tasks that read them, so active users cost no more.
    """
    day = utc_day("rated_at")
    months = ratings.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    active = months.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    rows = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = rows.groupBy("first", (F.col("month") - F.col("first")).alias("month_offset")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max(F.when(F.col("month_offset") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.expr("int(first div 12)"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "month_offset", "users", (F.col("users") / everyone).alias("share"),
    )


RATER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {_DAY.format(c='rated_at')}) AS DATE) AS month FROM ratings),
f AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
c AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset, count(*) AS users FROM f GROUP BY 1, 2)
SELECT cohort, month_offset, users, users / max(users) FILTER (month_offset = 0) OVER (PARTITION BY cohort) AS share FROM c"""


def movie_rating_history(ratings: DataFrame) -> DataFrame:
    """``(movie_id, month, raters, mean_rating)`` as they stood at the end of each UTC month in which the movie was rated.

    A user's last rating of a month changes the movie's sums by a difference to
    the one before.  Both are found in the ratings of the user and movie, which
    are shuffled once, as they come.  The differences are added up per movie and
    month before the movie's window runs, so it sees at most one row for each month.
    """
    pair = Window.partitionBy("movie_id", "user_id").orderBy("rated_at")
    so_far = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month, next_month = (F.trunc(utc_day(c), "month") for c in ("rated_at", "next_at"))
    events = ratings.select(
        "movie_id", "user_id", "rated_at", "rating",
        F.lead("rated_at").over(pair).alias("next_at"), F.lead(F.lit(True)).over(pair).isNull().alias("latest"),
    )
    last = events.where(F.col("latest") | ~month.eqNullSafe(next_month)).select(
        "movie_id", "user_id", "rated_at", month.alias("month"), F.when(F.col("rated_at").isNotNull(), F.col("rating")).alias("rating")
    )
    before = F.lag("rating").over(pair)
    changes = last.select(
        "movie_id", "month", F.when(before.isNull(), 1).otherwise(0).alias("joined"), (F.col("rating") - F.coalesce(before, F.lit(0))).alias("change")
    )
    monthly = changes.groupBy("movie_id", "month").agg(F.sum("joined").alias("joined"), F.sum("change").alias("change"))
    raters = F.sum("joined").over(so_far)
    return monthly.select("movie_id", "month", raters.alias("raters"), (F.sum("change").over(so_far) / raters).alias("mean_rating"))


MOVIE_RATING_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT movie_id, user_id, rated_at, rating,
  CAST(date_trunc('month', {_DAY.format(c='rated_at')}) AS DATE) AS month FROM ratings),
m AS (SELECT DISTINCT movie_id, month FROM r),
u AS (SELECT m.movie_id, m.month, r.user_id, arg_max(r.rating, r.rated_at) AS rating
  FROM m JOIN r ON r.movie_id = m.movie_id AND r.month <= m.month GROUP BY 1, 2, 3)
SELECT movie_id, month, count(*) AS raters, avg(rating) AS mean_rating FROM u GROUP BY 1, 2"""


def weekly_movie_chart(ratings: DataFrame, movies: DataFrame, places: int = 10) -> DataFrame:
    """``(week, rank, movie_id, title, raters, last_rank, weeks)``: the movies that most users rated in each week from Monday.

    ``last_rank`` is the place in the calendar week before, ``weeks`` the number
    of charts so far with the movie.  Titles are joined to the charts only.
    """
    raters = (
        ratings.select(F.trunc(utc_day("rated_at"), "week").alias("week"), "movie_id", "user_id").distinct()
        .groupBy("week", "movie_id").agg(F.count(F.lit(1)).alias("raters"))
    )
    chart = top_n_per_group(raters, ["week"], [F.col("raters").desc(), F.col("movie_id").asc()], places)
    movie = Window.partitionBy("movie_id").orderBy("week")
    a_week_ago = F.lag("week").over(movie) == F.date_sub("week", 7)
    placed = chart.withColumns({
        "last_rank": F.when(a_week_ago, F.lag("rank").over(movie)),
        "weeks": F.row_number().over(movie).cast("long"),
    })
    titles = latest_per_key(movies.select("id", "export_line", "title"), "id", "export_line").select(F.col("id").alias("movie_id"), "title")
    return placed.join(titles, "movie_id", "left").select("week", "rank", "movie_id", "title", "raters", "last_rank", "weeks")


WEEKLY_MOVIE_CHART_SQL = f"""
WITH n AS (SELECT CAST(date_trunc('week', {_DAY.format(c='rated_at')}) AS DATE) AS week, movie_id, count(DISTINCT user_id) AS raters
  FROM ratings GROUP BY 1, 2),
c AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY raters DESC, movie_id) AS INTEGER) AS rank FROM n) WHERE rank <= 10),
t AS (SELECT id, arg_max(struct_pack(title := title), export_line).title AS title FROM movies GROUP BY id)
SELECT c.week, c.rank, c.movie_id, t.title, c.raters, p.rank AS last_rank,
  (SELECT count(*) FROM c AS e WHERE e.movie_id = c.movie_id AND e.week <= c.week) AS weeks
FROM c LEFT JOIN c AS p ON p.movie_id = c.movie_id AND p.week = c.week - 7 LEFT JOIN t ON t.id = c.movie_id"""
