"""Tables that help people find movies: profiles, a search index, suggestions and best-of lists.

Repeated exports count once: each movie stands for its latest export row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import release_year
from marquee.functions.lists import decode_list, decode_raw, distinct_names
from marquee.functions.lists_sql import elements_sql
from marquee.functions.numbers import rating, whole_number
from marquee.operators.evaluate import select_once
from marquee.operators.latest import latest_per_key
from marquee.operators.partners import top_partners
from marquee.operators.ranking import top_n_per_group
from marquee.operators.ratings import current_ratings
from marquee.operators.similarity import keyword_postings

#: Longest runs of letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def words(text: str | Column) -> Column:
    """The lower-cased words of a text, in order; none for null."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def movie_search_index(movies: DataFrame) -> DataFrame:
    """``(word, id, num, weight)``: how often each word is in a movie's title and overview, and how telling that is.

    ``weight`` is ``num * ln(movies / movies with the word)``, so a word that
    every movie has weighs nothing.  Counts of a very common word are joined to
    its rows under adaptive skew handling, which splits such a word over tasks.
    """
    latest = latest_per_key(movies.select("id", "export_line", "title", "overview"), "id", "export_line")
    counts = latest.select("id", F.explode(F.concat(words("title"), words("overview"))).alias("word"))
    counts = counts.groupBy("word", "id").agg(F.count(F.lit(1)).alias("num"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    every = movies.select(F.count_distinct("id").alias("n")).scalar()
    return counts.join(holding, "word").select("word", "id", "num", (F.col("num") * F.ln(every / F.col("d"))).alias("weight"))


def write_search_index(index: DataFrame, path: str) -> None:
    """Save the index sorted by word, so that a search reads only the files and row groups that may hold its words."""
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)


def search_movies(index: DataFrame, query: str, n: int = 10) -> DataFrame:
    """``(id, score)`` of the ``n`` movies whose words match ``query`` best: the sum of its words' weights."""
    asked = index.select(words(F.lit(query)).alias("w")).limit(1).select(F.explode("w").alias("word")).distinct()
    scores = index.join(F.broadcast(asked), "word").groupBy("id").agg(F.sum("weight").alias("score"))
    return scores.orderBy(F.desc("score"), "id").limit(n)


def movie_profiles(movies: DataFrame, keywords: DataFrame, ratings: DataFrame) -> DataFrame:
    """One clean row per movie id: latest title, year, revenue and genres, all keywords, lead company and current ratings.

    ``genres`` and ``keywords`` are sorted sets, empty where there are none.
    Keywords and ratings are reduced to one row per movie before they are joined.
    """
    columns = ["id", "export_line", "title", "release_date", "revenue", "genres", "production_companies"]
    latest = latest_per_key(movies.select(columns), "id", "export_line")
    sorted_set = lambda names: F.coalesce(F.array_sort(names), F.array().cast("array<string>"))
    base = latest.select(
        "id", "title", release_year("release_date").alias("year"), whole_number("revenue").alias("revenue"),
        sorted_set(distinct_names(decode_list("genres"))).alias("genres"),
        F.get(decode_raw("production_companies", "production_companies"), F.lit(0))["name"].alias("lead_company"),
    )
    tags = keyword_postings(keywords).groupBy("id").agg(F.array_sort(F.collect_set("kw")).alias("keywords"))
    stats = current_ratings(ratings, with_versions=False).groupBy(F.col("movie_id").alias("id")).agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating")
    )
    return base.join(tags, "id", "left").join(stats, "id", "left").select(
        "id", "title", "year", "revenue", "genres", sorted_set(F.col("keywords")).alias("keywords"), "lead_company",
        F.coalesce("raters", F.lit(0).cast("long")).alias("raters"), "mean_rating",
    )


def top_rated_per_genre(movies: DataFrame, n: int = 10) -> DataFrame:
    """``(type, rank, id, title, vote, votes, score)``: the best-rated movies of each genre.

    ``score`` draws the rating towards the mean of all movies, the more the
    fewer votes a movie has: ``(votes * vote + m * C) / (votes + m)``, with
    ``C`` the mean rating and ``m`` the mean number of votes.
    """
    latest = latest_per_key(movies.select("id", "export_line", "title", "genres", "vote_average", "vote_count"), "id", "export_line")
    rated = latest.select("id", "title", "genres", rating("vote_average").alias("vote"), whole_number("vote_count").alias("votes"))
    rated = rated.where("vote is not null and votes > 0")
    means = rated.select(F.struct(F.avg("vote").alias("c"), F.avg("votes").alias("m"))).scalar()
    score = (F.col("votes") * F.col("vote") + means["m"] * means["c"]) / (F.col("votes") + means["m"])
    scored = select_once(
        rated, F.col("id"), F.col("title"), F.col("vote"), F.col("votes"), score.alias("score"),
        distinct_names(decode_list("genres")).alias("types"),
    )
    per_type = scored.select(F.explode("types").alias("type"), "id", "title", "vote", "votes", "score")
    top = top_n_per_group(per_type, ["type"], [F.desc("score"), F.asc("id")], n)
    return top.select("type", F.col("rank").cast("int"), "id", "title", "vote", "votes", "score")


def keyword_cooccurrence_top(keywords: DataFrame, n: int = 10) -> DataFrame:
    """``(keyword, rank, other, num)``: the keywords most often listed with each on the same movie.

    Pairs are counted before they are shuffled and each task ranks what it has,
    so the many partners of a common keyword never meet in one task.
    """
    postings = keyword_postings(keywords)
    pairs = postings.withColumnRenamed("kw", "keyword").join(postings.withColumnRenamed("kw", "other"), "id").where("keyword <> other")
    counts = pairs.groupBy("keyword", "other").agg(F.count(F.lit(1)).alias("num"))
    top = top_n_per_group(counts, ["keyword"], [F.desc("num"), F.asc("other")], n)
    return top.select("keyword", F.col("rank").cast("int"), "other", "num")


def also_liked_movies(ratings: DataFrame, n: int = 10, least: float = 4.0) -> DataFrame:
    """``(movie_id, rank, other_id, shared, jaccard)``: the movies liked by the most similar set of users, exactly.

    A like is a current rating of ``least`` or more; ``shared`` users like both
    movies.  Movies are compared in blocks, so pairs of movies are never written,
    however many movies a user likes (see :mod:`marquee.operators.partners`).
    Requires a checkpoint folder set on the SparkContext.
    """
    likes = current_ratings(ratings, with_versions=False).where(F.col("rating") >= least)
    return top_partners(likes.select(F.col("movie_id").alias("id"), F.col("user_id").alias("item")), n).withColumnRenamed("id", "movie_id")


# DuckDB SQL versions, used to check the DataFrame plans.
_LATEST = "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_line DESC) AS rn FROM movies) WHERE rn = 1)"
_CURRENT = "(SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating FROM ratings GROUP BY 1, 2)"
_REVENUE = "CASE WHEN regexp_full_match(revenue, '[0-9]+') THEN TRY_CAST(revenue AS BIGINT) END"

MOVIE_SEARCH_INDEX_SQL = f"""
WITH w AS (SELECT id, lower(unnest(list_concat(
    regexp_extract_all(coalesce(title, ''), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'),
    regexp_extract_all(coalesce(overview, ''), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')))) AS word FROM {_LATEST}),
c AS (SELECT word, id, count(*) AS num FROM w GROUP BY 1, 2)
SELECT word, id, num, num * ln((SELECT count(DISTINCT id) FROM movies) / count(*) OVER (PARTITION BY word)) AS weight FROM c"""

MOVIE_PROFILES_SQL = f"""
WITH g AS (SELECT id, list_sort(list(DISTINCT e_name)) AS genres FROM {elements_sql(_LATEST, 'genres', 'id')} WHERE e_name IS NOT NULL GROUP BY 1),
k AS (SELECT id, list_sort(list(DISTINCT e_name)) AS keywords FROM {elements_sql('movie_keywords', 'keywords', 'id')} WHERE e_name IS NOT NULL GROUP BY 1),
l AS (SELECT id, e_name AS lead_company FROM {elements_sql(_LATEST, 'production_companies', 'id')} WHERE pos = 0),
r AS (SELECT movie_id AS id, count(*) AS raters, avg(rating) AS mean_rating FROM {_CURRENT} GROUP BY 1)
SELECT id, title, split_part(release_date, '/', 1) AS year, {_REVENUE} AS revenue, coalesce(genres, []) AS genres,
       coalesce(keywords, []) AS keywords, lead_company, coalesce(raters, 0) AS raters, mean_rating
FROM (SELECT id, title, release_date, revenue FROM {_LATEST}) LEFT JOIN g USING (id) LEFT JOIN k USING (id) LEFT JOIN l USING (id) LEFT JOIN r USING (id)"""

TOP_RATED_PER_GENRE_SQL = f"""
WITH v AS (SELECT * FROM (SELECT id, title, genres,
    CASE WHEN regexp_full_match(vote_average, '[0-9.]+') THEN TRY_CAST(vote_average AS DOUBLE) END AS vote,
    CASE WHEN regexp_full_match(vote_count, '[0-9]+') THEN TRY_CAST(vote_count AS BIGINT) END AS votes FROM {_LATEST}) WHERE vote IS NOT NULL AND votes > 0),
m AS (SELECT avg(vote) AS c, avg(votes) AS m FROM v),
g AS (SELECT DISTINCT id, e_name AS "type" FROM {elements_sql('v', 'genres', 'id')} WHERE e_name IS NOT NULL),
s AS (SELECT "type", id, title, vote, votes, (votes * vote + m * c) / (votes + m) AS score FROM g JOIN v USING (id), m)
SELECT "type", CAST(rank AS INTEGER) AS rank, id, title, vote, votes, score
FROM (SELECT *, row_number() OVER (PARTITION BY "type" ORDER BY score DESC, id) AS rank FROM s) WHERE rank <= 10"""

KEYWORD_COOCCURRENCE_TOP_SQL = f"""
WITH k AS (SELECT DISTINCT id, e_name FROM {elements_sql('movie_keywords', 'keywords', 'id')} WHERE e_name IS NOT NULL),
c AS (SELECT a.e_name AS keyword, b.e_name AS other, count(*) AS num FROM k a JOIN k b ON a.id = b.id AND a.e_name <> b.e_name GROUP BY 1, 2)
SELECT keyword, CAST(rank AS INTEGER) AS rank, other, num
FROM (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY num DESC, other) AS rank FROM c) WHERE rank <= 10"""

ALSO_LIKED_MOVIES_SQL = f"""
WITH l AS (SELECT user_id, movie_id FROM {_CURRENT} WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM l GROUP BY 1),
c AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
s AS (SELECT c.*, shared / (x.n + y.n - shared) AS jaccard FROM c JOIN n x USING (movie_id) JOIN n y ON y.movie_id = other_id)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, shared, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_id) AS rank FROM s) WHERE rank <= 10"""
