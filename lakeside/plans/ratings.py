"""Movie-rating jobs over ``raters``, ``ratings`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators import ratings as ops
from lakeside.operators import recommendations, similarity
from lakeside.session import new_database, scratch_root
from lakeside.sources.tables import read_table, save_as_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def avg_rating_by_age(spark: SparkSession, tables_dir: str, movieid: int = 2116) -> DataFrame:
    """Mean rate of one movie per rater age."""
    raters, ratings = _t(spark, tables_dir, "raters", "ratings")
    return ops.avg_rating_by_age(raters, ratings, movieid)


def top_rated_movies(spark: SparkSession, tables_dir: str, sex: str = "M", more_than: int = 50,
                     k: int = 10) -> DataFrame:
    """The ``k`` best titles among raters of ``sex`` with more than ``more_than`` ratings."""
    raters, ratings, movies = _t(spark, tables_dir, "raters", "ratings", "movies")
    return ops.top_rated_movies(raters, ratings, movies, sex, more_than, k)


def most_active_rater(spark: SparkSession, tables_dir: str, sex: str = "F") -> DataFrame:
    """The rater of ``sex`` with the most rating rows."""
    raters, ratings = _t(spark, tables_dir, "raters", "ratings")
    return ops.most_active_rater(raters, ratings, sex)


def user_top_movies_ranked(spark: SparkSession, tables_dir: str, userid: int = 1150,
                           n: int = 10) -> DataFrame:
    """The user's ranked top ratings, stored as a named table and read back."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    name = f"{new_database(spark, 'ratings')}.user_top_movies"
    save_as_table(ops.user_top_movies_ranked(ratings, userid, n), name)
    return spark.table(name)


def user_favorites_staged(spark: SparkSession, tables_dir: str, userid: int = 1150,
                          k: int = 10) -> DataFrame:
    """Step one stores the user's top ``k`` (movieid, rate) as a table; step two reads it back
    and reports each movie's mean rate over all users."""
    ratings, movies = _t(spark, tables_dir, "ratings", "movies")
    name = f"{new_database(spark, 'ratings')}.user_favorites"
    mine = ratings.where(ratings.userid == userid)
    save_as_table(ops.user_top_ratings(mine, k), name)
    return ops.mean_rating_of(spark.table(name), ratings, movies, "avgrate")


def top_rater_favorites(spark: SparkSession, tables_dir: str, sex: str = "F",
                        k: int = 10) -> DataFrame:
    """The most active rater's top ``k`` movies and their means over all users."""
    raters, ratings, movies = _t(spark, tables_dir, "raters", "ratings", "movies")
    return ops.top_rater_favorites(raters, ratings, movies, sex, k)


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, errors: str | None = None) -> DataFrame:
    """The ``k`` unseen catalog movies that every rater would probably rate highest.

    The error on held-out rates is stored as a table beside that of the mean, by default in a fresh database.
    """
    ratings, movies = _t(spark, tables_dir, "ratings", "movies")
    scratch_root(spark)
    rates = recommendations.latest_rates(ratings).join(movies.select("movieid"), "movieid", "left_semi").checkpoint()
    save_as_table(recommendations.held_out_error(rates), errors or f"{new_database(spark, 'ratings')}.held_out_error")
    return recommendations.recommend(recommendations.learn(rates), ratings, movies, k)


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10, min_common: int = 5,
                   min_similarity: float = 0.01) -> DataFrame:
    """The ``k`` catalog movies most like every movie, judged by the raters who rated both."""
    ratings, movies = _t(spark, tables_dir, "ratings", "movies")
    scratch_root(spark)
    rates = recommendations.latest_rates(ratings).join(movies.select("movieid"), "movieid", "left_semi").checkpoint()
    pairs = similarity.similar_pairs(similarity.centred(rates).checkpoint(), min_common, min_similarity, k=k)
    names = movies.select(F.col("movieid").alias("similar_movieid"), F.col("moviename").alias("similar_name"))
    return similarity.most_similar(pairs, k).join(names, "similar_movieid").select(
        "movieid", "position", "similar_movieid", "similar_name", "similarity", "common_raters")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rate and counts per catalog movie with ratings."""
    ratings, movies = _t(spark, tables_dir, "ratings", "movies")
    return ops.movie_rating_stats(ratings, movies)


def rating_counts_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and non-NULL rates per rater sex value."""
    raters, ratings = _t(spark, tables_dir, "raters", "ratings")
    return ops.rating_counts_by_sex(raters, ratings)


def lookup_movie_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its movie title (NULL when unknown)."""
    ratings, movies = _t(spark, tables_dir, "ratings", "movies")
    return ops.lookup_movie_names(ratings, movies)


def ratings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with rater sex and age and movie title; unknown ids drop out."""
    raters, ratings, movies = _t(spark, tables_dir, "raters", "ratings", "movies")
    return ops.ratings_enriched(raters, ratings, movies)


# Mean rate of movie 2116 per rater age.
AVG_RATING_BY_AGE_SQL = """
SELECT u.age, avg(r.rate) AS avg_rating
FROM ratings r JOIN raters u ON r.userid = u.userid
WHERE r.movieid = 2116
GROUP BY u.age
"""

# Ten best titles among men with more than 50 ratings by men; ties by title.
TOP_RATED_MOVIES_SQL = """
SELECT 'M' AS sex, m.moviename AS name, avg(r.rate) AS avg_rating, count(*) AS total
FROM ratings r JOIN raters u ON r.userid = u.userid JOIN movies m ON r.movieid = m.movieid
WHERE u.sex = 'M'
GROUP BY m.moviename
HAVING count(*) > 50
ORDER BY avg_rating DESC NULLS LAST, name
LIMIT 10
"""

# The woman with the most rating rows; ties by userid.
MOST_ACTIVE_RATER_SQL = """
SELECT r.userid, count(*) AS total
FROM ratings r JOIN raters u ON r.userid = u.userid
WHERE u.sex = 'F'
GROUP BY r.userid
ORDER BY total DESC, r.userid
LIMIT 1
"""

# User 1150's ten highest ratings, ranked.
USER_TOP_MOVIES_RANKED_SQL = """
SELECT movieid, rate, CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, movieid) AS INTEGER) AS rate_rank
FROM ratings WHERE userid = 1150
ORDER BY rate DESC NULLS LAST, movieid
LIMIT 10
"""

# Mean rate over all users of the movies in user 1150's top ten.
USER_FAVORITES_STAGED_SQL = """
WITH top AS (
  SELECT movieid, rate FROM ratings WHERE userid = 1150
  ORDER BY rate DESC NULLS LAST, movieid LIMIT 10
)
SELECT m.movieid, m.moviename, avg(r.rate) AS avgrate
FROM (SELECT DISTINCT movieid FROM top) t
JOIN movies m ON m.movieid = t.movieid
JOIN ratings r ON r.movieid = t.movieid
GROUP BY m.movieid, m.moviename
ORDER BY m.movieid
"""

# The same for the most active woman, in one statement.
TOP_RATER_FAVORITES_SQL = """
WITH chosen AS (
  SELECT r.userid FROM ratings r JOIN raters u ON r.userid = u.userid
  WHERE u.sex = 'F' GROUP BY r.userid ORDER BY count(*) DESC, r.userid LIMIT 1
), top AS (
  SELECT r.movieid, r.rate FROM ratings r JOIN chosen c ON r.userid = c.userid
  ORDER BY r.rate DESC NULLS LAST, r.movieid LIMIT 10
)
SELECT m.movieid, m.moviename, avg(r.rate) AS avg_rating
FROM (SELECT DISTINCT movieid FROM top) t
JOIN movies m ON m.movieid = t.movieid
JOIN ratings r ON r.movieid = t.movieid
GROUP BY m.movieid, m.moviename
ORDER BY m.movieid
"""

# Per catalog movie with ratings: mean and counts.
MOVIE_RATING_STATS_SQL = """
SELECT m.movieid, m.moviename, avg(r.rate) AS avg_rating, count(*) AS n_ratings, count(r.rate) AS n_rated
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY m.movieid, m.moviename
"""

# Rating rows and non-NULL rates per sex value.
RATING_COUNTS_BY_SEX_SQL = """
SELECT u.sex, count(*) AS n_rows, count(r.rate) AS n_rates
FROM ratings r JOIN raters u ON r.userid = u.userid
GROUP BY u.sex
"""

# Every rating with its title, NULL when unknown.
LOOKUP_MOVIE_NAMES_SQL = """
SELECT r.userid, r.movieid, r.rate, r.rated_at, m.moviename
FROM ratings r LEFT JOIN movies m ON r.movieid = m.movieid
"""

# Ratings with rater and title; unknown ids drop out.
RATINGS_ENRICHED_SQL = """
SELECT r.userid, r.movieid, r.rate, r.rated_at, u.sex, u.age, m.moviename
FROM ratings r JOIN raters u ON r.userid = u.userid JOIN movies m ON r.movieid = m.movieid
"""
