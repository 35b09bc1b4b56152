"""Movie-rating questions over raters, ratings and the movie catalog.

Tables: ``raters(userid, sex, age, ...)`` with unique ``userid``, ``ratings(userid, movieid, rate,
rated_at)`` with repeats and re-ratings, ``movies(movieid, moviename, ...)`` with unique
``movieid``. Every join is an inner equi-join unless a job says otherwise.

Where a question aggregates ratings before joining a dimension, the ratings are aggregated
first (partial aggregation before the shuffle), so a very active rater or a popular movie costs
one row per map task instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _mean(total: Column, count: Column) -> Column:
    """Mean from a sum and a count of non-NULL values; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def avg_rating_by_age(raters: DataFrame, ratings: DataFrame, movieid: int = 2116) -> DataFrame:
    """Mean rate of one movie per age value of the raters who rated it (a NULL age is a group)."""
    rated = ratings.where(F.col("movieid") == F.lit(movieid)).select("userid", "rate")
    joined = rated.join(raters.select("userid", "age"), "userid")
    return joined.groupBy("age").agg(F.avg("rate").alias("avg_rating"))


def _ratings_by_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("rate").alias("n_rated"),
        F.sum("rate").alias("rate_sum"),
    )


def top_rated_movies(raters: DataFrame, ratings: DataFrame, movies: DataFrame, sex: str = "M",
                     more_than: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` best-rated titles among raters of ``sex``, of titles with more than ``more_than``
    ratings by them. Movies sharing a title count as one title."""
    chosen = raters.where(F.col("sex") == F.lit(sex)).select("userid")
    per_movie = _ratings_by_movie(ratings.select("userid", "movieid", "rate").join(chosen, "userid"))
    titled = per_movie.join(movies.select("movieid", "moviename"), "movieid")
    per_title = titled.groupBy(F.col("moviename").alias("name")).agg(
        F.sum("n_ratings").alias("total"),
        _mean(F.sum("rate_sum"), F.sum("n_rated")).alias("avg_rating"),
    )
    top = (per_title.where(F.col("total") > F.lit(more_than))
           .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("name").asc())
           .limit(k))
    return top.select(F.lit(sex).alias("sex"), "name", "avg_rating", "total")


def most_active_rater(raters: DataFrame, ratings: DataFrame, sex: str = "F") -> DataFrame:
    """The rater of ``sex`` with the most rating rows; ties go to the smaller userid."""
    per_user = ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("total"))
    chosen = raters.where(F.col("sex") == F.lit(sex)).select("userid")
    return (per_user.join(chosen, "userid")
            .orderBy(F.col("total").desc(), F.col("userid").asc())
            .limit(1)
            .select("userid", "total"))


def rate_order() -> list[Column]:
    """Rate descending with NULL last, ties by movieid ascending."""
    return [F.col("rate").desc_nulls_last(), F.col("movieid").asc()]


def user_top_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of the given rating rows by rate (NULL last), ties by movieid: a top-k
    that each task pre-cuts, so even a user holding a large share of the rows stays cheap."""
    return ratings.select("movieid", "rate").orderBy(*rate_order()).limit(k)


def user_top_movies_ranked(ratings: DataFrame, userid: int = 1150, n: int = 10) -> DataFrame:
    """One user's ``n`` highest ratings numbered by ``rate_rank``; a movie rated twice can take
    two places."""
    top = user_top_ratings(ratings.where(F.col("userid") == F.lit(userid)), n)
    ranked = top.withColumn("rate_rank", F.row_number().over(Window.orderBy(*rate_order())))
    return ranked.select("movieid", "rate", "rate_rank")


def mean_rating_of(movie_ids: DataFrame, ratings: DataFrame, movies: DataFrame,
                   name: str = "avg_rating") -> DataFrame:
    """For a bounded set of movie ids: title and mean rate over all ratings, ordered by movieid.

    ``movie_ids`` comes from a top-k, so it and the per-movie means computed from it (at most
    k rows) are broadcast by that proven bound; the id set is used once.
    """
    ids = F.broadcast(movie_ids.select("movieid").distinct())
    stats = ratings.join(ids, "movieid", "left_semi").groupBy("movieid").agg(
        F.avg("rate").alias(name))
    titled = movies.select("movieid", "moviename").join(F.broadcast(stats), "movieid")
    return titled.select("movieid", "moviename", name).orderBy("movieid")


def top_rater_favorites(raters: DataFrame, ratings: DataFrame, movies: DataFrame, sex: str = "F",
                        k: int = 10) -> DataFrame:
    """For the rater of ``sex`` with most ratings: her ``k`` best-rated movies and each movie's
    mean rate over all users, in one plan."""
    chosen = most_active_rater(raters, ratings, sex).select("userid")
    hers = ratings.join(F.broadcast(chosen), "userid", "left_semi")
    return mean_rating_of(user_top_ratings(hers, k), ratings, movies, "avg_rating")


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalog movie with ratings: title, mean of non-NULL rates and both counts."""
    per_movie = _ratings_by_movie(ratings)
    joined = per_movie.join(movies.select("movieid", "moviename"), "movieid")
    return joined.select("movieid", "moviename",
                         _mean(F.col("rate_sum"), F.col("n_rated")).alias("avg_rating"),
                         "n_ratings", "n_rated")


def rating_counts_by_sex(raters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows and non-NULL rates per sex value as stored (NULL is its own row)."""
    per_user = ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count("rate").alias("n_rates"))
    joined = per_user.join(raters.select("userid", "sex"), "userid")
    return joined.groupBy("sex").agg(F.sum("n_rows").alias("n_rows"),
                                     F.sum("n_rates").alias("n_rates"))


def lookup_movie_names(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie title; an unknown id gives a NULL title."""
    return ratings.join(movies.select("movieid", "moviename"), "movieid", "left").select(
        "userid", "movieid", "rate", "rated_at", "moviename")


def ratings_enriched(raters: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with the rater's sex and age and the movie title; unknown ids drop out."""
    joined = (ratings.join(raters.select("userid", "sex", "age"), "userid")
              .join(movies.select("movieid", "moviename"), "movieid"))
    return joined.select("userid", "movieid", "rate", "rated_at", "sex", "age", "moviename")
