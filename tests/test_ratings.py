import pytest
from pyspark.sql import functions as F

from lakeside.operators import ratings as ops
from lakeside.plans import ratings as plans


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_one_query_form_equals_staged_form(spark, data_root, size):
    tables = f"{data_root}/{size}"
    chosen = plans.most_active_rater(spark, tables).collect()[0].userid
    staged = plans.user_favorites_staged(spark, tables, userid=chosen).collect()
    one = plans.top_rater_favorites(spark, tables).collect()
    assert [tuple(r) for r in staged] == [tuple(r) for r in one]


def _small(spark):
    raters = spark.createDataFrame(
        [(1, "F", 25), (2, "F", 35), (3, "M", 25), (4, "f", None), (5, None, 18)],
        "userid BIGINT, sex STRING, age INT")
    movies = spark.createDataFrame([(10, "Same (2000)"), (11, "Same (2000)"), (12, "Other")],
                                   "movieid BIGINT, moviename STRING")
    ratings = spark.createDataFrame(
        [(1, 10, 5), (1, 10, 3), (1, 12, None), (2, 11, 4), (2, 12, 2), (2, 99, 1),
         (3, 10, 1), (4, 12, 5), (5, 11, 2), (77, 10, 5)],
        "userid BIGINT, movieid BIGINT, rate INT")
    return raters, ratings, movies


def test_small_tables_edges(spark):
    raters, ratings, movies = _small(spark)
    # Two women tie on three ratings; the smaller id wins.
    assert [tuple(r) for r in ops.most_active_rater(raters, ratings, "F").collect()] == [(1, 3)]
    by_sex = {r.sex: (r.n_rows, r.n_rates) for r in ops.rating_counts_by_sex(raters, ratings).collect()}
    assert by_sex == {"F": (6, 5), "M": (1, 1), "f": (1, 1), None: (1, 1)}
    stats = {r.movieid: (r.avg_rating, r.n_ratings, r.n_rated)
             for r in ops.movie_rating_stats(ratings, movies).collect()}
    assert stats == {10: (3.5, 4, 4), 11: (3.0, 2, 2), 12: (3.5, 3, 2)}
    by_age = {r.age: r.avg_rating for r in ops.avg_rating_by_age(raters, ratings, 12).collect()}
    assert by_age == {25: None, 35: 2.0, None: 5.0}
    top = ops.top_rated_movies(raters, ratings, movies, "F", 2, 10).collect()
    assert [(r.name, r.total) for r in top] == [("Same (2000)", 3)]
    mine = ops.user_top_movies_ranked(ratings, 1, 10).collect()
    assert [tuple(r) for r in mine] == [(10, 5, 1), (10, 3, 2), (12, None, 3)]
    names = ops.lookup_movie_names(ratings.withColumn("rated_at", F.current_timestamp()), movies)
    assert names.where(F.col("moviename").isNull()).count() == 1 and names.count() == 10


def test_favorites_keep_a_movie_rated_twice(spark):
    raters, ratings, movies = _small(spark)
    fav = ops.top_rater_favorites(raters, ratings, movies, "F", 2).collect()
    assert [(r.movieid, r.avg_rating) for r in fav] == [(10, 3.5)]


def test_title_threshold_is_strict_and_counts_rows(spark):
    raters = spark.createDataFrame([(1, "M", 25), (2, "M", 30), (3, "F", 30)],
                                   "userid BIGINT, sex STRING, age INT")
    movies = spark.createDataFrame([(1, "Fifty"), (2, "Fifty-one"), (3, "Shared"), (4, "Shared")],
                                   "movieid BIGINT, moviename STRING")
    rows = ([(1, 1, 4)] * 50 + [(2, 2, 3)] * 51 + [(1, 3, 5)] * 30 + [(2, 4, None)] * 21
            + [(3, 1, 1)] * 10)
    ratings = spark.createDataFrame(rows, "userid BIGINT, movieid BIGINT, rate INT")
    top = ops.top_rated_movies(raters, ratings, movies, "M", 50, 10).collect()
    # "Fifty" has exactly 50 ratings by men (the woman's do not count); "Shared" merges two
    # movies into 51 rows, 21 of them with a NULL rate.
    assert [(r.name, r.avg_rating, r.total) for r in top] == [("Shared", 5.0, 51),
                                                               ("Fifty-one", 3.0, 51)]


def test_more_than_ten_top_rates_cut_by_movieid(spark):
    rows = [(7, m, 5) for m in (30, 12, 45, 1, 9, 18, 27, 3, 50, 22, 41, 2)] + [(7, 4, 4), (7, 5, None)]
    ratings = spark.createDataFrame(rows, "userid BIGINT, movieid BIGINT, rate INT")
    ranked = [tuple(r) for r in ops.user_top_movies_ranked(ratings, 7, 10).collect()]
    ids = sorted(m for _, m, r in rows if r == 5)[:10]
    assert sorted(ranked, key=lambda t: t[2]) == [(m, 5, i + 1) for i, m in enumerate(ids)]
    everything = [tuple(r) for r in ops.user_top_movies_ranked(ratings, 7, 20).collect()]
    assert sorted(everything, key=lambda t: t[2])[-1] == (5, None, 14)
