"""Movie recommendations. All raters, movies and ratings are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeside.operators import recommendations as ops

START = dt.datetime(2026, 3, 1)
RATINGS = "userid long, movieid long, rate int, rated_at timestamp"
MOVIES = "movieid long, moviename string"


def tables(spark, ratings, movies):
    return (spark.createDataFrame([(u, m, rate, START + dt.timedelta(minutes=i)) for i, (u, m, rate) in enumerate(ratings)], RATINGS),
            spark.createDataFrame([(m, f"Movie {m}") for m in movies], MOVIES))


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Even raters like even movies and no others, odd raters the odd ones; each rated two thirds of the catalog.
    Rater 0 has seen all but one movie, rater 10**12 all of them."""
    picked = random.Random(1)
    rated = [(u, m, picked.choice([4, 5]) if u % 2 == m % 2 else picked.choice([1, 2]))
             for u in range(60) for m in range(40) if picked.random() < 0.66 or u == 0 and m != 7]
    rated += [(10**12, m, 3) for m in range(40)]
    unrated = [(1, 1000, None), (3, 2000, 5), (999, 1, None)]  # a NULL rate, an unknown movie, a rater without a rate
    ratings, movies = tables(spark, rated + unrated, [*range(40), 1000, 3000])
    rates = ops.latest_rates(ratings).join(movies.select("movieid"), "movieid", "left_semi").checkpoint()
    return rated, ratings, movies, rates


def test_each_group_gets_what_it_likes(spark, two_tastes):
    rated, ratings, movies, rates = two_tastes
    found = ops.recommend(ops.learn(rates), ratings, movies, 3).orderBy("userid", "position").collect()
    seen = {(u, m) for u, m, _ in rated}
    for user in {u for u, _, _ in rated}:
        mine = [r for r in found if r.userid == user]
        unseen = [m for m in range(40) if (user, m) not in seen]
        assert len(mine) == min(3, len(unseen)) == len({r.movieid for r in mine})
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [r.predicted_rate for r in mine] == sorted((r.predicted_rate for r in mine), reverse=True)
        liked = [m for m in unseen if m % 2 == user % 2]
        assert {r.movieid for r in mine} <= set(unseen)
        assert sum(r.movieid in liked for r in mine) == min(3, len(liked))
    assert all(r.moviename == f"Movie {r.movieid}" for r in found)


def test_error_on_held_out_rates(two_tastes):
    error = ops.held_out_error(two_tastes[3]).first()
    assert error.model_error < 0.7 * error.mean_error


def test_recommended_movies_have_the_highest_predictions(spark, two_tastes):
    """Every unseen movie is predicted on its own, and none beats those recommended."""
    _, ratings, movies, rates = two_tastes
    taste = ops.learn(rates)
    pairs = rates.select("userid").distinct().crossJoin(rates.select("movieid").distinct())
    unseen = pairs.join(ratings, ["userid", "movieid"], "left_anti")
    predicted = {}
    for r in ops.predict(taste, unseen).collect():
        predicted.setdefault(r.userid, []).append(r.predicted_rate)
    found = {}
    for r in ops.recommend(taste, ratings, movies, 5).orderBy("position").collect():
        found.setdefault(r.userid, []).append(r.predicted_rate)
    assert {u: pytest.approx(sorted(rates, reverse=True)[:5]) for u, rates in predicted.items()} == found


def test_only_the_latest_rate_counts(spark):
    ratings, _ = tables(spark, [(1, 1, 5), (1, 1, 2), (1, 1, None), (2, 1, 4)], [1])
    assert sorted(ops.latest_rates(ratings).collect()) == [(1, 1, 2.0), (2, 1, 4.0)]


@pytest.mark.parametrize("k", [1, 4])
def test_first_unseen_places(spark, k):
    picked = random.Random(2)
    seen = {u: picked.sample(range(1, 12), picked.randrange(0, 11)) for u in range(50)}
    rows = [(u, place) for u, places in seen.items() for place in places or [None]]
    found = {}
    for r in ops.first_unseen(spark.createDataFrame(rows, "userid int, place int"), k).orderBy("userid", "position").collect():
        found.setdefault(r.userid, []).append(r.place)
    assert found == {u: [p for p in range(1, 99) if p not in places][:k] for u, places in seen.items()}


def test_no_rates(spark):
    ratings, movies = tables(spark, [(1, 1, None)], [1])
    assert ops.recommend(ops.learn(ops.latest_rates(ratings)), ratings, movies).count() == 0
    assert ops.held_out_error(ops.latest_rates(ratings)).select(F.col("rates")).first()[0] == 0
