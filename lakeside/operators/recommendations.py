"""Which unseen movies every rater would probably rate highest, learned from all ratings.

A rate is predicted as the overall mean, plus how far the movie and the rater lie from it, plus what
raters of similar taste think of the movie. Taste comes from factors learned by alternating least
squares; raters with similar factors form a group and share the group's mean factors.

So a group has one ranking of the catalog, and no rater is compared with every movie: the places of
the movies that a rater has seen tell at which places of the ranking the first unseen ones stand.
The work grows with the ratings and with ``GROUPS`` times the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeside.functions.positions import with_position
from lakeside.session import scratch_root

#: Taste groups; factors; iterations and penalty of the factors.
GROUPS, RANK, STEPS, PENALTY = 32, 8, 5, 0.5
#: A movie or rater is taken to have had so many mean rates before its own.
PRIOR = 25
#: Places of each ranking that are sent to all tasks (GROUPS times so many rows); later ones are joined.
HEAD = 1000
SEED = 7


@dataclass
class Taste:
    """What was learned: the mean rate, raters (``userid``, ``user_bias``, ``taste``) and rankings of the movies
    (``taste``, ``place`` from 1, ``movieid``, ``score``)."""

    mean: float
    raters: DataFrame
    rankings: DataFrame


def latest_rates(ratings: DataFrame) -> DataFrame:
    """The latest non-NULL rate of every rater for every movie; of several at one time, the highest."""
    return (ratings.where(F.col("rate").isNotNull()).groupBy("userid", "movieid")
            .agg(F.max_by("rate", F.struct("rated_at", "rate")).cast("double").alias("rate")))


def learn(rates: DataFrame, groups: int = GROUPS) -> Taste:
    """Learn from ``rates``, one per rater and movie. Movies without a rate aren't ranked."""
    scratch_root(rates.sparkSession)
    mean = rates.agg(F.avg("rate")).first()[0] or 0.0
    movies = rates.groupBy("movieid").agg((F.sum(F.col("rate") - mean) / (F.count("*") + PRIOR)).alias("movie_bias"))
    movies = with_position(movies, [F.col("movieid")], "movie").checkpoint()
    rest = rates.join(movies, "movieid").withColumn("rest", F.col("rate") - mean - F.col("movie_bias"))
    raters = rest.groupBy("userid").agg((F.sum("rest") / (F.count("*") + PRIOR)).alias("user_bias"))
    raters = with_position(raters, [F.col("userid")], "user").checkpoint()
    rest = rest.join(raters, "userid").select("user", "movie", (F.col("rest") - F.col("user_bias")).cast("float").alias("rest"))
    if not rest.take(1):
        return Taste(mean, raters.select("userid", "user_bias", F.lit(0).alias("taste")), movies.select(
            F.lit(0).alias("taste"), F.lit(1).alias("place"), "movieid", F.lit(mean).alias("score")))

    factors = ALS(rank=RANK, maxIter=STEPS, regParam=PENALTY, userCol="user", itemCol="movie", ratingCol="rest",
                  seed=SEED).fit(rest)
    tastes = factors.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("features")).checkpoint()
    grouping = KMeans(k=groups, seed=SEED, maxIter=10).fit(tastes)
    raters = raters.join(grouping.transform(tastes).select("user", F.col("prediction").alias("taste")), "user")

    def liking(centre: list[float]):
        return sum((F.col("features")[i] * float(x) for i, x in enumerate(centre)), F.lit(0.0))

    liked = F.explode(F.array(*[F.struct(F.lit(taste).alias("taste"), liking(centre).alias("liking"))
                                for taste, centre in enumerate(grouping.clusterCenters())]))
    scores = (movies.join(factors.itemFactors, F.col("movie") == F.col("id"))
              .select("movieid", "movie_bias", liked.alias("of")).select(
                  "of.taste", "movieid", (mean + F.col("movie_bias") + F.col("of.liking")).alias("score")))
    placed = with_position(scores, [F.col("taste"), F.col("score").desc(), F.col("movieid")], "place")
    before = placed.groupBy(F.col("taste").alias("of")).agg((F.min("place") - 1).alias("before"))  # a row for each taste
    rankings = placed.join(F.broadcast(before), F.col("taste") == F.col("of")).select(
        "taste", (F.col("place") - F.col("before")).alias("place"), "movieid", "score")
    return Taste(mean, raters.select("userid", "user_bias", "taste").checkpoint(), rankings.checkpoint())


def predict(taste: Taste, pairs: DataFrame) -> DataFrame:
    """``pairs`` of ``userid`` and ``movieid`` with ``predicted_rate``; an unknown rater or movie gets the mean rate."""
    known = pairs.join(taste.raters, "userid", "left").join(taste.rankings, ["taste", "movieid"], "left")
    return known.select(*pairs.columns, F.coalesce(F.col("score") + F.col("user_bias"), F.lit(taste.mean)).alias("predicted_rate"))


def held_out_error(rates: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Root mean squared error on a tenth of the rates, learned from the others: ``model_error`` beside the
    ``mean_error`` of always predicting the others' mean. The tenth is picked by hash, so runs agree."""
    held = F.pmod(F.xxhash64("userid", "movieid", F.lit(SEED)), F.lit(10)) == 0
    taste = learn(rates.where(~held), groups)
    found = predict(taste, rates.where(held))
    return found.agg(F.count("*").alias("rates"), F.sqrt(F.avg((F.col("rate") - F.col("predicted_rate")) ** 2)).alias("model_error"),
                     F.sqrt(F.avg((F.col("rate") - taste.mean) ** 2)).alias("mean_error"))


def first_unseen(seen: DataFrame, k: int) -> DataFrame:
    """The first ``k`` places that a rater has not seen: ``userid``, ``position``, ``place``.

    ``seen`` has one row per rater and seen ``place`` (or one with a NULL place for none). The nth place
    seen leaves ``place - n`` unseen ones before it, so the ith unseen place is ``i`` plus the number of
    seen ones with fewer than ``i`` unseen before them.
    """
    nth = F.row_number().over(Window.partitionBy("userid").orderBy(F.col("place").asc_nulls_last()))
    counts = (seen.withColumn("unseen", F.col("place") - nth).groupBy("userid")
              .agg(F.array(*[F.struct(F.lit(i).alias("position"), (i + F.count_if(F.col("unseen") < i)).cast("int").alias("place"))
                             for i in range(1, k + 1)]).alias("first")))
    return counts.select("userid", F.explode("first").alias("one")).select("userid", "one.*")


def recommend(taste: Taste, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every learned rater the ``k`` movies with the highest predicted rate that the rater has no rating of:
    ``userid``, ``position``, ``movieid``, ``moviename``, ``predicted_rate``."""
    raters, rankings = taste.raters, taste.rankings
    rated = ratings.select("userid", "movieid").distinct()
    seen = (raters.select("userid", "taste").join(rated, "userid", "left")
            .join(rankings.select("taste", "movieid", "place"), ["taste", "movieid"], "left").select("userid", "place"))
    wanted = first_unseen(seen, k).join(raters, "userid").checkpoint()
    names = movies.select("movieid", "moviename")
    # Most raters find their movies at the head of a ranking, which would be a few very frequent join keys.
    head = F.broadcast(rankings.where(F.col("place") <= HEAD).join(names, "movieid"))
    found = wanted.where(F.col("place") <= HEAD).join(head, ["taste", "place"]).unionByName(
        wanted.where(F.col("place") > HEAD).join(rankings, ["taste", "place"]).join(names, "movieid"))
    return found.select("userid", "position", "movieid", "moviename",
                        (F.col("score") + F.col("user_bias")).alias("predicted_rate"))
