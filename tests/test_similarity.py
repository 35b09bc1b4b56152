"""Similar movies against a comparison of every pair. All ratings are made up."""

import math
import random
from collections import defaultdict

import pytest

from lakeside.operators import similarity as ops
from lakeside.plans.ratings import similar_movies


def every_pair(rates, min_common, min_similarity):
    """(movie, other) -> (similarity, common raters), one pair after another."""
    by_user, by_movie = defaultdict(list), defaultdict(dict)
    for user, _, rate in rates:
        by_user[user].append(rate)
    for user, movie, rate in rates:
        by_movie[movie][user] = rate - sum(by_user[user]) / len(by_user[user])
    length = {m: math.sqrt(sum(d * d for d in of.values())) for m, of in by_movie.items()}
    found = {}
    for a in by_movie:
        for b in by_movie:
            common = by_movie[a].keys() & by_movie[b].keys()
            if a != b and len(common) >= min_common and length[a] and length[b]:
                alike = sum(by_movie[a][u] * by_movie[b][u] for u in common) / length[a] / length[b]
                if alike >= min_similarity:
                    found[a, b] = pytest.approx(alike), len(common)
    return found


@pytest.mark.parametrize("raters, movies", [(1000, 1000), (7, 5), (3, 40)])
def test_blocks_of_any_size_give_every_pair(spark, raters, movies):
    picked = random.Random(3)
    rates = [(u, m, float(picked.randint(1, 5))) for u in range(40) for m in range(30) if picked.random() < 0.4 or u == 0]
    rates += [(u, 99, 3.0) for u in range(100, 110)] + [(u, 98, 3.0) for u in range(100, 110)]  # no difference from the mean
    diffs = ops.centred(spark.createDataFrame(rates, "userid long, movieid long, rate double"))
    pairs = ops.similar_pairs(diffs, 3, 0.01, raters, movies).checkpoint()
    found = {(r.movieid, r.similar_movieid): (r.similarity, r.common_raters) for r in pairs.collect()}
    assert len(found) == pairs.count() and not any((b, a) in found for a, b in found)
    want = every_pair(rates, 3, 0.01)
    assert found | {(b, a): value for (a, b), value in found.items()} == want

    best = defaultdict(list)
    for r in ops.most_similar(pairs, 4).orderBy("movieid", "position").collect():
        assert (r.similarity, r.common_raters) == want[r.movieid, r.similar_movieid]
        best[r.movieid].append((r.position, r.similarity))
    for movie in {a for a, _ in want}:
        alike = sorted((found.get((a, b)) or found[b, a])[0] for a, b in want if a == movie)[::-1][:4]
        assert best.pop(movie) == list(enumerate(alike, start=1))
    assert not best


def test_many_movies_with_few_raters(spark):
    picked = random.Random(5)
    rates = [(u, m, float(picked.randint(1, 5))) for u in range(200) for m in picked.sample(range(1500), 20)]
    diffs = ops.centred(spark.createDataFrame(rates, "userid long, movieid long, rate double"))
    found = {(r.movieid, r.similar_movieid): (r.similarity, r.common_raters) for r in ops.similar_pairs(diffs, 2).collect()}
    assert found | {(b, a): value for (a, b), value in found.items()} == every_pair(rates, 2, 0.01)


def test_a_longer_table_is_not_sent_more_often():
    assert ops.block_count(10_000_000, 400_000) == ops.block_count(100_000, 4_000)
    assert ops.block_count(10 * ops.RATES, 1000) == 10  # a task holds two blocks


def test_pairs_that_are_among_no_movies_best_are_left_where_they_are_found(spark):
    picked = random.Random(7)
    rates = [(u, m, float(picked.randint(1, 5))) for u in range(30) for m in range(120) if picked.random() < 0.6]
    diffs = ops.centred(spark.createDataFrame(rates, "userid long, movieid long, rate double")).checkpoint()
    every, few = ops.similar_pairs(diffs, 3).checkpoint(), ops.similar_pairs(diffs, 3, k=1).checkpoint()
    assert few.count() <= 120 * ops.LEAST_BLOCKS < every.count()

    def best(pairs):
        return sorted((r.movieid, r.similar_movieid, r.position, r.common_raters) for r in ops.most_similar(pairs, 1).collect())

    assert best(few) == best(every)


def test_no_ratings(spark):
    diffs = ops.centred(spark.createDataFrame([], "userid long, movieid long, rate double"))
    assert ops.most_similar(ops.similar_pairs(diffs)).count() == 0


def test_job_on_tables(spark, data_root):
    rows = similar_movies(spark, f"{data_root}/odd").collect()
    assert len({(r.movieid, r.position) for r in rows}) == len(rows)
    assert all(r.movieid != r.similar_movieid and r.common_raters >= 5 and 0.01 <= r.similarity <= 1.000001 for r in rows)
