"""Which movies are liked by the same raters: an exact comparison of all movies through their common raters.

A rate counts as its difference from the rater's mean. Two movies are as similar as the cosine of their differences,
taken over common raters and divided by the lengths over all of their raters.

The movies are dealt into a few blocks, and each task compares two blocks. It has every rate of their movies, so its sums are
whole: weak pairs drop out where they are found and are never shuffled. The sums follow the rates that there are, movie by movie
through its raters, so movies without common raters cost nothing. A rate is sent once for each block, and the number of blocks
grows only with what a task can hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How many raters of a movie are followed at a time, and about how many movies and rates a block has at most.
RATERS, MOVIES, RATES = 16_384, 262_144, 4_000_000
#: Fewer blocks would leave too few pairs of blocks to share out.
LEAST_BLOCKS = 8
#: A task sorts out the best pairs whenever it has found so many.
FOUND = 1_000_000
#: With fewer rates than one for so many movies of the other block, only the movies met are summed up, not all.
SPARSE = 16
PAIR = "movieid long, similar_movieid long, similarity double, common_raters long"


def centred(rates: DataFrame) -> DataFrame:
    """``userid, movieid, diff``: each rate (one per rater and movie) less the mean of its rater."""
    means = rates.groupBy("userid").agg(F.avg("rate").alias("mean"))
    return rates.join(means, "userid").select("userid", "movieid", (F.col("rate") - F.col("mean")).alias("diff"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _rates(rows: pa.Table, users: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The movies of ``rows`` and their lengths, then rater, movie (both as positions) and difference of each rate, by rater."""
    rows = rows.sort_by("userid").combine_chunks()
    counts = pc.list_value_length(rows["movieids"]).to_numpy()
    rater = np.repeat(np.searchsorted(users, rows["userid"].to_numpy()).astype(np.int32), counts)
    movies, movie = np.unique(pc.list_flatten(rows["movieids"]).to_numpy(), return_inverse=True)
    diff = pc.list_flatten(rows["diffs"]).to_numpy()
    return movies, np.sqrt(np.bincount(movie, diff * diff, len(movies))), rater, movie.astype(np.int32), diff


def _among_best(pairs: np.ndarray, k: int) -> np.ndarray:
    """The pairs that are among the ``k`` best of either of their movies."""
    keep = np.zeros(len(pairs), dtype=bool)
    for movie, other in (("movieid", "similar_movieid"), ("similar_movieid", "movieid")):
        order = np.lexsort((pairs[other], -pairs["similarity"], pairs[movie]))
        ids = pairs[movie][order]
        keep[order[np.arange(len(ids)) - np.searchsorted(ids, ids) < k]] = True
    return pairs[keep]


def _compare(min_common: int, min_similarity: float, raters: int, k: int | None) -> Callable[[tuple, pa.Table], pa.Table]:
    """A function that compares every movie of one block with every movie of another, or of the same one."""
    kind = np.dtype([("movieid", "i8"), ("similar_movieid", "i8"), ("similarity", "f8"), ("common_raters", "i8")])

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        first, second = (value.as_py() for value in key)
        users = np.unique(rows["userid"].to_numpy())
        movies, lengths, rater, movie, diff = _rates(rows.filter(pc.field("block") == first), users)
        others, other_lengths, other_rater, other, other_diff = (movies, lengths, rater, movie, diff) if first == second else \
            _rates(rows.filter(pc.field("block") == second), users)
        by_movie = np.argsort(movie, kind="stable")
        rater, diff = rater[by_movie], diff[by_movie]
        ends = np.cumsum(np.bincount(movie, minlength=len(movies)))
        sizes = np.bincount(other_rater, minlength=len(users))
        starts, every = np.cumsum(sizes) - sizes, np.arange(len(others))
        kept, found = [np.empty(0, kind)], 0
        for i, (start, end) in enumerate(zip(np.r_[0, ends], ends)):
            if end - start < min_common or not lengths[i]:
                continue
            common, product, seen = 0, 0.0, every
            for at in range(start, end, raters):
                of = rater[at:min(at + raters, end)]
                rates = _ranges(starts[of], sizes[of])
                column = other[rates]
                if end - start <= raters and len(rates) * SPARSE < len(others):
                    seen, column = np.unique(column, return_inverse=True)
                common = common + np.bincount(column, minlength=len(seen))
                product = product + np.bincount(column, np.repeat(diff[at:at + len(of)], sizes[of]) * other_diff[rates], len(seen))
            enough = (common >= min_common) & (other_lengths[seen] > 0)
            j, common, product = seen[enough], common[enough], product[enough]
            similarity = product / (lengths[i] * other_lengths[j])
            alike = similarity >= min_similarity
            if first == second:
                alike &= j > i
            pairs = np.empty(np.count_nonzero(alike), kind)
            pairs["movieid"], pairs["similar_movieid"] = movies[i], others[j[alike]]
            pairs["similarity"], pairs["common_raters"] = similarity[alike], common[alike]
            kept.append(pairs)
            found += len(pairs)
            if k and found > FOUND:
                kept, found = [_among_best(np.concatenate(kept), k)], 0
        pairs = np.concatenate(kept)
        pairs = _among_best(pairs, k) if k else pairs
        return pa.table({name: np.ascontiguousarray(pairs[name]) for name in kind.names})

    return compare


def block_count(rates: int, found: int, movies: int = MOVIES) -> int:
    """Into how many blocks ``found`` movies with ``rates`` rates are dealt, which is how often each rate is sent."""
    return max(LEAST_BLOCKS, -(-rates // RATES), -(-found // movies))


def similar_pairs(diffs: DataFrame, min_common: int = 5, min_similarity: float = 0.01, raters: int = RATERS,
                  movies: int = MOVIES, k: int | None = None) -> DataFrame:
    """Each pair of movies once: ``movieid, similar_movieid, similarity, common_raters``.

    Pairs with fewer common raters or a lower similarity drop out, and so do movies whose differences are all 0. With ``k``,
    pairs that can't be among the ``k`` best of either movie may be missing, which is all that :func:`most_similar` needs.
    """
    blocks = block_count(*diffs.agg(F.count("*"), F.approx_count_distinct("movieid")).first(), movies)
    # One row has all that a rater gave to a block, which is far smaller than a row for each rate.
    given = (diffs.groupBy("userid", F.pmod(F.xxhash64("movieid"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("movieid", "diff")).alias("rates"))
             .select("userid", "block", F.col("rates.movieid").alias("movieids"), F.col("rates.diff").alias("diffs")))
    # A block meets every block once, itself included.
    met = given.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    return (met.select("userid", "block", "movieids", "diffs", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
            .groupBy("first", "second").applyInArrow(_compare(min_common, min_similarity, max(raters, 1), k), PAIR))


def most_similar(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies most like each movie, numbered from 1 by ``position``; ties by ``similar_movieid``."""
    ways = F.explode(F.array(F.struct("movieid", "similar_movieid"), F.struct(
        F.col("similar_movieid").alias("movieid"), F.col("movieid").alias("similar_movieid"))))
    both = pairs.select(ways.alias("way"), "similarity", "common_raters").select("way.*", "similarity", "common_raters")
    best = Window.partitionBy("movieid").orderBy(F.col("similarity").desc(), "similar_movieid")
    return both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
