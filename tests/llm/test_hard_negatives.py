"""Mined negatives against a search of all pairs. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeside.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def all_pairs(rows, anchor, positives=5, negatives=10):
    """The same question, answered by comparing every anchor with every row."""
    once = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            once[i] = min(once.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in once.items()}
    found = []
    for a in filter(anchor, once):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[b])), b) for b in once)
        for p, positive in [(-s, b) for s, b in scored if b != a and once[b][0] == once[a][0]][:positives]:
            fit = [(-s, b) for s, b in scored if once[b][0] != once[a][0] and 30 * p <= -100 * s <= 90 * p]
            found += [(a, positive, rank, b, p, s) for rank, (s, b) in enumerate(fit[:negatives], start=1)]
    return sorted(found)


def mined(spark, rows, every):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(docs, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])  # tight groups, where few rows are scored, to none at all
def test_equals_a_search_of_all_pairs(spark, spread):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8)) * random.lognormal(size=(12, 1))
    rows = [(i, int(random.integers(4)), (centres[i % 12] + spread * random.normal(size=8)).astype(np.float32).tolist())
            for i in range(900)]
    found = mined(spark, rows, 15)
    assert found == all_pairs(rows, lambda i: i % 15 == 0) and found


def test_coordinate_ranges_hold_every_row_that_reaches_the_score():
    random = np.random.default_rng(5)
    vectors = random.normal(size=(4000, 6)) ** 3
    vectors = np.round(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    bucket = hard_negatives.Bucket(np.arange(4000), np.zeros(4000), vectors)
    anchors, skipped = vectors[:40], 0
    least = np.sort(anchors @ vectors.T, axis=1)[:, -5]
    reached = {(a, int(row)) for a in range(40) for row in np.flatnonzero(anchors[a] @ vectors.T >= least[a])}
    for some, rows in bucket.candidates(anchors, least):
        reached -= {(int(a), int(row)) for a in some for row in rows}
        skipped += len(some) * (4000 - len(rows))
    assert not reached and skipped > 40 * 2000  # over half of all pairs aren't scored


def test_odd_rows(spark):
    """Nulls everywhere, repeated rows and ids, ties, short and empty vectors, vectors of zeros."""
    rows = [(0, 1, [1.0, 1.0]), (0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [0.5, 0.5]),
            (4, 2, [0.9]), (5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [None, 1.0]), (8, 2, [math.nan, 1.0]), (None, 2, [0.5, 0.5]),
            (9, 3, [0.0, 0.0]), (10, 3, []), (11, 2, [math.inf, 0.0]), (12, 1, [-1.0, -1.0]), (13, 4, [0.6, 0.6]), (13, 3, [0.4, 0.4])]
    assert mined(spark, rows, 1) == all_pairs(rows, lambda i: True)


def test_clashing_names_and_no_rows(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5])]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit(7).alias(name) for name in ("id", "vector", "ranges", "slot", "anchor")])
    assert hard_negatives.mine(docs, F.col("vec_id") == 0).collect() == [(0, 1, 1, 2, 98304, 65536)]
    assert hard_negatives.mine(docs.limit(0), F.col("vec_id") == 0).collect() == []
    assert hard_negatives.mine(docs, F.lit(False)).collect() == []


def test_scores_beyond_exact_integers_fail(spark):
    docs = spark.createDataFrame([(0, 1, [1e12]), (1, 1, [1e12])], SCHEMA)
    with pytest.raises(Exception, match="too long"):
        hard_negatives.mine(docs, F.lit(True)).collect()
