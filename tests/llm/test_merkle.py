"""Proofs of the manifest against a tree built in plain Python. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakeside.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(digests):
    """The top of a tree and, for each leaf, the digests left and right of its way up."""
    ways, nodes = [[] for _ in digests], [(digest, [i]) for i, digest in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                step = tuple("".join(digest for digest, _ in side) for side in (run[:k], run[k + 1:]))
                for leaf in leaves:
                    ways[leaf].append(step)
        nodes = [(sha(*[digest for digest, _ in run]), [i for _, leaves in run for i in leaves]) for run in runs]
    return nodes[0][0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, None: 1, "b": 65}, {None: 130, "z": 2, "é": 8, "Z": 64}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(i, tree, sha(str(tree), str(i))) for tree, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, tree string, digest string").repartition(5)
    found = merkle.prove(docs, "digest", "tree", ["id"]).withColumn("folded", merkle.fold(F.col("row.digest"), F.col("proof")))
    trees = sorted(sizes, key=lambda tree: (tree is not None, (tree or "").encode()))
    tops = [climb([digest for _, of, digest in rows if of == tree]) for tree in trees]
    root, upper = climb([top for top, _ in tops])
    expected = {(i, tree): (top, root, ways[i] + rest) for tree, (top, ways), rest in zip(trees, tops, upper)
                for i in range(sizes[tree])}
    got = {(r.row.id, r.row.tree): (r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found.collect()}
    assert got == expected
    assert found.where("folded != root").count() == 0


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "id long, text string")
    docs = docs.select("id", F.lit(None).cast("string").alias("tree"), merkle.row_digest(F.col("id"), F.col("text")).alias("digest"),
                       merkle.row_digest(F.col("id"), F.upper("text")).alias("other"))
    proved = merkle.prove(docs, "digest", "tree", ["id"])
    assert proved.where(merkle.fold(F.col("row.digest"), F.col("proof")) == F.col("root")).count() == 20
    assert proved.where(merkle.fold(F.col("row.other"), F.col("proof")) == F.col("root")).count() == 0


def test_odd_rows(spark):
    """Null ids, whole repeated rows, columns named like the operator's own, and no rows at all."""
    rows = [(None, "x", "t", 1), (5, "x", "t", 1), (5, "x", "t", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "lo long, root string, tree string, proof int")
    docs = docs.withColumn("digest", merkle.row_digest(*[F.col(name) for name in docs.columns]))
    found = merkle.prove(docs, "digest", "tree", ["lo"])
    assert found.where(merkle.fold(F.col("row.digest"), F.col("proof")) == F.col("root")).count() == 4
    assert merkle.prove(docs.limit(0), "digest", "tree", ["lo"]).count() == 0


def test_values_are_told_apart(spark):
    texts = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), ("é", "x" * 100_000)],
                                  "a string, b string")
    found = [r[0] for r in texts.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(found)) == 6
    assert found[0] == sha("1:a2:bc") and found[2] == sha("-1:-") and found[5] == sha("2:é100000:" + "x" * 100_000)
