"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

The rows of a tree are its leaves, numbered from 0 in their order. Every node carries the interval
of leaf numbers that it covers. Nodes of one level have intervals of one width, so a node finds the
parent whose interval contains its own by an equi-join on the interval's place; at most ``FANOUT``
nodes meet a parent, so no tree, however large, makes a hot key. A node's siblings are what is left
of the parent's interval without its own. Proofs are handed down from the root to runs of leaves,
and a leaf's own siblings stand in its run, so no join runs leaf by leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeside.session import scratch_root

#: So many neighbouring nodes have one parent; the last parent of a level may have fewer.
FANOUT = 8

STEPS = "array<struct<left: string, right: string>>"
TOP = "lo = 0 AND hi = size"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row, as lowercase hex: each value as ``<bytes>:<text>``, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof. Another root than the dataset's means another row."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _numbered(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """The leaves with ``lo``, their number within ``tree``, and ``size``, the leaves of the tree.

    Rows are sorted over all partitions; each partition holds a stretch of one or more trees, and
    earlier stretches of a tree say at which number the next one starts.
    """
    placed = (leaves.orderBy(F.col("tree").asc_nulls_first(), *order)
              .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
              .checkpoint())
    own = Window.partitionBy("own_tree")
    stretches = (placed.groupBy(F.col("tree").alias("own_tree"), F.col("part").alias("own_part"))
                 .agg(F.min("place").alias("first"), F.count("*").alias("n"))
                 .select("own_tree", "own_part", F.sum("n").over(own).alias("size"),
                         (F.sum("n").over(own.orderBy("own_part")) - F.col("n") - F.col("first")).alias("shift")))
    return (placed.join(stretches, F.col("tree").eqNullSafe(F.col("own_tree")) & (F.col("part") == F.col("own_part")))
            .select(*leaves.columns, (F.col("place") + F.col("shift")).alias("lo"), "size"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """One node for each interval of ``width`` leaves, from the nodes one level below.

    A tree of one leaf has no parent: its only node takes the leaf's digest.
    """
    children = F.array_sort(F.collect_list(F.struct(*[c for c in ("lo", "hi", "digest", "leaf") if c in nodes.columns])))
    grouped = (nodes.groupBy("tree", F.floor(F.col("lo") / width).alias("place"), "size")
               .agg(children.alias("children")))
    return grouped.select(
        "tree", "size", "place", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
        F.when(F.col("size") == 1, F.col("children")[0]["digest"])
        .otherwise(F.sha2(F.array_join("children.digest", ""), 256)).alias("digest"), "children")


def _step(children: Column, lo: Column, hi: Column) -> Column:
    """The siblings of the node with interval ``lo`` to ``hi``: the parent's interval without its own."""
    left = F.filter(children, lambda node: node["hi"] <= lo)
    right = F.filter(children, lambda node: node["lo"] >= hi)
    return F.struct(F.array_join(F.transform(left, lambda node: node["digest"]), "").alias("left"),
                    F.array_join(F.transform(right, lambda node: node["digest"]), "").alias("right"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level above the leaves. A tree ends at the level where one node is left."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [_parents(leaves, FANOUT).checkpoint()], FANOUT
    while width < largest:
        unfinished = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        levels.append(_parents(unfinished, width).checkpoint())
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The one node left of each tree."""
    return reduce(DataFrame.unionByName, [level.where(TOP).select("tree", "digest") for level in levels])


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with ``proof``, the steps from each of them to the root.

    ``above`` holds for each tree the ``proof`` of its top node and other columns to hand down.
    """
    handed = [name for name in above.columns if name not in ("tree", "proof")]
    above = above.withColumnRenamed("tree", "own_tree")
    same_tree, parents = F.col("tree").eqNullSafe(F.col("own_tree")), None
    for level in reversed(levels):
        nodes = level.where(TOP).join(above, same_tree).select(*level.columns, *handed, "proof")
        if parents is not None:
            contained = (same_tree & (F.floor(F.col("place") / FANOUT) == F.col("parent"))
                         & (F.col("lo") >= F.col("from")) & (F.col("hi") <= F.col("to")))
            step = F.array(_step(F.col("siblings"), F.col("lo"), F.col("hi")))
            nodes = nodes.unionByName(level.join(parents, contained).select(
                *level.columns, *handed, F.concat(step, F.col("rest")).alias("proof")))
        parents = nodes.select(
            F.col("tree").alias("own_tree"), F.col("place").alias("parent"), F.col("lo").alias("from"),
            F.col("hi").alias("to"), F.col("children").alias("siblings"), F.col("proof").alias("rest"), *handed)
    return nodes


def prove(rows: DataFrame, digest_column: str, tree_column: str, order: list[str]) -> DataFrame:
    """All rows with the digests of the dataset they belong to, and the proof that they do.

    Rows with one value of ``tree_column`` (null is a value too) are the leaves of one tree, in
    the order of the columns ``order``, nulls first, then of their digests. The tops of the trees,
    by value and null first, are the leaves of the tree whose top is the dataset's ``root``.

    Returned are the columns ``row`` (the input row), ``subroot`` (top of its tree), ``root`` and
    ``proof``: for each level the digests left and right of the way up, for ``fold``. Repeated rows
    are leaves of their own. No rows give no rows. Names of columns don't matter, since the input
    row stays in one column.
    """
    scratch_root(rows.sparkSession)
    leaves = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("leaf"))
    leaves = leaves.select("leaf", F.col("leaf")[tree_column].alias("tree"), F.col("leaf")[digest_column].alias("digest"))
    leaves = leaves.checkpoint()  # digests are computed once, not again to find the sort's ranges
    numbered = _numbered(leaves, [F.col("leaf")[name].asc_nulls_first() for name in [*order, digest_column]])
    levels = _levels(numbered.withColumn("hi", F.col("lo") + 1))
    tops = _tops(levels).select(F.lit(0).alias("tree"), F.struct(F.col("tree").alias("of")).alias("leaf"), "digest")
    upper = _levels(_numbered(tops, [F.col("leaf")["of"].asc_nulls_first()]).withColumn("hi", F.col("lo") + 1))
    root = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof"))
    trees = _leaf_proofs(_proofs(upper, root)).select(
        F.col("leaf")["of"].alias("tree"), F.col("digest").alias("subroot"), "root", "proof").checkpoint()
    return _leaf_proofs(_proofs(levels, trees)).select(F.col("leaf").alias("row"), "subroot", "root", "proof")


def _leaf_proofs(runs: DataFrame) -> DataFrame:
    """One row for each leaf of the lowest nodes, its own siblings put before the run's proof."""
    one = runs.select("*", F.explode("children").alias("own"))
    step = F.array(_step(F.col("children"), F.col("own.lo"), F.col("own.hi")))
    return one.select(
        F.col("own.leaf").alias("leaf"), F.col("own.digest").alias("digest"),
        *[name for name in ("subroot", "root") if name in runs.columns],
        F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(step, F.col("proof"))).alias("proof"))
