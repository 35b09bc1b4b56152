"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.session import scratch_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: rows (``node``, ``component``).

    ``edges`` has two columns of one type. Each step hangs the neighbours of a node on the
    smallest of them, first the larger neighbours, then the smaller ones, until all nodes of a
    component hang on its smallest (Kiveris et al., "Connected components in MapReduce and
    beyond"). The number of steps grows with the logarithm of the longest path, and the number of
    edges doesn't grow. Each step is checkpointed, which keeps plans short and survives the loss of
    executors. Nodes without an edge don't appear; self-loops and repeated edges do no harm.
    """
    scratch_root(edges.sparkSession)  # checkpoints need the shared folder
    left, right = edges.columns
    edges = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where("a != b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a != b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
