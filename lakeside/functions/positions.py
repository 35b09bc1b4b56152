"""Numbering rows in a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in the total order ``order``.

    A window with no partition would put every row in one task. Instead the rows are range
    partitioned and sorted, each partition counts its rows, a running sum over the partition
    counts (one row per partition, so a bounded, broadcastable table) gives each partition its
    first position, and rows add their index within the partition. The sorted rows are
    checkpointed once so that both passes see the same partitions.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_local", F.monotonically_increasing_id())
                   .checkpoint())
    # monotonically_increasing_id puts the partition in the upper 31 bits, the index below.
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .alias("_start"))
    numbered = sorted_rows.join(F.broadcast(starts), "_part")
    return (numbered.withColumn(name, (F.col("_start") + local_index + 1).cast("int"))
            .drop("_part", "_local", "_start"))


def with_previous(df: DataFrame, group: list[str], order: str, column: str, name: str) -> DataFrame:
    """Add ``name``: ``struct(column)`` of the row before in its group, by ``order``; NULL for a group's first row.

    ``order`` is unique within a group and never NULL. A group of any size is spread over tasks: rows are range
    partitioned by group and order, so the row before a range's first one is the last of the range before, and there is
    one such row per range to send to all tasks.
    """
    ranged = df.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    last = ranged.groupBy("_range").agg(
        F.max_by(F.struct(F.struct(*group).alias("group"), F.struct(column).alias("value")), F.struct(*group, order)).alias("_last"))
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    inside = F.lag(F.struct(column)).over(Window.partitionBy("_range", *group).orderBy(order))
    before = F.when(F.col("_carried.group").eqNullSafe(F.struct(*group)), F.col("_carried.value"))
    return (ranged.withColumn(name, inside).join(F.broadcast(carried), "_range")
            .withColumn(name, F.coalesce(F.col(name), before)).drop("_range", "_carried"))
