"""Checks of a table before use: missing values, distinct values, repeated rows, references that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(table: DataFrame, column: str, referred: DataFrame, key: str) -> DataFrame:
    """``column_name, orphan_count``: rows whose value in ``column`` isn't NULL and isn't in ``referred``.

    Equal values are counted before they are looked up, so a frequent one is a few rows.
    """
    counts = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    lost = counts.join(referred.select(F.col(key).alias("value")), "value", "left_anti")
    return lost.agg(F.lit(column).alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_count"))


def column_report(table: DataFrame, name: str, references: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, repeated_rows, null_count, approx_distinct, orphan_count``.

    ``references`` gives the table and key that a column refers to; ``orphan_count`` is NULL for other columns. Equal rows
    are brought together once, and everything but the references is counted on them. An empty table has its rows too.
    """
    columns = table.columns
    # Numbered names, as a column of the table could have any other.
    rows = table.toDF(*[f"c{i}" for i in range(len(columns))])
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    def distinct_values(column: str):
        # Hashes, as a sketch takes few types and leaves out empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), 12))

    def copies(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    counted = distinct.agg(copies().alias("row_count"), (copies() - F.count("*")).alias("repeated_rows"), F.array(*[
        F.struct(F.lit(column).alias("column_name"), copies(F.col(f"c{i}").isNull()).alias("null_count"),
                 F.coalesce(distinct_values(f"c{i}"), F.lit(0)).cast("double").alias("approx_distinct"))
        for i, column in enumerate(columns)]).alias("columns"))
    report = counted.select(F.lit(name).alias("table_name"), "row_count", "repeated_rows", F.inline("columns"))
    found = table.sparkSession.createDataFrame([], "column_name string, orphan_count long")
    for column, (referred, key) in (references or {}).items():
        found = found.unionByName(orphans(table, column, referred, key))
    return report.join(found, "column_name", "left").select(
        "table_name", "column_name", "row_count", "repeated_rows", "null_count", "approx_distinct", "orphan_count")
