"""Wide-column student table jobs over ``student_cells`` (one put per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators import cells as ops
from lakeside.session import new_database, new_folder
from lakeside.sources.tables import read_table_in_stored_order, save_as_table

# Row key of the session's single-row read.
SESSION_KEY = "Roster-0000000"
SESSION_RANGES = (("scan1", "Jack", "Tom"), ("scan2", "Jack", "Rose"))
# Ids resolved by the lookup job unless others are given: student ids of the table (one of
# them held by many rows, one asked twice), an id no student has, and a missing id.
DEFAULT_LOOKUP_IDS = ("20260000000003", "20260000000007", "20269999999999", "20260000000003",
                      "no-such-id", None)


def read_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All puts of ``student_cells`` with their stored position ``seq``."""
    return read_table_in_stored_order(spark, tables_dir, "student_cells")


def store_state(cells: DataFrame, name: str) -> DataFrame:
    """Write current cells as the table's state, sorted by row key for pushed-down scans."""
    save_as_table(cells.orderBy(*ops.COORDINATE).select(*ops.STATE_COLUMNS), name)
    return cells.sparkSession.table(name)


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all puts and store the result as the table's state; puts that name an undeclared
    family are stored beside it in ``student_set_aside``."""
    database = new_database(spark, "cells")
    puts = read_puts(spark, tables_dir)
    save_as_table(ops.undeclared(puts), f"{database}.student_set_aside")
    return store_state(ops.current_cells(puts), f"{database}.student")


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cells after applying every put (stored as the table's state)."""
    return current_state(spark, tables_dir).select(*ops.CELL_COLUMNS)


def cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value every cell held, from which version until which; puts that name an undeclared family are stored
    in a table of their own."""
    puts = read_puts(spark, tables_dir)
    save_as_table(ops.undeclared(puts), f"{new_database(spark, 'cells')}.student_set_aside")
    return ops.cell_history(puts)


def class_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's mean score in every subject, from the current cells.

    Only scores of one to nine digits count. Students without a class form a class NULL.
    """
    cells = ops.current_cells(read_puts(spark, tables_dir))
    classes = cells.where("family = 'info' AND qualifier = 'class'").select("row_key", F.col("value").alias("class"))
    scores = cells.where(r"family = 'score' AND value RLIKE '^[0-9]{1,9}\\z'")
    return (scores.join(classes, "row_key", "left").groupBy("class", F.col("qualifier").alias("subject"))
            .agg(F.count("*").alias("students"), F.avg(F.col("value").cast("bigint")).alias("avg_score")))


def cell_get_family(spark: SparkSession, tables_dir: str, keys=(SESSION_KEY,),
                    family: str = "score") -> DataFrame:
    """Current cells of ``family`` for the given row keys."""
    return ops.get_family(current_state(spark, tables_dir), keys, family)


def cell_get_family_by_table(spark: SparkSession, tables_dir: str, keys: DataFrame, family: str = "score") -> DataFrame:
    """Current cells of ``family`` for all row keys held in a table."""
    return ops.get_family_by_table(current_state(spark, tables_dir), keys, family)


def cell_range_scan(spark: SparkSession, tables_dir: str, start="Jack", stop="Tom") -> DataFrame:
    """Current cells with ``start <= row_key < stop`` in key order."""
    return ops.range_scan(current_state(spark, tables_dir), start, stop)


def cell_rows_as_maps(spark: SparkSession, tables_dir: str, start="Jack", stop="Tom") -> DataFrame:
    """One qualifier-to-value map per row in the key range."""
    return ops.rows_as_maps(current_state(spark, tables_dir), start, stop)


def lookup_student_names(spark: SparkSession, tables_dir: str,
                         ids=DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Names for the given student ids, in list order, from the current cells."""
    return ops.lookup_names(spark, current_state(spark, tables_dir), list(ids))


def run_session(spark: SparkSession, puts: DataFrame, table: str, key: str = SESSION_KEY,
                ranges=SESSION_RANGES, result_path: str | None = None) -> DataFrame:
    """Create the table, apply the puts, read one row's score family and scan the ranges, then
    drop the table. The reads are written out before the drop and returned from there."""
    cells = ops.CellTable(spark, table)
    cells.create(ops.DECLARED_FAMILIES)
    cells.put(puts)
    reads = [cells.get([key], "score").select(F.lit("get").alias("call"), "row_key", "family",
                                               "qualifier", "value")]
    for call, start, stop in ranges:
        reads.append(cells.scan(start, stop).select(F.lit(call).alias("call"), "*"))
    out = reads[0]
    for more in reads[1:]:
        out = out.unionByName(more)
    path = result_path or new_folder(spark, "cell-session")
    out.write.mode("errorifexists").parquet(path)
    cells.drop()
    return spark.read.parquet(path)


def student_table_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the student table, apply all puts, read, scan twice, drop; the reads."""
    database = new_database(spark, "school")
    return run_session(spark, read_puts(spark, tables_dir), f"{database}.student")
