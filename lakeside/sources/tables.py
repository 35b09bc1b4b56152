"""Parquet tables, text lines, tab-separated output and catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_in_stored_order(spark: SparkSession, tables_dir: str, name: str,
                               seq: str = "seq") -> DataFrame:
    """Read a table with a column giving each row's stored position (file, then row in file)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias(seq))


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys``, about ``rows`` to a task, if there are too many for one such part on every core.

    Spark joins shuffled parts by their stored size, which says little of the memory that a step needs for each row.
    """
    parts = -(-df.count() // rows)
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def stream_path(path: str) -> str:
    """A path that a file stream source accepts: a folder as is, a single file as a glob of itself."""
    base, leaf = os.path.split(path.rstrip("/"))
    if any(ch in leaf for ch in "*?[{"):
        return path
    return f"{base}/{{{leaf}}}"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as lines split on newline only; one ``value`` string per line."""
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text files, one line per row."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_tsv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write columns joined by tabs, no header and no quoting, in the frame's order."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    df.select(line).write.mode("errorifexists").option("lineSep", "\n").text(path)


def create_table_if_absent(spark: SparkSession, name: str, ddl: str,
                           properties: dict[str, str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table; an existing table stays as it is."""
    props = ""
    if properties:
        body = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        props = f" TBLPROPERTIES ({body})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{props}")


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name)


def save_as_table(df: DataFrame, name: str) -> None:
    """Store a query result as a new table."""
    df.write.mode("errorifexists").saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
