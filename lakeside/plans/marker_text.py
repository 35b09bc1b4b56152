"""Marker-text jobs over ``marked_lines(line_id, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeside.operators import marker_text as ops
from lakeside.session import new_folder
from lakeside.sources.tables import read_table, write_lines


def marker_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every marked line with its markers deleted."""
    return ops.decode(read_table(spark, tables_dir, "marked_lines"))


def marker_text_encode(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Encode every line once, write the encoded text files, and return the encoded rows."""
    path = new_folder(spark, "marked-text")
    encoded = ops.encode(read_table(spark, tables_dir, "marked_lines"), seed=seed).checkpoint()
    write_lines(encoded, path)
    return encoded


# Every marker deleted (DuckDB's regexp_replace needs 'g' to replace all matches).
MARKER_TEXT_DECODE_SQL = """
SELECT line_id, regexp_replace(value, 'ge{2,256}k', '', 'g') AS value FROM marked_lines
"""
