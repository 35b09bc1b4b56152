"""Quality report over the rating and retail tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakeside.operators.table_quality import column_report
from lakeside.sources.tables import read_table

TABLES = ("raters", "movies", "ratings", "store_sales", "date_dim", "stores", "household_demographics", "shoppers")
# Table and column -> the table and column that it refers to.
REFERENCES = {
    ("ratings", "userid"): ("raters", "userid"),
    ("ratings", "movieid"): ("movies", "movieid"),
    ("store_sales", "ss_sold_date_sk"): ("date_dim", "d_date_sk"),
    ("store_sales", "ss_store_sk"): ("stores", "s_store_sk"),
    ("store_sales", "ss_hdemo_sk"): ("household_demographics", "hd_demo_sk"),
    ("store_sales", "ss_customer_sk"): ("shoppers", "c_customer_sk"),
}


def warehouse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and repeated values and lost references of every column."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    return reduce(DataFrame.unionByName, [
        column_report(table, name, {column: (tables[to], key) for (of, column), (to, key) in REFERENCES.items() if of == name})
        for name, table in tables.items()])
