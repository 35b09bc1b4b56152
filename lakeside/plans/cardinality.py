"""Distinct-visitor jobs over the ``visits`` table, with daily sketches stored in ``visit_approx``.

Jobs that take ``sketches`` use that table again if it exists, so sketches are built once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators import cardinality as ops
from lakeside.session import new_database
from lakeside.sources.tables import create_table_if_absent, insert_into, read_table, save_as_table

VISIT_DDL = "user_id INT, visit_date DATE, media STRING"
# A date range inside the visits' span, for the range job's default.
DEFAULT_RANGE = ("2026-03-01", "2026-03-31")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visits")


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen in each week, how many came back in each later week.

    Visits shrink to one row per visitor and week first, in which a visitor's first week is found.
    """
    weeks = (_visits(spark, tables_dir).where("user_id IS NOT NULL")
             .select("user_id", F.date_trunc("week", "visit_date").cast("date").alias("week")).distinct())
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    seen = (weeks.join(first, "user_id")
            .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
            .agg(F.count("*").alias("users")))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    return seen.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retained"))


VISITOR_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', visit_date)::DATE AS week FROM visits WHERE user_id IS NOT NULL),
     first AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT), count(*), any_value(cohort_users), count(*) / any_value(cohort_users)
FROM weeks JOIN first USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""


def store_daily_sketches(visits: DataFrame, table: str) -> DataFrame:
    """Write one sketch per visit date to ``table`` and return the stored table."""
    save_as_table(ops.daily_sketches(visits), table)
    return visits.sparkSession.table(table)


def _sketch_table(spark: SparkSession, visits: DataFrame, name: str | None = None) -> DataFrame:
    """The stored sketches in table ``name``, built first if there is no such table; by default a fresh one.

    Visits that came later are added to a stored table with ``append_daily_sketches``.
    """
    if name and spark.catalog.tableExists(name):
        return spark.table(name)
    return store_daily_sketches(visits, name or f"{new_database(spark, 'visits')}.visit_approx")


def visit_daily_sketches(spark: SparkSession, tables_dir: str, sketches: str | None = None) -> DataFrame:
    """Store one sketch per visit date in ``visit_approx``; each date's estimate."""
    return ops.daily_estimates(_sketch_table(spark, _visits(spark, tables_dir), sketches))


def recent_visitors(spark: SparkSession, tables_dir: str, as_of=None, days: int = 3,
                    sketches: str | None = None) -> DataFrame:
    """Distinct visitors from ``as_of`` (default today) minus ``days`` on."""
    visits = _visits(spark, tables_dir)
    return ops.recent_visitors(visits, _sketch_table(spark, visits, sketches), as_of, days)


def visitors_in_range_approx(spark: SparkSession, tables_dir: str, from_date=DEFAULT_RANGE[0],
                             to_date=DEFAULT_RANGE[1], sketches: str | None = None) -> DataFrame:
    """Distinct visitors dated ``from_date``..``to_date``: merged stored sketches and exact count."""
    visits = _visits(spark, tables_dir)
    return ops.visitors_in_range(visits, _sketch_table(spark, visits, sketches), from_date, to_date)


def weekly_visitors_from_sketches(spark: SparkSession, tables_dir: str, sketches: str | None = None) -> DataFrame:
    """Distinct visitors per Monday-started week, from stored daily sketches and exact."""
    visits = _visits(spark, tables_dir)
    return ops.weekly_visitors(visits, _sketch_table(spark, visits, sketches))


def monthly_visitors_from_sketches(spark: SparkSession, tables_dir: str, sketches: str | None = None) -> DataFrame:
    """Distinct visitors per calendar month, from stored daily sketches and exact."""
    visits = _visits(spark, tables_dir)
    return ops.monthly_visitors(visits, _sketch_table(spark, visits, sketches))


def visitor_subtotals_from_store(spark: SparkSession, tables_dir: str, sketches: str | None = None) -> DataFrame:
    """Distinct visitors by month and media with subtotals, from stored sketches per date and media.

    If table ``sketches`` exists, only it is read and no visits; otherwise it is written first.
    """
    name = sketches or f"{new_database(spark, 'visits')}.visit_media_approx"
    if not spark.catalog.tableExists(name):
        save_as_table(ops.build_sketches(_visits(spark, tables_dir), "user_id", ["visit_date", "media"]), name)
    return ops.visitor_subtotals(spark.table(name))


def daily_distinct_visitors_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact distinct visitors per visit date."""
    return ops.daily_visits_exact(_visits(spark, tables_dir))


def daily_distinct_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step estimate of distinct visitors per visit date (2.3% target error)."""
    return ops.daily_visitors_approx(_visits(spark, tables_dir))


def distinct_visitors_by_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact distinct visitors per visit date and traffic source as stored."""
    return ops.visitors_by_media(_visits(spark, tables_dir))


def media_visitor_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per traffic source over all dates, merged sketches and exact."""
    return ops.media_visitors(_visits(spark, tables_dir))


def rolling_recent_visitors(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """For every visit date, distinct visitors over it and the ``days`` before, both ways."""
    return ops.rolling_visitors(_visits(spark, tables_dir), days)


def recent_visits(spark: SparkSession, tables_dir: str, as_of=None, days: int = 3) -> DataFrame:
    """Visit rows dated from ``as_of`` (default today) minus ``days`` on."""
    return ops.recent_rows(_visits(spark, tables_dir), as_of, days)


def load_visit_table(visits: DataFrame, name: str) -> DataFrame:
    """Create the typed visit table unless it exists, append the rows, return the table."""
    spark = visits.sparkSession
    create_table_if_absent(spark, name, VISIT_DDL)
    insert_into(visits.select(F.col("user_id").cast("int"), F.col("visit_date").cast("date"),
                              F.col("media").cast("string")), name)
    return spark.table(name)


def visit_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create table ``visit`` in a fresh database, append all visits, return the table."""
    return load_visit_table(_visits(spark, tables_dir), f"{new_database(spark, 'visits')}.visit")


# Rows and distinct visitors per date.
DAILY_DISTINCT_VISITORS_EXACT_SQL = """
SELECT visit_date, count(*) AS visit_rows, count(DISTINCT user_id) AS users
FROM visits GROUP BY visit_date
"""

# Rows and distinct visitors per date and media as stored.
DISTINCT_VISITORS_BY_MEDIA_SQL = """
SELECT visit_date, media, count(*) AS visit_rows, count(DISTINCT user_id) AS users
FROM visits GROUP BY visit_date, media
"""

# Rows dated from today minus three days on.
RECENT_VISITS_SQL = """
SELECT user_id, visit_date, media FROM visits WHERE visit_date >= current_date - INTERVAL 3 DAY
"""

# The loaded visit table equals the visits.
VISIT_TABLE_LOAD_SQL = "SELECT user_id, visit_date, media FROM visits"


def append_daily_sketches(visits: DataFrame, table: str) -> DataFrame:
    """Append the per-date sketches of newly arrived visit rows to a sketch table, creating it on
    first use; earlier rows stay as they are, so a date can hold several sketches."""
    spark = visits.sparkSession
    sketches = ops.daily_sketches(visits)
    if spark.catalog.tableExists(table):
        insert_into(sketches, table)
    else:
        save_as_table(sketches, table)
    return spark.table(table)
