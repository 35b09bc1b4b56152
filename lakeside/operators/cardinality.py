"""Distinct counts: exact, one-step estimates, and stored mergeable HyperLogLog sketches.

Sketches are Spark's HLL sketches (``hll_sketch_agg``), stored as BINARY so that later jobs
can merge them with ``hll_union_agg``. They aggregate partially before the shuffle, so daily
sketches of a huge visit table cost one small sketch per task and day. All sketches of one
table share ``lg_k``; merging refuses mixed sizes.

Estimates are DOUBLE, and 0 where nothing was counted, like the exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12
# Relative standard deviation of the one-step estimate.
DEFAULT_RSD = 0.023


def estimate(sketch: Column) -> Column:
    """A sketch's estimate as DOUBLE, 0 for an empty or missing sketch."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def merged_estimate(sketches: Column) -> Column:
    """Estimate of the union of stored sketches in a group."""
    return estimate(F.hll_union_agg(sketches))


def build_sketches(df: DataFrame, column: str, by: list[str] | None = None,
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One sketch of the non-NULL values of ``column`` per group of ``by`` (one row if none)."""
    sketch = F.hll_sketch_agg(column, lg_k).alias("hll")
    if by:
        return df.groupBy(*by).agg(sketch)
    return df.agg(sketch)


def merge_sketches(sketches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Merge stored sketches per group and read the estimate as ``approx``."""
    if by:
        return sketches.groupBy(*by).agg(merged_estimate(F.col("hll")).alias("approx"))
    return sketches.agg(merged_estimate(F.col("hll")).alias("approx"))


def count_distinct_exact(df: DataFrame, column: str, by: list[str] | None = None,
                         name: str = "n") -> DataFrame:
    """Exact distinct non-NULL values of ``column`` per group of ``by`` (one row if none)."""
    agg = F.count_distinct(column).alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def count_distinct_approx(df: DataFrame, column: str, by: list[str] | None = None,
                          rsd: float = DEFAULT_RSD, name: str = "n") -> DataFrame:
    """One-step estimate of distinct values with relative standard deviation ``rsd``."""
    agg = F.approx_count_distinct(column, rsd).cast("double").alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def side_by_side(first: DataFrame, second: DataFrame) -> DataFrame:
    """Put two one-row results with different columns into one row (no join needed)."""
    both = first.unionByName(second, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in first.columns + second.columns])


def recent_rows(df: DataFrame, as_of, days: int = 3, date_col: str = "visit_date") -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days``; later dates are kept too."""
    start = F.date_sub(F.lit(as_of).cast("date") if as_of is not None else F.current_date(), days)
    return df.where(F.col(date_col) >= start)


# Visits -----------------------------------------------------------------------------------

def daily_visits_exact(visits: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL visitors per visit date."""
    return visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visit_rows"),
                                            F.count_distinct("user_id").alias("users"))


def daily_visitors_approx(visits: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One-step distinct-visitor estimate per visit date."""
    return count_distinct_approx(visits, "user_id", ["visit_date"], rsd, "approx_users")


def visitors_by_media(visits: DataFrame) -> DataFrame:
    """Rows and distinct visitors per (date, media), media compared as stored."""
    return visits.groupBy("visit_date", "media").agg(
        F.count(F.lit(1)).alias("visit_rows"), F.count_distinct("user_id").alias("users"))


def daily_sketches(visits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(visit_date, hll)``: one sketch of the non-NULL user_id of each date."""
    return build_sketches(visits, "user_id", ["visit_date"], lg_k)


def daily_estimates(sketch_table: DataFrame) -> DataFrame:
    """Per date, the estimate from merging all stored sketches of that date."""
    return sketch_table.groupBy("visit_date").agg(merged_estimate(F.col("hll")).alias("approx_users"))


def recent_visitors(visits: DataFrame, sketch_table: DataFrame, as_of=None,
                    days: int = 3) -> DataFrame:
    """Distinct visitors from ``as_of`` minus ``days`` on: merged stored daily sketches beside
    the exact count."""
    approx = recent_rows(sketch_table, as_of, days).agg(
        merged_estimate(F.col("hll")).alias("approx_users"))
    exact = recent_rows(visits, as_of, days).agg(F.count_distinct("user_id").alias("exact_users"))
    return side_by_side(approx, exact)


def visitors_in_range(visits: DataFrame, sketch_table: DataFrame, from_date, to_date) -> DataFrame:
    """Distinct visitors dated ``from_date``..``to_date`` inclusive, merged sketch and exact."""
    def in_range(df):
        return df.where(F.col("visit_date").between(F.lit(from_date).cast("date"),
                                                    F.lit(to_date).cast("date")))
    approx = in_range(sketch_table).agg(merged_estimate(F.col("hll")).alias("approx_users"))
    exact = in_range(visits).agg(F.count_distinct("user_id").alias("exact_users"))
    return side_by_side(approx, exact)


def _spread_over_following_days(df: DataFrame, days: int) -> DataFrame:
    """Each row once for its own date and once for each of the ``days`` dates after it, as
    ``target_date`` (``_own`` marks the row for its own date): a row then counts toward every
    window ending on those dates."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days)))
    return (df.select("*", offsets.alias("_offset"))
            .withColumn("target_date", F.date_add(F.col("visit_date"), F.col("_offset")))
            .withColumn("_own", F.col("_offset") == 0).drop("_offset"))


def rolling_visitors(visits: DataFrame, days: int = 3, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """For every visit date d: distinct visitors dated d minus ``days`` through d, exact and
    from merged daily sketches.

    Visits are read once and reduced to distinct (date, user) pairs; the daily sketches are
    built from those pairs (a sketch ignores repeats) and both the pairs and the sketches are
    spread over the ``days + 1`` windows that hold each date. Output dates are the windows'
    own dates, so dates whose users are all NULL are kept.
    """
    pairs = visits.select("visit_date", "user_id").distinct()
    sketches = build_sketches(pairs, "user_id", ["visit_date"], lg_k)
    approx = (_spread_over_following_days(sketches, days).groupBy("target_date")
              .agg(merged_estimate(F.col("hll")).alias("approx_users"),
                   F.max("_own").alias("_is_visit_date"))
              .where(F.col("_is_visit_date")))
    exact = (_spread_over_following_days(pairs.where(F.col("user_id").isNotNull()), days)
             .groupBy("target_date").agg(F.count_distinct("user_id").alias("exact_users")))
    out = approx.join(exact, "target_date", "left")
    return out.select(F.col("target_date").alias("visit_date"), "approx_users",
                      F.coalesce("exact_users", F.lit(0)).cast("bigint").alias("exact_users"))


def weekly_visitors(visits: DataFrame, sketch_table: DataFrame) -> DataFrame:
    """Distinct visitors per Monday-started week, merged daily sketches beside exact counts."""
    week = F.date_trunc("week", F.col("visit_date")).cast("date").alias("week_start")
    approx = sketch_table.groupBy(week).agg(merged_estimate(F.col("hll")).alias("approx_users"))
    exact = visits.groupBy(week).agg(F.count_distinct("user_id").alias("exact_users"))
    return approx.join(exact, "week_start").select("week_start", "approx_users", "exact_users")


def monthly_visitors(visits: DataFrame, sketch_table: DataFrame) -> DataFrame:
    """Distinct visitors per calendar month, merged daily sketches beside exact counts."""
    month = F.trunc(F.col("visit_date"), "month").alias("month_start")
    approx = sketch_table.groupBy(month).agg(merged_estimate(F.col("hll")).alias("approx_users"))
    exact = visits.groupBy(month).agg(F.count_distinct("user_id").alias("exact_users"))
    return approx.join(exact, "month_start").select("month_start", "approx_users", "exact_users")


def media_visitors(visits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Distinct visitors per media over all dates: (date, media) sketches merged per media,
    beside exact counts. NULL media is a group of its own.

    Both come from one distinct pass over (date, media, user); a sketch ignores repeats, so
    sketches of the distinct triples equal sketches of the rows.
    """
    triples = visits.select("visit_date", "media", "user_id").distinct()
    sketches = build_sketches(triples, "user_id", ["visit_date", "media"], lg_k)
    approx = sketches.groupBy("media").agg(merged_estimate(F.col("hll")).alias("approx_users"))
    exact = triples.groupBy("media").agg(F.count_distinct("user_id").alias("exact_users"))
    return approx.join(exact, approx.media.eqNullSafe(exact.media)).select(
        approx.media, "approx_users", "exact_users")


def visitor_subtotals(sketch_table: DataFrame) -> DataFrame:
    """Distinct visitors by month and media with subtotals, from stored (``visit_date``, ``media``) sketches alone.

    ``level`` tells what a row covers: ``month_media``, ``month``, ``media`` or ``all``; ``month_start`` and
    ``media`` are NULL where a row covers all of them. Sketches are merged by month and media first, so the
    subtotals merge a few of those instead of the whole store again.
    """
    cells = (sketch_table.groupBy(F.trunc("visit_date", "month").alias("month_start"), "media")
             .agg(F.hll_union_agg("hll").alias("hll")))
    month, media = F.col("month_start"), F.col("media")
    level = (F.when((F.grouping("month_start") == 0) & (F.grouping("media") == 0), "month_media")
             .when(F.grouping("month_start") == 0, "month").otherwise("media"))
    users = merged_estimate(F.col("hll")).alias("approx_users")
    parts = cells.groupingSets([[month, media], [month], [media]], month, media).agg(level.alias("level"), users)
    return parts.select("level", "month_start", "media", "approx_users").unionByName(
        cells.agg(users).select(F.lit("all").alias("level"), "approx_users"), allowMissingColumns=True)


def global_sketch(df: DataFrame, column: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """A one-row table with one BINARY column ``hll``: the sketch of all non-NULL values."""
    return build_sketches(df, column, None, lg_k)
