"""Retail jobs over ``store_sales`` and its dimensions (TPC-DS query 73)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.operators import cardinality, retail
from lakeside.operators.cardinality import estimate, side_by_side
from lakeside.session import new_database
from lakeside.sources.tables import read_table, save_as_table


def _dims(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n)
            for n in ("store_sales", "date_dim", "stores", "household_demographics")]


def small_basket_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TPC-DS q73: customers with tickets of 1-5 qualifying lines, largest first."""
    sales, dates, stores, homes = _dims(spark, tables_dir)
    return retail.small_basket_tickets(sales, dates, stores, homes,
                                       read_table(spark, tables_dir, "shoppers"))


def qualifying_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying lines per (ticket, customer) under the q73 filters."""
    return retail.qualifying_ticket_counts(*_dims(spark, tables_dir))


def household_ratio_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households with set buying potential and more than one dependant per vehicle."""
    return retail.household_ratio_filter(read_table(spark, tables_dir, "household_demographics"))


WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def store_weekday_sales(spark: SparkSession, tables_dir: str, year: int = 2000) -> DataFrame:
    """TPC-DS q43 over all stores: each store's sales of one year, split by day of the week.

    Lines are summed per store key and weekday before they meet the stores. A weekday without a
    price gives NULL.
    """
    days = read_table(spark, tables_dir, "date_dim").where(F.col("d_year") == year)
    sales = read_table(spark, tables_dir, "store_sales").join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
    by_key = sales.groupBy("ss_store_sk").agg(*[
        F.sum(F.when(F.col("d_day_name") == day, F.col("ss_sales_price"))).alias(day) for day in WEEKDAYS])
    stores = read_table(spark, tables_dir, "stores")
    return (by_key.join(stores, F.col("ss_store_sk") == F.col("s_store_sk")).groupBy("s_store_name", "s_store_id")
            .agg(*[F.sum(day).cast("decimal(17,2)").alias(f"{day[:3].lower()}_sales") for day in WEEKDAYS]))


def regional_sales_ranking(spark: SparkSession, tables_dir: str, year: int = 2000) -> DataFrame:
    """TPC-DS q70: one year's sales by state and county, with subtotals, each ranked within its parent.

    Lines are summed per store key before they meet the stores, so subtotals and ranks work on few rows. A NULL
    county is a county of its own.
    """
    days = read_table(spark, tables_dir, "date_dim").where(F.col("d_year") == year)
    sales = read_table(spark, tables_dir, "store_sales").join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
    by_key = sales.groupBy("ss_store_sk").agg(F.sum("ss_net_paid").alias("paid"))
    stores = read_table(spark, tables_dir, "stores")
    # Level 0 is a county, 1 a state, 2 everything.
    level = (F.grouping("s_state") + F.grouping("s_county")).cast("int")
    totals = (by_key.join(stores, F.col("ss_store_sk") == F.col("s_store_sk")).rollup("s_state", "s_county")
              .agg(level.alias("lochierarchy"), F.sum("paid").cast("decimal(17,2)").alias("total_sum"))
              .where(F.col("total_sum").isNotNull()))
    parent = Window.partitionBy("lochierarchy", F.when(F.col("lochierarchy") == 0, F.col("s_state")))
    return totals.select("lochierarchy", "s_state", "s_county", "total_sum",
                         F.rank().over(parent.orderBy(F.col("total_sum").desc())).alias("rank_within_parent"))


def three_channel_customer_days(spark: SparkSession, tables_dir: str, year: int = 2000) -> DataFrame:
    """TPC-DS q38: how many customers, by name, bought through all three channels on one day.

    The item number decides a line's channel: store, catalog or web for remainders 0, 1 and 2 by
    three. NULL names are equal.
    """
    days = read_table(spark, tables_dir, "date_dim").where(F.col("d_year") == year)
    # Only the year's lines are searched for repeats.
    lines = (read_table(spark, tables_dir, "store_sales").join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
             .select("d_date", "ss_customer_sk", F.pmod("ss_item_sk", F.lit(3)).alias("channel")).distinct())
    buyers = (lines.join(read_table(spark, tables_dir, "shoppers"), F.col("ss_customer_sk") == F.col("c_customer_sk")))
    return (buyers.groupBy("c_last_name", "c_first_name", "d_date")
            .agg(F.bit_or(F.expr("shiftleft(1, CAST(channel AS INT))")).alias("channels"))
            .agg(F.count(F.when(F.col("channels") == 7, 1)).alias("customer_days")))


STORE_WEEKDAY_SALES_SQL = """
SELECT s_store_name, s_store_id,
       sum(CASE WHEN d_day_name = 'Sunday' THEN ss_sales_price END), sum(CASE WHEN d_day_name = 'Monday' THEN ss_sales_price END),
       sum(CASE WHEN d_day_name = 'Tuesday' THEN ss_sales_price END), sum(CASE WHEN d_day_name = 'Wednesday' THEN ss_sales_price END),
       sum(CASE WHEN d_day_name = 'Thursday' THEN ss_sales_price END), sum(CASE WHEN d_day_name = 'Friday' THEN ss_sales_price END),
       sum(CASE WHEN d_day_name = 'Saturday' THEN ss_sales_price END)
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN stores ON ss_store_sk = s_store_sk
WHERE d_year = 2000 GROUP BY 1, 2
"""

THREE_CHANNEL_CUSTOMER_DAYS_SQL = """
WITH buys AS (
  SELECT DISTINCT c_last_name, c_first_name, d_date, ss_item_sk % 3 AS channel
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN shoppers ON ss_customer_sk = c_customer_sk
  WHERE d_year = 2000)
SELECT count(*) FROM (SELECT 1 FROM buys GROUP BY c_last_name, c_first_name, d_date HAVING count(*) = 3)
"""


def shopper_sketch_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch of all customers as a one-row table; read its estimate back beside the
    exact count."""
    sales = read_table(spark, tables_dir, "store_sales")
    name = f"{new_database(spark, 'retail')}.shopper_sketch"
    save_as_table(cardinality.global_sketch(sales, "ss_customer_sk"), name)
    approx = spark.table(name).select(estimate(F.col("hll")).alias("approx_customers"))
    exact = sales.agg(F.count_distinct("ss_customer_sk").alias("exact_customers"))
    return side_by_side(approx, exact)


_QUALIFYING_LINES = """
  SELECT ss.ss_ticket_number, ss.ss_customer_sk
  FROM store_sales ss
  JOIN date_dim d ON ss.ss_sold_date_sk = d.d_date_sk
  JOIN stores s ON ss.ss_store_sk = s.s_store_sk
  JOIN household_demographics hd ON ss.ss_hdemo_sk = hd.hd_demo_sk
  WHERE d.d_dom BETWEEN 1 AND 2
    AND d.d_year IN (1999, 2000, 2001)
    AND hd.hd_buy_potential IN ('>10000', 'unknown')
    AND hd.hd_vehicle_count > 0
    AND CASE WHEN hd.hd_vehicle_count > 0 THEN hd.hd_dep_count / hd.hd_vehicle_count END > 1
    AND s.s_county IN ('Williamson County', 'Franklin Parish', 'Bronx County', 'Orange County')
"""

# Qualifying lines per ticket and customer.
QUALIFYING_TICKET_COUNTS_SQL = f"""
SELECT ss_ticket_number, ss_customer_sk, count(*) AS cnt
FROM ({_QUALIFYING_LINES}) q
GROUP BY ss_ticket_number, ss_customer_sk
"""

# TPC-DS q73 on these tables.
SMALL_BASKET_TICKETS_SQL = f"""
SELECT c.c_last_name, c.c_first_name, c.c_salutation, c.c_preferred_cust_flag, dj.ss_ticket_number, dj.cnt
FROM ({QUALIFYING_TICKET_COUNTS_SQL}) dj
JOIN shoppers c ON dj.ss_customer_sk = c.c_customer_sk
WHERE dj.cnt BETWEEN 1 AND 5
"""

# Households with high or unknown potential and more than one dependant per vehicle.
HOUSEHOLD_RATIO_FILTER_SQL = """
SELECT hd_demo_sk, hd_buy_potential, hd_dep_count, hd_vehicle_count,
       hd_dep_count / hd_vehicle_count AS dep_per_vehicle
FROM household_demographics
WHERE hd_buy_potential IN ('>10000', 'unknown') AND hd_vehicle_count > 0
  AND hd_dep_count / hd_vehicle_count > 1
"""

# Sales of 2000 by state and county with subtotals, ranked within the parent.
REGIONAL_SALES_RANKING_SQL = """
WITH totals AS (
  SELECT CAST(grouping(s_state) + grouping(s_county) AS INTEGER) AS lochierarchy, s_state, s_county,
         CAST(sum(ss_net_paid) AS DECIMAL(17,2)) AS total_sum
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN stores ON ss_store_sk = s_store_sk
  WHERE d_year = 2000
  GROUP BY ROLLUP (s_state, s_county)
)
SELECT *, CAST(rank() OVER (PARTITION BY lochierarchy, CASE WHEN lochierarchy = 0 THEN s_state END
                            ORDER BY total_sum DESC) AS INTEGER) AS rank_within_parent
FROM totals WHERE total_sum IS NOT NULL
"""
