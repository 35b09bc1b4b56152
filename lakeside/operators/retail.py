"""Retail tickets (TPC-DS query 73): customers with small baskets under set filters.

A sales line qualifies when its date, store and household all match their dimension rows and
pass the filters. The dimensions are small and have unique keys, so they are applied as semi
joins: Catalyst broadcasts each filtered dimension when its estimated size is under the
broadcast threshold and falls back to a shuffle join otherwise, and no dimension column is
carried past the fact scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four store counties of the query, compared exactly.
COUNTIES = ("Williamson County", "Franklin Parish", "Bronx County", "Orange County")
# Buying-potential bands that qualify.
BUY_POTENTIAL = (">10000", "unknown")
YEARS = (1999, 2000, 2001)
DAYS_OF_MONTH = (1, 2)


def household_ratio_filter(households: DataFrame, buy_potential=BUY_POTENTIAL,
                           min_ratio: float = 1.0) -> DataFrame:
    """Households with a set buying potential, at least one vehicle and more than ``min_ratio``
    dependants per vehicle, the ratio taken as a fraction."""
    ratio = F.when(F.col("hd_vehicle_count") > 0,
                   F.col("hd_dep_count").cast("double") / F.col("hd_vehicle_count"))
    return (households.where(F.col("hd_buy_potential").isin(*buy_potential)
                             & (F.col("hd_vehicle_count") > 0) & (ratio > F.lit(min_ratio)))
            .select("hd_demo_sk", "hd_buy_potential", "hd_dep_count", "hd_vehicle_count",
                    ratio.alias("dep_per_vehicle")))


def qualifying_ticket_counts(store_sales: DataFrame, date_dim: DataFrame, stores: DataFrame,
                             households: DataFrame, days_of_month=DAYS_OF_MONTH, years=YEARS,
                             buy_potential=BUY_POTENTIAL, counties=COUNTIES) -> DataFrame:
    """Qualifying lines per (ticket, customer); a NULL customer is its own group."""
    dates = date_dim.where(F.col("d_dom").between(min(days_of_month), max(days_of_month))
                           & F.col("d_year").isin(*years)).select(F.col("d_date_sk"))
    shops = stores.where(F.col("s_county").isin(*counties)).select("s_store_sk")
    homes = household_ratio_filter(households, buy_potential).select("hd_demo_sk")
    lines = store_sales.select("ss_ticket_number", "ss_customer_sk", "ss_sold_date_sk",
                               "ss_store_sk", "ss_hdemo_sk")
    kept = (lines.join(dates, lines.ss_sold_date_sk == dates.d_date_sk, "left_semi")
            .join(shops, lines.ss_store_sk == shops.s_store_sk, "left_semi")
            .join(homes, lines.ss_hdemo_sk == homes.hd_demo_sk, "left_semi"))
    return kept.groupBy("ss_ticket_number", "ss_customer_sk").agg(F.count(F.lit(1)).alias("cnt"))


def small_basket_tickets(store_sales: DataFrame, date_dim: DataFrame, stores: DataFrame,
                         households: DataFrame, customers: DataFrame, min_lines: int = 1,
                         max_lines: int = 5, **filters) -> DataFrame:
    """Tickets with ``min_lines``..``max_lines`` qualifying lines and their customer's names,
    largest baskets first."""
    counts = qualifying_ticket_counts(store_sales, date_dim, stores, households, **filters)
    small = counts.where(F.col("cnt").between(min_lines, max_lines))
    people = customers.select("c_customer_sk", "c_last_name", "c_first_name", "c_salutation",
                              "c_preferred_cust_flag")
    joined = small.join(people, small.ss_customer_sk == people.c_customer_sk)
    return (joined.select("c_last_name", "c_first_name", "c_salutation", "c_preferred_cust_flag",
                          "ss_ticket_number", "cnt")
            .orderBy(F.col("cnt").desc(), F.col("c_last_name").asc_nulls_first(),
                     F.col("ss_ticket_number").asc()))
