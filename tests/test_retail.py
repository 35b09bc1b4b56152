
from lakeside.operators import retail


def _tables(spark):
    dates = spark.createDataFrame(
        [(1, 1, 1999), (2, 2, 2001), (3, 3, 2000), (4, 1, 2002), (5, 2, 1998)],
        "d_date_sk INT, d_dom INT, d_year INT")
    stores = spark.createDataFrame(
        [(1, "Williamson County"), (2, "Orange County"), (3, "Orange County "),
         (4, "bronx county"), (5, None)], "s_store_sk BIGINT, s_county STRING")
    # (sk, potential, dependants, vehicles): ratio 1.5 qualifies, exactly 1 does not, 0 vehicles
    # never does, and only two potentials count.
    homes = spark.createDataFrame(
        [(1, ">10000", 3, 2), (2, "unknown", 2, 2), (3, "unknown", 5, 0), (4, "0-500", 9, 1),
         (5, "unknown", 4, -1), (6, "Unknown", 9, 1)],
        "hd_demo_sk BIGINT, hd_buy_potential STRING, hd_dep_count INT, hd_vehicle_count INT")
    people = spark.createDataFrame(
        [(10, "Ello ", "Ann", "Ms.", "Y"), (11, "Zoul", "Bo", "Mr.", "N"), (12, "Faba", None, None, None)],
        "c_customer_sk BIGINT, c_last_name STRING, c_first_name STRING, c_salutation STRING, "
        "c_preferred_cust_flag STRING")
    lines = []

    def ticket(number, customer, n, date=1, store=1, home=1):
        lines.extend((number, customer, date, store, home) for _ in range(n))

    ticket(100, 10, 1)            # one line
    ticket(101, 11, 5)            # five lines
    ticket(102, 10, 6)            # six lines: too many
    ticket(103, None, 2)          # NULL customer: counted, then lost in the customer join
    ticket(104, 12, 3, home=2)    # ratio exactly 1: no line qualifies
    ticket(105, 12, 3, home=3)    # no vehicles
    ticket(106, 11, 2, date=3)    # day 3 of the month
    ticket(107, 11, 2, date=4)    # year 2002
    ticket(108, 11, 2, store=3)   # county with a trailing space
    ticket(109, 11, 2, store=4)   # lower-case county
    ticket(110, 12, 1, date=2, store=2)
    ticket(111, 11, 1, date=None)  # NULL date key never matches
    lines.append((101, 11, 1, 1, 1))  # a sixth line of ticket 101 on another row; still qualifies
    sales = spark.createDataFrame(lines, "ss_ticket_number BIGINT, ss_customer_sk BIGINT, "
                                         "ss_sold_date_sk INT, ss_store_sk BIGINT, ss_hdemo_sk BIGINT")
    return sales, dates, stores, homes, people


def test_ratio_filter(spark):
    _, _, _, homes, _ = _tables(spark)
    got = {r.hd_demo_sk: r.dep_per_vehicle for r in retail.household_ratio_filter(homes).collect()}
    assert got == {1: 1.5}


def test_qualifying_counts_and_small_baskets(spark):
    sales, dates, stores, homes, people = _tables(spark)
    counts = {(r.ss_ticket_number, r.ss_customer_sk): r.cnt for r in
              retail.qualifying_ticket_counts(sales, dates, stores, homes).collect()}
    assert counts == {(100, 10): 1, (101, 11): 6, (102, 10): 6, (103, None): 2, (110, 12): 1}
    rows = retail.small_basket_tickets(sales, dates, stores, homes, people).collect()
    assert [tuple(r) for r in rows] == [("Ello ", "Ann", "Ms.", "Y", 100, 1),
                                        ("Faba", None, None, None, 110, 1)]


def test_shopper_sketch_against_exact(spark, data_root):
    import pyarrow.parquet as pq

    from lakeside.plans.retail import shopper_sketch_global

    tables = f"{data_root}/sf0.01"
    exact = len({c for c in pq.read_table(f"{tables}/store_sales.parquet",
                                          columns=["ss_customer_sk"]).column(0).to_pylist()
                 if c is not None})
    row = shopper_sketch_global(spark, tables).collect()[0]
    assert row.exact_customers == exact
    assert abs(row.approx_customers - exact) <= 0.06 * exact
