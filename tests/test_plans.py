"""Physical plans: no Python in the hot path, no Cartesian products, filters at the scan."""

import contextlib
import io

import pytest

from lakeside.plans import cells, ratings, retail


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==", 1)[1]


def test_movie_filter_reaches_the_scan(spark, data_root):
    plan = _plan(ratings.avg_rating_by_age(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(movieid), EqualTo(movieid,2116)" in plan


def test_retail_fact_scan_is_pruned(spark, data_root):
    plan = _plan(retail.qualifying_ticket_counts(spark, f"{data_root}/sf0.01"))
    assert "ss_sales_price" not in plan and "ss_item_sk" not in plan


def test_top_k_does_not_sort_everything(spark, data_root):
    plan = _plan(ratings.top_rated_movies(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_range_scan_filter_is_pushed(spark, data_root):
    df = cells.cell_range_scan(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "GreaterThanOrEqual(row_key,Jack)" in plan and "LessThan(row_key,Tom)" in plan
