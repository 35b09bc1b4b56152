import datetime as dt
from collections import defaultdict

import pytest

from lakeside.operators import cardinality as ops
from lakeside.plans.cardinality import (
    append_daily_sketches, load_visit_table, store_daily_sketches, visitor_subtotals_from_store, weekly_visitors_from_sketches)
from lakeside.session import new_database, new_folder

# Visits invented for the test: users by date, some of them repeatedly.
USERS = {"2026-05-04": [1, 2, 2, 3], "2026-05-05": [3, 4], "2026-05-06": [None], "2026-05-07": list(range(10, 60)) * 2,
         "2026-05-08": [4, 10, 11, 900], "2026-05-20": [1]}


def _invented(spark):
    rows = [(user, dt.date.fromisoformat(date), "email") for date, users in USERS.items() for user in users]
    return spark.createDataFrame(rows, "user_id INT, visit_date DATE, media STRING")


def test_recent_counts(spark):
    visits = _invented(spark)
    table = store_daily_sketches(visits, f"{new_database(spark, 'visits')}.visit_approx")
    for as_of, want in (("2026-05-07", 55), ("2026-05-08", 54), ("2026-05-11", 5), ("2026-06-01", 0)):
        row = ops.recent_visitors(visits, table, as_of, 3).collect()[0]
        assert (row.approx_users, row.exact_users) == (float(want), want)
    daily = {r.visit_date.isoformat(): r.users for r in ops.daily_visits_exact(visits).collect()}
    assert daily == {date: len(set(users) - {None}) for date, users in USERS.items()}


def _brute(rows):
    by_date = defaultdict(set)
    for r in rows:
        if r.user_id is not None:
            by_date[r.visit_date].add(r.user_id)
    return by_date


def _close(approx, exact, tol=0.06):
    return abs(approx - exact) <= tol * exact if exact else approx == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sketch_jobs_against_brute_force(spark, data_root, size):
    visits = spark.read.parquet(f"{data_root}/{size}/visits.parquet")
    rows = visits.collect()
    by_date = _brute(rows)
    dates = {r.visit_date for r in rows}
    table = store_daily_sketches(visits, f"{new_database(spark, 'visits')}.visit_approx")

    daily = {r.visit_date: r.approx_users for r in ops.daily_estimates(table).collect()}
    assert set(daily) == dates
    assert all(_close(daily[d], len(by_date[d])) for d in dates)

    one_step = {r.visit_date: r.approx_users for r in ops.daily_visitors_approx(visits).collect()}
    assert all(_close(one_step[d], len(by_date[d]), 0.08) for d in dates)

    rolling = {r.visit_date: r for r in ops.rolling_visitors(visits).collect()}
    assert set(rolling) == dates
    for d in dates:
        exact = set().union(*(by_date[d - dt.timedelta(days=k)] for k in range(4)))
        assert rolling[d].exact_users == len(exact)
        assert _close(rolling[d].approx_users, len(exact))

    weekly = {r.week_start: r for r in ops.weekly_visitors(visits, table).collect()}
    weeks = defaultdict(set)
    for d in dates:
        weeks[d - dt.timedelta(days=d.weekday())] |= by_date[d]
    assert {w: r.exact_users for w, r in weekly.items()} == {w: len(u) for w, u in weeks.items()}
    assert all(_close(r.approx_users, r.exact_users) for r in weekly.values())

    monthly = {r.month_start: r for r in ops.monthly_visitors(visits, table).collect()}
    months = defaultdict(set)
    for d in dates:
        months[d.replace(day=1)] |= by_date[d]
    assert {m: r.exact_users for m, r in monthly.items()} == {m: len(u) for m, u in months.items()}
    assert all(_close(r.approx_users, r.exact_users) for r in monthly.values())

    lo, hi = min(dates), min(dates) + dt.timedelta(days=9)
    in_range = ops.visitors_in_range(visits, table, lo.isoformat(), hi.isoformat()).collect()[0]
    exact = set().union(*(u for d, u in by_date.items() if lo <= d <= hi))
    assert in_range.exact_users == len(exact) and _close(in_range.approx_users, len(exact))

    media = {r.media: r for r in ops.media_visitors(visits).collect()}
    per_media = defaultdict(set)
    for r in rows:
        per_media[r.media]
        if r.user_id is not None:
            per_media[r.media].add(r.user_id)
    assert {m: r.exact_users for m, r in media.items()} == {m: len(u) for m, u in per_media.items()}
    assert all(_close(r.approx_users, r.exact_users) for r in media.values())


def test_appended_sketches_merge_per_date(spark, data_root):
    visits = spark.read.parquet(f"{data_root}/odd/visits.parquet")
    one, two = visits.randomSplit([0.5, 0.5], seed=3)
    table = f"{new_database(spark, 'visits')}.visit_approx"
    append_daily_sketches(one, table)
    stored = append_daily_sketches(two, table)
    assert stored.count() >= visits.select("visit_date").distinct().count()
    by_date = _brute(visits.collect())
    for r in ops.daily_estimates(stored).collect():
        assert _close(r.approx_users, len(by_date[r.visit_date]))


def test_visit_table_load_twice(spark, data_root):
    visits = spark.read.parquet(f"{data_root}/odd/visits.parquet")
    name = f"{new_database(spark, 'visits')}.visit"
    assert load_visit_table(visits, name).count() == visits.count()
    assert load_visit_table(visits, name).count() == 2 * visits.count()
    assert [f.simpleString() for f in spark.table(name).schema.fields] == [
        "user_id:int", "visit_date:date", "media:string"]


def test_generic_sketch_and_count_functions(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "b"), (None, "c")]
    df = spark.createDataFrame(rows, "user_id INT, media STRING")
    grouped = {r.media: r.approx for r in
               ops.merge_sketches(ops.build_sketches(df, "user_id", ["media"]), ["media"]).collect()}
    assert grouped == {"a": 2.0, "b": 1.0, "c": 0.0}
    total = ops.merge_sketches(ops.build_sketches(df, "user_id")).collect()[0].approx
    assert total == 3.0
    exact = {r.media: r.n for r in ops.count_distinct_exact(df, "user_id", ["media"]).collect()}
    assert exact == {"a": 2, "b": 1, "c": 0}
    assert ops.count_distinct_exact(df, "user_id").collect()[0].n == 3
    assert ops.count_distinct_approx(df, "user_id").collect()[0].n == 3.0
    mixed = ops.build_sketches(df, "user_id", None, 12).unionByName(
        ops.build_sketches(df, "user_id", None, 14))
    with pytest.raises(Exception):
        ops.merge_sketches(mixed).collect()


def test_stored_sketches_are_used_again(spark, tmp_path):
    _invented(spark).write.parquet(str(tmp_path / "visits.parquet"))
    name = f"{new_database(spark, 'visits')}.kept"
    first = weekly_visitors_from_sketches(spark, str(tmp_path), sketches=name).collect()
    files = spark.table(name).inputFiles()
    again = weekly_visitors_from_sketches(spark, str(tmp_path), sketches=name)
    assert sorted(again.collect()) == sorted(first) and set(files) <= set(again.inputFiles())
    assert spark.table(name).inputFiles() == files


def test_subtotals_come_from_the_stored_table_alone(spark):
    """Media that differ in case or are NULL, users of several months and media, and users that are NULL."""
    rows = [(1, "2026-03-01", "email"), (1, "2026-03-31", "Email"), (1, "2026-04-01", None), (2, "2026-04-02", None),
            (2, "2026-04-02", None), (None, "2026-05-01", "email")] + [(i, "2026-05-02", "social") for i in range(50)]
    visits = spark.createDataFrame([(u, dt.date.fromisoformat(d), m) for u, d, m in rows], "user_id int, visit_date date, media string")
    folder, table = new_folder(spark, "tables"), f"{new_database(spark, 'visits')}.sketches"
    visits.write.parquet(f"{folder}/visits.parquet")
    first = visitor_subtotals_from_store(spark, folder, table).collect()
    again = visitor_subtotals_from_store(spark, "/no such folder", table).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    expected = defaultdict(set)
    for user, date, media in rows:
        month = dt.date.fromisoformat(date).replace(day=1)
        for group in (("month_media", month, media), ("month", month, None), ("media", None, media), ("all", None, None)):
            expected[group] |= {user} - {None}
    found = {(r.level, r.month_start, r.media): r.approx_users for r in first}
    assert found == {group: float(len(users)) for group, users in expected.items()} and len(first) == len(found)


def test_subtotals_without_visits(spark):
    empty = ops.build_sketches(_invented(spark).limit(0), "user_id", ["visit_date", "media"])
    assert [tuple(r) for r in ops.visitor_subtotals(empty).collect()] == [("all", None, None, 0.0)]
