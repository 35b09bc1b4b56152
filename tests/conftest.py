import datetime as dt
import decimal
import math
import os

import pytest

from lakeside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="lakeside-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy beside them)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def as_bag(rows):
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(normalize(v) for v in row) for row in rows),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(tables_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.execute(sql).fetchall()
