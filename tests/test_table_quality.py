"""Column reports against plain counts. All rows are made up."""

import pytest

from lakeside.operators.table_quality import column_report
from lakeside.plans.table_quality import REFERENCES, TABLES, warehouse_quality_report
from lakeside.sources.tables import read_table


def test_small_table(spark):
    # The names are those that the report itself uses.
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, ""), (9, None), (9, None), (None, "A")], "copies long, c0 string")
    known = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    found = {r.column_name: tuple(r)[2:] for r in column_report(table, "t", {"copies": (known, "id")}).collect()}
    assert found == {"copies": (6, 2, 1, 3.0, 2), "c0": (6, 2, 2, 3.0, None)}


def test_empty_table(spark):
    table = spark.createDataFrame([], "a int, b date")
    known = spark.createDataFrame([(1,)], "id int")
    found = sorted(tuple(r)[1:] for r in column_report(table, "t", {"a": (known, "id")}).collect())
    assert found == [("a", 0, 0, 0, 0.0, 0), ("b", 0, 0, 0, 0.0, None)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, size):
    tables = {name: read_table(spark, f"{data_root}/{size}", name).toPandas() for name in TABLES}
    found = {(r.table_name, r.column_name): r for r in warehouse_quality_report(spark, f"{data_root}/{size}").collect()}
    assert set(found) == {(name, column) for name, table in tables.items() for column in table}
    for (name, column), row in found.items():
        table, values = tables[name], tables[name][column]
        assert row.row_count == len(table) and row.null_count == values.isna().sum()
        assert row.repeated_rows == table.duplicated().sum()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.08)
        to = REFERENCES.get((name, column))
        assert row.orphan_count == (to and (values.notna() & ~values.isin(tables[to[0]][to[1]].dropna())).sum())
