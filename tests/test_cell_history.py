"""Histories of cells against a replay of all puts. Small tables are made up."""

import random
from itertools import groupby

import pytest

from lakeside.functions.positions import with_previous
from lakeside.operators import cells as ops
from lakeside.plans import cells as jobs

PUTS = "row_key string, family string, qualifier string, value string, version long, seq struct<file: string, row: long>"


def replay(puts):
    """The periods of every cell, from a list of (row_key, family, qualifier, value, version) in stored order."""
    versions = {}
    for *cell, value, version in puts:
        if cell[1] in ops.DECLARED_FAMILIES:
            versions.setdefault(tuple(cell), {})[version] = value
    periods = []
    for cell, of in versions.items():
        starts = [(value, next(run)[0]) for value, run in groupby(sorted(of.items()), key=lambda put: put[1])]
        ends = [start for _, start in starts[1:]] + [None]
        periods += [(*cell, value, start, end) for (value, start), end in zip(starts, ends)]
    return sorted(periods, key=str)


def test_small_table(spark):
    picked = random.Random(5)
    puts = [("hot", "info", "name", picked.choice(["a", "A", "", "á"]), picked.randrange(-400, 400)) for _ in range(1500)]
    puts += [(f"r{i % 40}", picked.choice(["info", "score", "other"]), "q", picked.choice("xy"), picked.randrange(9)) for i in range(800)]
    puts += [("edge", "info", "q", "low", -2**63), ("edge", "info", "q", "high", 2**63 - 1)]
    picked.shuffle(puts)
    stored = spark.createDataFrame([(*put, ("f", i)) for i, put in enumerate(puts)], PUTS)
    assert sorted(map(tuple, ops.cell_history(stored).collect()), key=str) == replay(puts)
    assert ops.cell_history(stored.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_open_periods_are_the_current_cells(spark, data_root, size):
    tables = f"{data_root}/{size}"
    puts = jobs.read_puts(spark, tables).orderBy("seq").select(*ops.CELL_COLUMNS).collect()
    history = sorted(map(tuple, jobs.cell_history(spark, tables).collect()), key=str)
    assert history == replay(puts)
    current = {tuple(r)[:4] for r in jobs.cell_upsert(spark, tables).collect()}
    assert {row[:4] for row in history if row[5] is None} == current


def test_previous_row_across_ranges(spark):
    """One group fills most ranges, so most of its neighbours lie in other tasks."""
    rows = [("big", i, None if i % 5 == 0 else i) for i in range(500)] + [(f"g{i}", 0, i) for i in range(50)] + [(None, 1, 1), (None, 2, 2)]
    df = spark.createDataFrame(rows, "g string, at int, x int")
    found = {(r.g, r.at): r.before and tuple(r.before) for r in with_previous(df, ["g"], "at", "x", "before").collect()}
    values = {(g, at): x for g, at, x in rows}
    assert found == {(g, at): (values[g, at - 1],) if (g, at - 1) in values else None for g, at in values}
