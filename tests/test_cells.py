import pytest
from pyspark.sql import functions as F

from lakeside.operators import cells as ops
from lakeside.plans.cells import run_session
from lakeside.session import new_database

# The five students of the example session, as (row key, student id, class, understanding,
# programming); names and numbers are made up for the test.
STUDENTS = [
    ("Wim", "7001", "3", "91", "58"),
    ("Lena", "7002", "3", "64", "77"),
    ("Kira", "7003", "4", "70", "93"),
    ("Tilda", "7004", "4", "55", "49"),
    ("Noor", "7005", "3", "88", "86"),
]


def _puts(spark, rows):
    """Rows (row_key, family, qualifier, value, version); stored order gives ``seq``."""
    data = [(*r, ("t", i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "row_key STRING, family STRING, qualifier STRING, "
                                       "value STRING, version BIGINT, "
                                       "seq STRUCT<file: STRING, row: BIGINT>")


def _student_puts():
    rows, v = [], 0
    for key, sid, cls, und, prog in STUDENTS:
        for fam, q, val in (("info", "student_id", sid), ("info", "class", cls),
                            ("score", "understanding", und), ("score", "programming", prog)):
            v += 1
            rows.append((key, fam, q, val, v))
    return rows


def _keys(df):
    return sorted({r.row_key for r in df.collect()})


def test_example_session_reads(spark):
    cells = ops.current_cells(_puts(spark, _student_puts()))
    assert cells.count() == 20
    lee = {r.qualifier: r.value for r in ops.get_family(cells, ["Noor", "Noor"], "score").collect()}
    assert lee == {"programming": "86", "understanding": "88"}
    scan1 = ops.range_scan(cells, "Kira", "Wim")
    assert scan1.count() == 16 and _keys(scan1) == ["Kira", "Lena", "Noor", "Tilda"]
    scan2 = ops.range_scan(cells, "Kira", "Tilda")
    assert scan2.count() == 12 and _keys(scan2) == ["Kira", "Lena", "Noor"]
    assert ops.range_scan(cells, "", "").count() == 20
    assert ops.range_scan(cells, None, "Lena").count() == 4
    assert ops.range_scan(cells, "Wim", "Kira").count() == 0
    ordered = [tuple(r)[:3] for r in scan1.collect()]
    assert ordered == sorted(ordered)


def test_last_write_wins_ties_and_undeclared(spark):
    rows = [
        ("Wim", "score", "math", "10", 5),
        ("Wim", "score", "math", "90", 7),
        ("Wim", "score", "math", "70", 6),  # older put stored later loses
        ("Wim", "info", "name", "Wim", 3),
        ("Wim", "info", "name", "Thomas", 3),  # tie on version: stored later wins
        ("Wim", "Score", "math", "1", 99),  # undeclared family, case counts
        ("Wim", "extra", "x", "y", 1),
        ("Wim", "info", "note", "", 1),  # an empty value is a value
        ("Wim", "score", "note", "good", 1),
    ]
    puts = _puts(spark, rows)
    cells = {(r.family, r.qualifier): (r.value, r.version) for r in ops.current_cells(puts).collect()}
    assert cells == {("score", "math"): ("90", 7), ("info", "name"): ("Thomas", 3),
                     ("info", "note"): ("", 1), ("score", "note"): ("good", 1)}
    assert ops.undeclared(puts).count() == 2
    maps = ops.rows_as_maps(ops.current_cells(puts), None, None).collect()
    assert maps[0].cells == {"math": "90", "name": "Thomas", "note": "good"}


def test_merge_is_idempotent_and_equals_one_pass(spark, data_root):
    from lakeside.plans.cells import read_puts

    puts = read_puts(spark, f"{data_root}/odd")
    n = puts.count()
    one, two = puts.where(F.col("seq.row") < n // 2), puts.where(F.col("seq.row") >= n // 2)
    state = ops.current_cells(one)
    merged = ops.merge_puts(state, two).checkpoint()
    again = ops.merge_puts(merged, two)
    full = ops.current_cells(puts)
    as_set = lambda df: sorted(map(tuple, df.select(*ops.CELL_COLUMNS).collect()))
    assert as_set(merged) == as_set(full) == as_set(again)


def test_get_family_rejects_undeclared(spark):
    cells = ops.current_cells(_puts(spark, _student_puts()))
    with pytest.raises(ValueError):
        ops.get_family(cells, ["Noor"], "extra")


def test_table_lifecycle(spark):
    name = f"{new_database(spark, 'school')}.student"
    table = ops.CellTable(spark, name)
    table.create()
    table.create(["other"])  # an existing table stays as it is
    assert table.families() == ("info", "score")
    table.put(_puts(spark, _student_puts()[:8]))
    table.put(_puts(spark, _student_puts()[8:]))
    assert table.cells().count() == 20
    table.drop()
    table.drop()
    assert not table.exists()


def test_session_output_and_drop(spark, tmp_path):
    name = f"{new_database(spark, 'school')}.student"
    out = run_session(spark, _puts(spark, _student_puts()), name, key="Noor",
                      result_path=str(tmp_path / "session"))
    calls = {}
    for r in out.collect():
        calls.setdefault(r.call, []).append(r.row_key)
    assert sorted(calls["get"]) == ["Noor", "Noor"]
    assert len(calls["scan1"]) == 16 and len(calls["scan2"]) == 12
    assert not spark.catalog.tableExists(name)


def test_lookup_names(spark):
    rows = _student_puts() + [("Noor", "info", "name", "Noor", 100), ("Zed", "info", "student_id",
                                                                      "7005", 1),
                              ("Zed", "info", "name", "Zed", 1), ("Wim", "info", "name", "Wim", 1)]
    cells = ops.current_cells(_puts(spark, rows))
    ids = ["7005", None, "7001", "nope", "7005", "7003"]
    got = [tuple(r) for r in ops.lookup_names(spark, cells, ids).collect()]
    assert got == [(1, "7005", "Noor"), (2, None, None), (3, "7001", "Wim"),
                   (4, "nope", None), (5, "7005", "Noor"), (6, "7003", None)]


def _python_current_cells(path):
    """Last write wins in plain Python over the puts in stored order."""
    import pyarrow.parquet as pq

    best = {}
    for i, put in enumerate(pq.read_table(path).to_pylist()):
        if put["family"] not in ops.DECLARED_FAMILIES:
            continue
        coord = (put["row_key"], put["family"], put["qualifier"])
        if coord not in best or (put["version"], i) >= best[coord][1]:
            best[coord] = ((put["value"], put["version"]), (put["version"], i))
    return {c: v for c, (v, _) in best.items()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_upsert_and_lookup_match_brute_force(spark, data_root, size):
    from lakeside.plans.cells import cell_upsert, lookup_student_names

    tables = f"{data_root}/{size}"
    want = _python_current_cells(f"{tables}/student_cells.parquet")
    got = {(r.row_key, r.family, r.qualifier): (r.value, r.version)
           for r in cell_upsert(spark, tables).collect()}
    assert got == want

    rows = {}
    for (key, fam, qual), (value, _) in want.items():
        if fam == "info":
            rows.setdefault(key, {})[qual] = value
    directory = {}
    for key in sorted(rows, key=lambda k: k.encode("utf-8")):
        sid = rows[key].get("student_id")
        if sid is not None and sid not in directory:
            directory[sid] = rows[key].get("name")
    ids = sorted(directory)[:3] + ["no-such-id", None, sorted(directory)[0]]
    got = [tuple(r) for r in lookup_student_names(spark, tables, ids).collect()]
    assert got == [(i + 1, sid, directory.get(sid)) for i, sid in enumerate(ids)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("start,stop", [("Kira", "Wim"), ("", "K"), ("Roster", None), ("b", "a")])
def test_scan_and_maps_match_brute_force(spark, data_root, size, start, stop):
    from lakeside.plans.cells import cell_range_scan, cell_rows_as_maps

    tables = f"{data_root}/{size}"
    cells = _python_current_cells(f"{tables}/student_cells.parquet")
    lo = (start or "").encode("utf-8")
    hi = stop.encode("utf-8") if stop else None

    def inside(key):
        k = key.encode("utf-8")
        return k >= lo and (hi is None or k < hi)

    want = sorted(((k, f, q, v) for (k, f, q), (v, _) in cells.items() if inside(k)),
                  key=lambda t: tuple(x.encode("utf-8") for x in t[:3]))
    assert [tuple(r) for r in cell_range_scan(spark, tables, start, stop).collect()] == want
    maps = {}
    for k, f, q, v in sorted(want, key=lambda t: t[1]):  # score after info: score wins
        maps.setdefault(k, {})[q] = v
    got = {r.row_key: r.cells for r in cell_rows_as_maps(spark, tables, start, stop).collect()}
    assert got == maps


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_get_family_and_session_match_brute_force(spark, data_root, size):
    from lakeside.plans.cells import cell_get_family, student_table_session

    tables = f"{data_root}/{size}"
    cells = _python_current_cells(f"{tables}/student_cells.parquet")
    key = "Roster-0000000"
    want_get = sorted((k, f, q, v, ver) for (k, f, q), (v, ver) in cells.items()
                      if k == key and f == "score")
    assert sorted(map(tuple, cell_get_family(spark, tables, [key, key]).collect())) == want_get

    def scan(lo, hi):
        return [("scan", k, f, q, v) for (k, f, q), (v, _) in cells.items()
                if lo.encode() <= k.encode() < hi.encode()]

    want = ([("get", k, f, q, v) for k, f, q, v, _ in want_get]
            + [("scan1",) + r[1:] for r in scan("Jack", "Tom")]
            + [("scan2",) + r[1:] for r in scan("Jack", "Rose")])
    assert sorted(map(tuple, student_table_session(spark, tables).collect())) == sorted(want)


def test_resolve_names_for_a_request_table(spark):
    cells = ops.current_cells(_puts(spark, _student_puts() + [("Noor", "info", "name", "Noor", 100)]))
    requests = spark.createDataFrame([(10, "7005"), (11, None), (12, "x")],
                                     "request_id INT, student_id STRING")
    got = sorted(tuple(r) for r in ops.resolve_names(cells, requests)
                 .select("request_id", "student_id", "name").collect())
    assert got == [(10, "7005", "Noor"), (11, None, None), (12, "x", None)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_class_score_report_matches_brute_force(spark, data_root, size):
    from lakeside.plans.cells import class_score_report

    tables, scores = f"{data_root}/{size}", {}
    cells = {place: value for place, (value, _) in _python_current_cells(f"{tables}/student_cells.parquet").items()}
    for (key, family, subject), value in cells.items():
        if family == "score" and value.isascii() and value.isdigit() and len(value) < 10:
            scores.setdefault((cells.get((key, "info", "class")), subject), []).append(int(value))
    got = {(r["class"], r.subject): (r.students, r.avg_score) for r in class_score_report(spark, tables).collect()}
    assert got == {group: (len(v), pytest.approx(sum(v) / len(v))) for group, v in scores.items()}


def _table(spark, name="puts", **options):
    table = ops.CellTable(spark, f"{new_database(spark, 'test_cells')}.{name}")
    table.create(**options)
    return table


def _stored_rows(table):
    return table.spark.table(table.name).count()


def test_a_small_put_writes_only_its_own_cells(spark):
    table = _table(spark, splits=["key 0500"])
    table.put(_puts(spark, [(f"key {i:04}", "info", "name", "old", 1) for i in range(1000)]))
    before = _stored_rows(table)
    table.put(_puts(spark, [(f"key {i:04}", "info", "name", "new", 2) for i in range(10)]))
    assert (before, _stored_rows(table)) == (1000, 1010)
    assert table.cells().where("value = 'new'").count() == 10 and table.cells().count() == 1000


def test_compaction_rewrites_crowded_ranges_and_changes_no_cell(spark):
    """Keys on both sides of a split, one with a quote and a backslash in it."""
    split = "m'\\"
    table, puts = _table(spark, splits=[split, "é"]), []
    for version in range(6):
        batch = [(key, "info", "name", f"{key} {version}", version % 4) for key in ("a", split, "z", "é")[:1 + version % 4]]
        puts += batch
        table.put(_puts(spark, batch).withColumn("seq", F.struct(F.lit("f").alias("file"), F.lit(version).cast("long").alias("row"))))
    expected = sorted(map(tuple, table.cells().collect()))
    layers = {key_range: len(of) for key_range, of in table.layers().items()}
    assert layers == {0: 6, 1: 4, 2: 1}
    assert {r.row_key: r.value for r in table.cells().collect()} == {"a": "a 3", split: f"{split} 3", "z": "z 3", "é": "é 3"}
    table.compact(4)
    assert {key_range: len(of) for key_range, of in table.layers().items()} == {0: 1, 1: 4, 2: 1}
    table.compact()
    assert {len(of) for of in table.layers().values()} == {1} and _stored_rows(table) == 4
    assert sorted(map(tuple, table.cells().collect())) == expected


def test_puts_compact_by_themselves(spark):
    table = _table(spark)
    for version in range(5):
        table.put(_puts(spark, [("a", "info", "name", str(version), version)]), most_layers=3)
    assert len(table.layers()[0]) == 2 and table.cells().first().value == "4"
    assert _table(spark).cells().count() == 0  # a table without puts


def test_family_for_a_table_of_keys(spark):
    cells = ops.current_cells(_puts(spark, _student_puts()))
    known = [r[0] for r in cells.select("row_key").distinct().collect()]
    asked = known[:2] * 2 + ["no such key", known[0].upper() + " "]
    keys = spark.createDataFrame([(key, 1) for key in [*asked, None]], "row_key string, value int")
    for family in ops.DECLARED_FAMILIES:
        expected = sorted(map(tuple, ops.get_family(cells, asked, family).collect()))
        assert sorted(map(tuple, ops.get_family_by_table(cells, keys, family).collect())) == expected and expected
    with pytest.raises(ValueError):
        ops.get_family_by_table(cells, keys, "Score")
