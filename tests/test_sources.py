import glob
import os

import pytest
from lakeside.sources.tables import read_text_lines, stream_path, write_tsv


def test_stream_path_globs_a_single_file_and_keeps_globs():
    assert stream_path("/data/t/spend_messages.parquet") == "/data/t/{spend_messages.parquet}"
    assert stream_path("/data/t/logs/") == "/data/t/{logs}"
    assert stream_path("/data/t/part-*") == "/data/t/part-*"


def test_tsv_has_no_quoting_or_header(spark, tmp_path):
    df = spark.createDataFrame([('a"b', "c,d", 1), ("", " x ", 2)], "p STRING, q STRING, n INT")
    out = str(tmp_path / "tsv")
    write_tsv(df.orderBy("n"), out, ["p", "q", "n"])
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{out}/part-*")))
    assert text == 'a"b\tc,d\t1\n\t x \t2\n'


def test_text_lines_split_on_newline_only(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_bytes(b"one\rstill one\ntwo\n\nfour")
    rows = [r.value for r in read_text_lines(spark, str(path)).collect()]
    assert rows == ["one\rstill one", "two", "", "four"]


def _rows(spark, keys, value):
    return spark.createDataFrame([(k, value) for k in keys], "key INT, value INT")
