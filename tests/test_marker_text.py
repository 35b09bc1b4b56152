import re

import pytest
from pyspark.sql import functions as F

from lakeside.operators import marker_text as mt

MARKER = re.compile(r"^ge{2,256}k$")


def _encode(spark, texts, **kw):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, value STRING")
    return [r.value for r in mt.encode(df, **kw).orderBy("line_id").collect()]


def _decode(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, value STRING")
    return [r.value for r in mt.decode(df).orderBy("line_id").collect()]


def test_decode_deletes_substring_markers(spark):
    assert _decode(spark, ["a geek b geeks gek Geek gegeekek"]) == ["a  b s gek Geek geek"]
    assert _decode(spark, ["xgeeeeky", "", "\tgeek \t"]) == ["xy", "", "\t \t"]


def test_decode_limits_of_e(spark):
    longest = "g" + "e" * 256 + "k"
    too_long = "g" + "e" * 257 + "k"
    assert _decode(spark, [longest, too_long]) == ["", too_long]


@pytest.mark.parametrize("text,run,expected", [
    ("a b c d e", 2, "a b geek c d geek e"),
    ("a b c", 3, "a b c geeek"),
    ("a geek b", 2, "a geek gek b"),
    (" a b ", 2, " a geek b"),
    ("", 2, ""),
    ("   ", 2, ""),
    ("a\tb  c", 2, "a b geek c"),
])
def test_encode_fixed_runs(spark, text, run, expected):
    assert _encode(spark, [text], fixed_run=run) == [expected]


def _reference_encode(text, lengths):
    """Plain-Python encoder driven by given run lengths; also returns the inserted positions."""
    toks = re.split(r"\s+", re.sub(r"\s+$", "", text))
    out, inserted, pos = [], [], 0
    for length in lengths:
        if pos + length > len(toks):
            break
        run = toks[pos:pos + length]
        out += run
        inserted.append(len(out))
        out.append("g" + "e" * sum(1 for t in run if not MARKER.match(t)) + "k")
        pos += length
    return " ".join(out + toks[pos:]), inserted, toks


def _run_lengths(spark, lines, seed):
    runs = (lines.select("line_id", F.explode(F.sequence(F.lit(0), F.lit(2000))).alias("j"))
            .select("line_id", "j", mt.run_length(F.lit(seed).cast("bigint"), F.col("line_id"),
                                                   F.col("j")).alias("len")))
    lengths = {}
    for r in runs.collect():
        lengths.setdefault(r.line_id, {})[r.j] = r.len
    return {k: [v[j] for j in range(len(v))] for k, v in lengths.items()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_encode_matches_reference_and_law(spark, data_root, size):
    lines = spark.read.parquet(f"{data_root}/{size}/marked_lines.parquet")
    encoded = {r.line_id: r.value for r in mt.encode(lines, seed=7).collect()}
    lengths = _run_lengths(spark, lines, 7)
    for row in lines.collect():
        seq = lengths[row.line_id]
        assert all(2 <= x <= 255 for x in seq)
        want, inserted, toks = _reference_encode(row.value, seq)
        assert encoded[row.line_id] == want
        # Law: deleting exactly the inserted tokens gives the input tokens in order.
        out = want.split(" ")
        assert [t for i, t in enumerate(out) if i not in set(inserted)] == toks


def test_encode_does_not_depend_on_partitioning(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/marked_lines.parquet")
    first = {r.line_id: r.value for r in mt.encode(lines.repartition(3), seed=1).collect()}
    second = {r.line_id: r.value for r in mt.encode(lines.repartition(5), seed=1).collect()}
    assert first == second


def test_decode_round_trip_through_text_files(spark, tmp_path):
    texts = ["one two three four five", "alpha beta", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, value STRING")
    path = str(tmp_path / "marked")
    mt.write_encoded_text(df, path, fixed_run=2)
    back = sorted(r.value for r in mt.read_decoded_text(spark, path).collect())
    # Decoding leaves the spaces around each deleted marker.
    assert back == sorted(["one two  three four  five", "alpha beta ", ""])
