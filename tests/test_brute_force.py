"""Parsers and the marker decoder against plain-Python versions of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeside.operators import marker_text

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


def _number(text):
    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        if -2**63 <= value < 2**63:
            return value
    return None


def _flow_reference(line):
    fields = line.rstrip("\t").split("\t")
    if len(fields) < 3:
        return None, None, None, "too_few_fields"
    up, down = _number(fields[-3]), _number(fields[-2])
    if up is None:
        return None, None, None, "bad_up_flow"
    if down is None:
        return None, None, None, "bad_down_flow"
    return fields[1], up, down, None


field = st.one_of(
    st.text(alphabet="0123456789", min_size=1, max_size=21),
    st.text(alphabet="0123456789+- a\n٣", max_size=6),
    st.sampled_from(["", "-", "n/a", "1.5e3", " 12", "12 ", "0x1F", "+7", "-0"]),
)
line = st.builds(lambda fs, tail: "\t".join(fs) + tail,
                 st.lists(field, min_size=0, max_size=12), st.sampled_from(["", "\t", "\t\t"]))


def _time_reference(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?", text):
        return None
    base, _, frac = text.partition(".")
    try:
        when = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return when + dt.timedelta(milliseconds=int(frac.ljust(3, "0")) if frac else 0)


def _message_reference(value):
    if value is None:
        return None
    parts = value.split(",")
    if len(parts) != 3:
        return None
    account, amount, when = _number(parts[0]), _number(parts[1]), _time_reference(parts[2])
    if account is None or amount is None or when is None:
        return None
    return account, amount, when


time_text = st.builds(
    lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".1", ".12", ".123", ".1234", "."]))
message = st.one_of(
    st.none(),
    st.builds(lambda a, b, t: f"{a},{b},{t}", field, field, time_text),
    st.builds(lambda a, t: f"{a},{t}", field, time_text),
    st.text(alphabet="0123456789,-: .", max_size=30),
)


@SETTINGS
@given(st.lists(st.text(alphabet="geEk ks\t", max_size=40), min_size=1, max_size=200))
def test_decode_matches_python_regex(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, value STRING")
    got = {r.line_id: r.value for r in marker_text.decode(df).collect()}
    assert got == {i: re.sub("ge{2,256}k", "", t) for i, t in enumerate(texts)}


def _encode_reference(text, lengths):
    toks = re.split(r"\s+", re.sub(r"\s+$", "", text))
    out, pos = [], 0
    for length in lengths:
        if pos + length > len(toks):
            break
        run = toks[pos:pos + length]
        out += run + ["g" + "e" * sum(1 for t in run if not re.fullmatch(r"ge{2,256}k", t)) + "k"]
        pos += length
    return " ".join(out + toks[pos:])


word = st.one_of(st.sampled_from(["a", "bb", "geek", "geeek", "gek", "gk", "Geek", ""]),
                 st.text(alphabet="gek", min_size=1, max_size=5))
spaced_line = st.builds(lambda lead, ws, seps, tail: lead + "".join(w + s for w, s in zip(ws, seps)) + tail,
                        st.sampled_from(["", " ", "\t"]), st.lists(word, max_size=30),
                        st.lists(st.sampled_from([" ", "  ", "\t", " \t"]), min_size=30, max_size=30),
                        st.sampled_from(["", " ", "\t "]))


@SETTINGS
@given(st.lists(spaced_line, min_size=1, max_size=100), st.integers(2, 4))
def test_encode_matches_python_encoder(spark, texts, run):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, value STRING")
    got = {r.line_id: r.value for r in marker_text.encode(df, fixed_run=run).collect()}
    assert got == {i: _encode_reference(t, [run] * len(t)) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet="0123", min_size=1, max_size=4), st.integers(0, 6)),
                min_size=1, max_size=300, unique_by=lambda t: t[0]))
def test_global_positions_match_python_sort(spark, rows):
    from pyspark.sql import functions as F

    from lakeside.functions.positions import with_position

    df = spark.createDataFrame(rows, "phone STRING, sum_flow BIGINT").repartition(7)
    got = with_position(df, [F.col("sum_flow").desc(), F.col("phone").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.phone, r.sum_flow) for r in got) == [
        (i + 1, p, s) for i, (p, s) in enumerate(want)]
