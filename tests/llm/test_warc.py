"""WARC archives read back, with segments in any file and damaged records. All pages are made up."""

import gzip
import hashlib

from pyspark.sql import functions as F

from lakeside.llm import warc
from lakeside.session import new_folder

SCHEMA = "page_id long, url string, html string"


def read(spark, path):
    found = warc.read_records(spark, path).withColumns(
        {"page": warc.page_of(F.col("record_id")).cast("long"), "of": warc.page_of(F.col("refers_to")).cast("long")})
    return sorted(((r.page, r.record_type, r.of, r.payload_bytes, r.payload and bytes(r.payload)) for r in found.collect()), key=str)


def test_round_trip(spark):
    """Long and empty pages, text that looks like a record or a chunk, nulls, copies and repeated rows."""
    shared, trap = "copy " * 30, "\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\nContent-Length: 3\r\n\r\n" * 500
    rows = [(1, "http://a", "<p>é</p>" * 9000), (2, None, None), (3, "http://b/\r\nX: y", ""), (4, "u", trap), (9, "u", shared),
            (7, "u", shared), (8, "u", shared), (5, "u", "short"), (6, "u", "short"), (None, "u", shared), (10, "u", "\n"),
            (11, "u", trap + "."), (11, "u", trap + ".")]
    path = new_folder(spark, "test-archives")
    pages = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("x").alias(n) for n in ("page", "payload", "digest", "first")])
    warc.write_pages(pages, path, segment_bytes=1000, file_bytes=20_000)
    expected = [(i, *(("revisit", 7, 150, None) if i in (8, 9) else
                      ("response", None, len((html or "").encode()), (html or "").encode()))) for i, _, html in rows]
    assert read(spark, path) == sorted(expected, key=str)


def test_digests_are_those_of_the_full_page(spark):
    path = new_folder(spark, "test-archives")
    warc.write_pages(spark.createDataFrame([(1, "u", "a" * 200), (2, "u", "a" * 200)], SCHEMA), path)
    assert {r.payload_digest for r in warc.read_records(spark, path).collect()} == {hashlib.sha256(b"a" * 200).hexdigest()}


def test_no_pages(spark):
    path = new_folder(spark, "test-archives")
    warc.write_pages(spark.createDataFrame([], SCHEMA), path)
    assert read(spark, path) == []


def test_segments_from_several_files_and_damaged_records(spark, tmp_path):
    def records(page, text, **more):
        digest = hashlib.sha256(text).hexdigest()
        return list(warc.page_records(f"urn:page:{page}:x", "u", text, digest, None, "2026-01-01T00:00:00Z", 100, **more))

    end = warc.RECORD_END.encode()
    whole, short, changed, cut = (records(i, b"some text " * 60) for i in range(1, 5))
    del short[2]  # a segment is missing
    changed[3] = changed[3].replace(b"text", b"TEXT")  # the digest doesn't fit
    info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nab"
    (tmp_path / "a.warc").write_bytes(end.join([info, *reversed(whole[1:4]), *short, b""]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(r + end) for r in [*changed, whole[0], *whole[4:]]))
    (tmp_path / "c.warc").write_bytes(end.join(cut)[:-30])  # the file ends within a record
    assert read(spark, str(tmp_path)) == [
        (1, "response", None, 600, b"some text " * 60), *[(i, "response", None, None, None) for i in (2, 3, 4)]]


def test_chunked_framing():
    for size in (0, 1, 4095, 4096, 4097, 10_000):
        assert warc.unchunked(warc.chunked(b"\r" * size)) == b"\r" * size
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"") is None
