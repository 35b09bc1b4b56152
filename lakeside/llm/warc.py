"""Web pages to WARC archives and back (ISO 28500, version 1.1).

Pages are written as HTTP responses in chunked framing. A page with the payload of an earlier one becomes a
``revisit`` record that refers to it. A long response is segmented: its first record is followed by
``continuation`` records, which name the first one as their origin and may stand in other files. The reader
groups the segments by origin, puts them in order, verifies the total length, and takes the framing off.

Archives are plain text files to Spark: one record a line, with the separator that the format asks for between
records. So they are written by Spark's own sink, which also commits or discards what a lost executor wrote.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import scratch_root

#: Payloads under so many bytes are always stored; longest block of a record; length of an HTTP chunk; size of a file.
LEAST_REVISIT, SEGMENT_BYTES, CHUNK_BYTES, FILE_BYTES = 100, 16_384, 4_096, 32_000_000
RECORD_END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_DDL = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")
SEGMENT_DDL = RECORD_DDL + ", number int, total long, block binary"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in the chunked framing of HTTP."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)] + [b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts)


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the body ends too early or isn't chunked."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if len(parts[-1]) < length or body[at - 2:at] != b"\r\n":
            return None
    return None


def page_records(name: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    fields = {"WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Target-URI": uri and re.sub(
        r"[\x00-\x20\x7f<>]", lambda found: f"%{ord(found[0]):02X}", uri), "WARC-Payload-Digest": f"sha256:{digest}"}
    http = {"Content-Type": "application/http; msgtype=response"}
    if refers_to:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Profile": SAME_PAYLOAD,
                       "WARC-Refers-To": f"<{refers_to}>", **http}, f"{HTTP}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{HTTP}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **fields, **http}, block)
        return
    yield _record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1, **http}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), start=2):
        last = at + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + segment_bytes])


def _name(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.url_encode(page.cast("string")), F.lit("")), F.lit(":"),
                    F.left(digest, F.lit(16)))


def page_of(record_id: Column) -> Column:
    """The page id in the name that ``write_pages`` gave a record; null if the page had none."""
    return F.nullif(F.url_decode(F.split_part(record_id, F.lit(":"), F.lit(3))), F.lit(""))


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                payload_column: str = "html", least_revisit: int = LEAST_REVISIT, segment_bytes: int = SEGMENT_BYTES,
                file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every page to gzipped archives of about ``file_bytes`` of pages in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest id is stored and
    the others refer to it. A null payload is an empty one. Pages without an id are always stored. Repeated rows
    are repeated records. Characters that a header can't hold are escaped in addresses. No pages make an empty
    folder. Other columns don't matter.
    """
    scratch_root(pages.sparkSession)
    rows = pages.select(F.col(f"`{id_column}`").alias("page"), F.col(f"`{uri_column}`").cast("string").alias("uri"),
                        F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha2("payload", 256).alias("digest")
    # Payloads are told apart by their digests, so they don't move to be compared.
    digests = rows.select("page", digest, F.octet_length("payload").cast("long").alias("bytes")).checkpoint()
    shared = (digests.where(F.col("bytes") >= least_revisit).groupBy(F.col("digest").alias("same"))
              .agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = (digests.join(shared, F.col("digest") == F.col("same")).where("page > first")
                .select(F.col("page").alias("own"), "same", "first").distinct())
    files = 1 + (digests.agg(F.sum("bytes")).first()[0] or 0) // file_bytes
    placed = rows.select("*", digest).repartition(files, "page", "digest")  # as the join wants it
    joined = placed.join(revisits, (F.col("page") == F.col("own")) & (F.col("digest") == F.col("same")), "left")
    named = joined.select(_name(F.col("page"), F.col("digest")).alias("name"), "uri", "payload", "digest",
                          _name(F.col("first"), F.col("digest")).alias("refers_to"), F.col("first").isNotNull().alias("again"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for name, uri, payload, digest, refers_to, again in zip(*[column for column in batch.columns]):
                for record in page_records(name.as_py(), uri.as_py(), payload.as_py(), digest.as_py(),
                                           refers_to.as_py() if again.as_py() else None, date, segment_bytes):
                    found.append(record)
                    size += len(record)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])
                    found, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    (named.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).text(path, compression="gzip"))


def _parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in a file."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = data[at:end].decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:at]
        at += 4


def _payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP response, and the length that its header gives."""
    header, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(b":") for line in header.split(b"\r\n"))}
    length = int(fields[b"content-length"]) if fields.get(b"content-length", b"").isdigit() else None
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        return unchunked(body), length
    return (body if length in (None, len(body)) else None), length


def _bare(name: str | None) -> str | None:
    return name and name.strip("<>")


def _finished(record: dict, block: bytes) -> dict:
    """The record with the payload of its block, or without one where it is damaged."""
    payload, length = _payload(block)
    if record["record_type"] == "revisit":
        return record | {"payload_bytes": length}
    digest = payload is not None and hashlib.sha256(payload).hexdigest()
    if payload is None or record["payload_digest"] not in (None, digest):
        return record
    return record | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"") + len(row.get("block") or b"")
        if size > 8_000_000 or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


_RECORD = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
_SEGMENT = [("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All responses and revisits in the archives of a folder, plain or gzipped.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` (the record that a revisit repeats),
    ``payload_bytes`` and ``payload_digest`` (hex SHA-256; for revisits those of the payload they refer to) and
    ``payload`` (null for revisits). A record with a segment missing, another length or another digest than its
    header says has neither ``payload`` nor ``payload_bytes``. Records come out as often as they are stored.
    A file must fit into a task's memory, as all of ``write_pages`` do. An empty folder has no records.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true").load(path).select("content"))

    def read(segments: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch["content"]:
                for fields, block in _parsed(content.as_py()):
                    number = fields.get("warc-segment-number")
                    kind = fields.get("warc-type")
                    if kind not in ("response", "revisit", "continuation") or segments != (number is not None):
                        continue
                    digest = fields.get("warc-payload-digest", "")
                    record = {
                        "record_id": _bare(fields.get("warc-segment-origin-id" if kind == "continuation" else "warc-record-id")),
                        "record_type": kind, "target_uri": fields.get("warc-target-uri"),
                        "refers_to": _bare(fields.get("warc-refers-to")), "payload_bytes": None,
                        "payload_digest": digest[7:].lower() if digest.startswith("sha256:") else None, "payload": None}
                    if segments:
                        total = fields.get("warc-segment-total-length")
                        yield record | {"number": int(number), "total": total and int(total), "block": block}
                    else:
                        yield _finished(record, block)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(read(False, batches), pa.schema(_RECORD))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(read(True, batches), pa.schema(_RECORD + _SEGMENT))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(joined(batches), pa.schema(_RECORD))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for segments in batch["segments"]:
                segments = segments.as_py()
                record = {name: segments[0][name] for name, _ in _RECORD}
                copies = sum(segment["number"] == 1 for segment in segments)
                once = {segment["number"]: segment for segment in segments}
                block = b"".join(segment["block"] for segment in once.values())
                if list(once) == list(range(1, len(once) + 1)) and segments[-1]["total"] == len(block):
                    record = _finished(record, block)
                yield from [record] * copies

    segments = files.mapInArrow(parts, SEGMENT_DDL)
    segments = (segments.groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct(
        "number", *[name for name, _ in _RECORD], "total", "block"))).alias("segments")))
    return files.mapInArrow(whole, RECORD_DDL).unionByName(segments.select("segments").mapInArrow(join, RECORD_DDL))
