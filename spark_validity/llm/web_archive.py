"""Writing web pages as WARC archives and reading them back.

A page becomes a ``response`` record: an HTTP message whose body is sent in
chunks.  A message longer than ``SEGMENT_BYTES`` is cut into segments; the first
is the response record, the others are ``continuation`` records that name it as
their origin, and the last one states the total length.  Pages with equal
payloads are written once; the others become ``revisit`` records that refer to
that response.

Reading puts the segments of a page together again, from whatever files they
are in: grouped by origin, ordered by segment number, checked against the total
length, and freed of the chunk framing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 256 * 1024
CHUNK_BYTES = 32 * 1024
#: With SEGMENT_BYTES this bounds the size of a file.
RECORDS_PER_FILE = 4_000
BREAK = b"\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, payload_digest string, "
    "segment int, total_length long, block binary"
)
PAYLOAD_SCHEMA = "page_id long, record_type string, refers_to long, payload binary, payload_digest string, complete boolean"


def framed(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        piece = payload[at : at + CHUNK_BYTES]
        parts += [b"%x" % len(piece), BREAK, piece, BREAK]
    return b"".join([*parts, b"0", BREAK, BREAK])


def unframed(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = body.find(BREAK, at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        length = int(size, 16)
        at = end + 2
        if length == 0:
            return b"".join(parts)
        parts.append(body[at : at + length])
        at += length
        if body[at : at + 2] != BREAK:
            return None
        at += 2


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head.encode() + BREAK + block


def page_records(page_id: int, url: str | None, moment: str, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page, each without the two line breaks that end it."""
    name = f"<urn:page:{page_id}>"
    common = [("WARC-Date", moment), ("WARC-Payload-Digest", f"sha1:{digest(payload)}")]
    if url is not None:
        common.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    kind = "application/http;msgtype=response"
    if refers_to is not None:
        about = [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *common, *about, ("Content-Type", kind)], HTTP_HEAD)
        return
    message = HTTP_HEAD + framed(payload)
    starts = range(0, len(message), SEGMENT_BYTES)
    for number, at in enumerate(starts, 1):
        block = message[at : at + SEGMENT_BYTES]
        if number == 1:
            headers = [("WARC-Type", "response"), ("WARC-Record-ID", name), *common, ("Content-Type", kind)]
        else:
            headers = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{page_id}:{number}>"), *common]
            headers.append(("WARC-Segment-Origin-ID", name))
        if len(starts) > 1:
            headers.append(("WARC-Segment-Number", str(number)))
        if number == len(starts) > 1:
            headers.append(("WARC-Segment-Total-Length", str(len(message))))
        yield _record(headers, block)


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", moment: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record per page into gzipped WARC files in the new ``folder``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads the one with the largest key is the response, the others revisit it.
    """
    named = pages.select(
        F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumn("_digest", F.sha1("html"))
    shared = named.groupBy("_digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1")

    def written(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, link, text, response = (column[row].as_py() for column in batch.columns)
                other = response if response != page_id else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(page_records(page_id, link, moment, text.encode(), other)), pa.binary())], ["record"]
                )

    joined = named.join(shared, "_digest", "left").select("page_id", "url", "html", "response")
    records = joined.mapInArrow(written, "record binary").select(F.col("record").cast("string").alias("value"))
    # the writer puts the end of a record after each value and copies the bytes of a string as they are
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


class _Unpacked:
    """Reads a gzipped file piece by piece, so that one record is held at a time."""

    def __init__(self, data: memoryview):
        self.data, self.at, self.ready = data, 0, bytearray()
        self.stream = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.at >= len(self.data):
            return False
        piece = self.data[self.at : self.at + (1 << 18)]
        self.at += len(piece)
        self.ready += self.stream.decompress(piece)
        while self.stream.unused_data:
            rest = self.stream.unused_data
            self.stream = zlib.decompressobj(31)
            self.ready += self.stream.decompress(rest)
        return True

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (end := self.ready.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.ready)
            if not self._more():
                return b""
        return self.take(end + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def _page(value: str | None) -> int | None:
    return int(value.split(":")[2].rstrip(">")) if value else None


def _parsed(file: memoryview) -> Iterator[tuple]:
    """Rows of RECORD_SCHEMA; ``segment`` is null for a record that is whole."""
    source = _Unpacked(file)
    while head := source.until(b"\r\n\r\n"):
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        block = source.take(int(fields["Content-Length"]))
        source.take(len(RECORD_END))
        number, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
        yield (
            _page(fields.get("WARC-Segment-Origin-ID") or fields["WARC-Record-ID"]),
            fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            int(number) if number else None,
            int(total) if total else None,
            block,
        )


def _payload(message: bytes) -> bytes | None:
    head, found, body = message.partition(b"\r\n\r\n")
    if not found:
        return None
    return unframed(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


_PAYLOADS = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("complete", pa.bool_())]
)
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())]
)


def _finished(page: int, payload: bytes | None, stated: str) -> tuple:
    found = digest(payload) if payload is not None else None
    return page, "response", None, payload, found, found is not None and found == stated


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (page_id, record_type, refers_to, payload, payload_digest, complete) of all pages in ``folder``.

    ``complete`` is false, and the payload null, if a segment is missing, if the
    lengths do not add up or if the framing is broken; it is also false if the
    payload does not have the stated digest.  A revisit has no payload of its own.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def whole(batches):
        for batch in batches:
            for file in batch.column(0):
                for page, kind, refers, stated, segment, _, block in _parsed(memoryview(file.as_buffer())):
                    if kind == "revisit":
                        yield _batch([(page, kind, refers, None, stated, True)], _PAYLOADS)
                    elif segment is None:
                        yield _batch([_finished(page, _payload(block), stated)], _PAYLOADS)

    def segments(batches):
        for batch in batches:
            for file in batch.column(0):
                for row in _parsed(memoryview(file.as_buffer())):
                    if row[4] is not None:
                        yield _batch([row], _RECORDS)

    def joined(batches):
        for batch in batches:
            for page, stated, parts in zip(*batch.columns, strict=True):
                found = parts.as_py()
                message = b"".join(p["block"] for p in found)
                right = [p["segment"] for p in found] == list(range(1, len(found) + 1)) and found[-1]["total_length"] == len(message)
                yield _batch([_finished(page.as_py(), _payload(message) if right else None, stated.as_py())], _PAYLOADS)

    pieces = (
        files.mapInArrow(segments, RECORD_SCHEMA)
        .groupBy("page_id")
        .agg(F.max("payload_digest").alias("stated"), F.array_sort(F.collect_list(F.struct("segment", "total_length", "block"))).alias("parts"))
    )
    return files.mapInArrow(whole, PAYLOAD_SCHEMA).union(pieces.mapInArrow(joined, PAYLOAD_SCHEMA))
