"""Web archives (WARC 1.1) written and read as a table of record chunks.

A payload is never held or moved as one record when it is large: it is written in segments of at most
``SEGMENT`` bytes (the format's own continuation records) and read back as rows of record id and chunk number,
each with the digest of the payload so far, so the last chunk has the digest of all. Archives are plain
gzip files written and read by Spark, in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.stored import stored

SEGMENT = 1 << 20
END = b"\r\n\r\n"


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (UTF-8 bytes, null as empty), its ``sha1`` in hex and ``refers_to``: the
    smallest id with an equal payload, or null for that record itself and for payloads under ``least_bytes``.

    Rows that repeat an id with its payload refer to nothing, as each is that record itself. A null id is never
    referred to; null urls stay null. Other columns are not read."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    first = stored(rows.filter(large).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("sha1").alias("_sha1"), "first_id"), "equal-payloads")
    met = rows.join(first, F.col("sha1") == F.col("_sha1"), "left")
    return met.select("page_id", "url", "payload", "sha1", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _record(kind: str, headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers), f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + END + block


def record(page_id, url: str | None, refers_to, sha1: str, size: int, number: int, part: bytes, date: str, segment: int = SEGMENT) -> bytes:
    """The record of segment ``number`` (from 0) of a page's payload, which has ``size`` bytes and the digest ``sha1``,
    without the blank lines that end it."""
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if number:
        own = [("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}:{number + 1}>"), ("WARC-Date", date), ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", number + 1)]
        if (number + 1) * segment >= size:
            own.append(("WARC-Segment-Total-Length", len(http) + size))
        return _record("continuation", own, part)
    about = [("WARC-Record-ID", name), ("WARC-Date", date), ("WARC-Target-URI", quote(url or "about:blank", safe="/:?#[]@!$&'()*+,;=%~"))]
    about += [("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", "sha1:" + base32_sha1(bytes.fromhex(sha1)))]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return _record("revisit", [*about, ("WARC-Profile", profile), ("WARC-Refers-To", f"<urn:page:{refers_to}>")], http)
    return _record("response", about + [("WARC-Segment-Number", 1)] * (size > segment), http + part)


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Write rows of ``with_revisits`` as gzipped archives, one file per task, under the new folder ``path``.

    Spark cuts payloads into segments, so a record is written from one segment and the digest that is known already."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in zip(*b.columns):
                yield pa.RecordBatch.from_arrays([pa.array([record(*(v.as_py() for v in row), date, segment)], pa.binary())], names=["value"])

    size = F.octet_length("payload")
    written = F.when(F.col("refers_to").isNull(), size).otherwise(0)  # a revisit has no payload of its own
    last = F.greatest(F.ceil(written / segment).cast("int") - 1, F.lit(0))
    numbered = pages.select("page_id", "url", "refers_to", "sha1", size.alias("size"), "payload", F.explode(F.sequence(F.lit(0), last)).alias("number"))
    parts = numbered.select("page_id", "url", "refers_to", "sha1", "size", "number", F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("number") * segment + 1, F.lit(segment))).alias("part"))
    parts.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


@dataclass
class ArchiveReader:
    """Reads an archive line by line and gives rows of payload chunks as they fill."""

    chunk: int
    with_data: bool
    head: dict[bytes, bytes] | None = None  # WARC headers of the current record, while they are read
    http: dict[bytes, bytes] | None = None
    left: int = 0  # bytes of the block still to come
    record: dict = field(default_factory=dict)
    rows: list[tuple] = field(default_factory=list)

    def line(self, line: bytes) -> None:
        """Take the next line, with its line end."""
        if self.left:
            block = line[: self.left]
            self.left -= len(block)
            self._block(block)
            if not self.left:
                self._end()
        elif self.head is None:
            if line.startswith(b"WARC/"):
                self.head = {}
        elif line.strip():
            name, _, value = line.partition(b":")
            self.head[name.strip().lower()] = value.strip()
        else:
            self._begin()

    def _begin(self) -> None:
        head, self.left = self.head, int(self.head.get(b"content-length", 0))
        kind = head.get(b"warc-type", b"").decode()
        if kind != "continuation":
            self.flush()
            refers = head.get(b"warc-refers-to", b"").decode()
            digest = head.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")
            self.record = {"id": head.get(b"warc-record-id", b"").decode(), "kind": kind, "refers": refers or None, "digest": digest, "sha1": hashlib.sha1(), "size": 0, "chunk": 0, "data": bytearray()}
            self.http = {} if head.get(b"content-type", b"").startswith(b"application/http") else None
        if not self.left:
            self._end()

    def _block(self, block: bytes) -> None:
        if self.http is not None:
            if block.strip():
                name, _, value = block.partition(b":")
                self.http[name.strip().lower()] = value.strip()
            else:
                self.record["told"] = int(self.http.get(b"content-length", 0))
                self.http = None
            return
        r = self.record
        r["sha1"].update(block)
        r["size"] += len(block)
        r["data"] += block
        while len(r["data"]) > self.chunk:
            self._chunk(bytes(r["data"][: self.chunk]), last=False)
            del r["data"][: self.chunk]

    def _chunk(self, data: bytes, last: bool) -> None:
        r = self.record
        revisit = r["kind"] == "revisit"
        size, digest = (r.get("told", 0), r["digest"]) if revisit else (r["size"], base32_sha1(r["sha1"].digest()))
        self.rows.append((r["id"], r["chunk"], data if self.with_data else None, size, digest, last, r["kind"], r["refers"]))
        r["chunk"] += 1

    def _end(self) -> None:
        self.head = None

    def flush(self) -> None:
        """End the record read so far; continuations belong to it, so only the next record or the end tells."""
        if self.record:
            self._chunk(bytes(self.record["data"]), last=True)
            self.record = {}


CHUNKS = "record_id string, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean, record_type string, refers_to string"


def read_archives(spark: SparkSession, path: str, chunk: int = SEGMENT, with_data: bool = True) -> DataFrame:
    """The payloads of all records as rows of at most ``chunk`` bytes: ``record_id``, ``chunk`` (from 0), ``data``
    (null unless ``with_data``), size and base-32 SHA-1 of the payload up to here, whether it is the ``last``
    chunk, ``record_type`` and ``refers_to``. A revisit has one chunk, with the size and digest it names."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    types = [pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(chunk, with_data)

        def out():
            columns = list(zip(*reader.rows)) or [()] * len(names)
            reader.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for b in batches:
            for line in b.column(0).to_pylist():
                reader.line(line + b"\n")
                if len(reader.rows) >= (16 if with_data else 4096):
                    yield out()
        reader.flush()
        yield out()

    # A gzip file is read whole by one task, in order.
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)
