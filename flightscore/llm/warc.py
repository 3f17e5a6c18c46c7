"""Write web pages to WARC archives and read archives back.

Long records are written in segments: the first carries the record's own type, the others
are `continuation` records that name its id. Reading gathers the segments by that id, orders
them by number, checks the total length and only then decodes the HTTP message. Pages with
equal payloads are stored once; the others are `revisit` records that name the payload's
digest.

Archives are written and read by Spark's own file sources, so any store Spark knows will do.
Every record is a gzip member of its own, so readers can start at any record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Bytes of a record's block in one segment, and records of one archive file.
SEGMENT = 1 << 14
FILE_RECORDS = 1000
CHUNK = 1 << 14
#: Bytes that one gzip member holds at most. As it is below 2**24, the last byte of a member,
#: the highest of its length, is always zero.
MEMBER = 1 << 23
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENTS = "record_id string, segment int, total long, type string, page_id long, url string, digest string, block binary"
RECORD = "struct<payload:binary,digest:string,complete:boolean>"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunks; extensions after a size and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        out.append(part)
        at = end + 4 + size


def http_payload(message: bytes) -> bytes:
    head, _, body = message.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def records_of(page_id: int | None, url: str | None, html: str | None, revisit: bool, date: str) -> Iterator[bytes]:
    """The WARC records of one page."""
    payload = (html or "").encode("utf-8", "replace")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = http + (b"" if revisit else chunked(payload))
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    first = f"<urn:uuid:{uuid.uuid4()}>"
    for n, part in enumerate(parts, 1):
        fields = {"WARC-Type": "continuation" if n > 1 else "revisit" if revisit else "response",
                  "WARC-Record-ID": first if n == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                  "WARC-Date": date,
                  "WARC-Target-URI": "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url or ""),
                  "Content-Type": "application/http; msgtype=response"}
        if n == 1:
            fields |= {"X-Page-ID": "" if page_id is None else str(page_id), "WARC-Payload-Digest": "sha1:" + digest_of(payload)}
            fields |= {"WARC-Profile": PROFILE} if revisit else {}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = str(n)
            fields |= {"WARC-Segment-Origin-ID": first} if n > 1 else {}
            fields |= {"WARC-Segment-Total-Length": str(len(block))} if n == len(parts) else {}
        fields["Content-Length"] = str(len(part))
        yield b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "replace") + b"\r\n" + part + b"\r\n\r\n"


def gzipped(record: bytes) -> bytes:
    return b"".join(gzip.compress(record[i:i + MEMBER], 5, mtime=0) for i in range(0, len(record), MEMBER))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archive `pages` (page_id, url, html) as gzipped WARC files in `folder`.

    Among pages with equal payloads of at least `min_revisit_bytes`, the one with the largest
    page_id is a response and the others revisit it. Null html is an empty payload. Rows that
    repeat a page_id and its payload are archived alike; a null page_id counts as smallest.
    The records' date is the moment of this call.
    """
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("same"))
    shared = (pages.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(F.col("same").alias("_same"))
              .agg(F.max("page_id").alias("top"), F.count("*").alias("n")).filter("n > 1 and top is not null"))
    marked = pages.join(shared, F.col("same") == F.col("_same"), "left").select(
        "page_id", "url", "html", F.coalesce(F.coalesce("page_id", F.col("top") - 1) < F.col("top"), F.lit(False)).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                # The writer ends each record with the zero byte that is left out here.
                records = [gzipped(r)[:-1] for r in records_of(*[c[row].as_py() for c in batch.columns], date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (marked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file, gzipped or not."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: page_id, url, record_type, payload, payload_digest, complete.

    Segments of a record may lie in different files and in any order. `complete` is false,
    and the payload null, if a segment is missing, the total length differs, the framing is
    broken or the digest does not match. Revisits have no payload of their own. Blocks are
    deflated on their way to the other segments of their record.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for f, block in parse_archive(content.as_py()):
                    if f["warc-type"] in ("response", "revisit", "continuation"):
                        row = (f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 1)),
                               int(f.get("warc-segment-total-length", 0 if "warc-segment-number" in f else len(block))),
                               f["warc-type"], int(f["x-page-id"]) if f.get("x-page-id") else None,
                               f.get("warc-target-uri"), f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                               zlib.compress(block, 1))
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (
                            pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()))],
                            [c.split()[0] for c in SEGMENTS.split(", ")])

    @arrow_udf(RECORD)
    def join(blocks: pa.Array, numbers: pa.Array, total: pa.Array, kind: pa.Array, digest: pa.Array) -> pa.Array:
        out = []
        for parts, order, length, k, stated in zip(blocks, numbers, total, kind, digest):
            message, payload = b"".join(map(zlib.decompress, parts.as_py())), None
            complete = order.as_py() == [*range(1, len(order) + 1)] and len(message) == length.as_py()
            if complete and k.as_py() == "response":
                try:
                    payload = http_payload(message)
                except ValueError:
                    complete = False
                if complete and stated.as_py() not in (None, digest_of(payload)):
                    complete, payload = False, None
            out.append({"payload": payload, "digest": stated.as_py() if payload is None else digest_of(payload), "complete": complete})
        return pa.array(out, pa.struct([("payload", pa.binary()), ("digest", pa.string()), ("complete", pa.bool_())]))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    own = lambda c: F.max(F.when(F.col("type") != "continuation", F.col(c))).alias(c)
    gathered = (files.mapInArrow(parse, SEGMENTS).groupBy("record_id")
                .agg(own("type"), own("page_id"), own("url"), own("digest"), F.max("total").alias("total"),
                     F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    return (gathered.withColumn("r", join(F.col("parts.block"), F.col("parts.segment"), F.col("total"), F.col("type"), F.col("digest")))
            .select("page_id", "url", F.col("type").alias("record_type"), F.col("r.payload").alias("payload"),
                    F.col("r.digest").alias("payload_digest"), F.col("r.complete").alias("complete")))


def resolve_revisits(light: DataFrame) -> DataFrame:
    """Point revisits at the response that holds their payload.

    `light` has page_id, payload_bytes, payload_digest and record_type of all records and is
    read twice. Adds refers_to, the response's page_id, and gives revisits its payload_bytes.
    """
    held = light.filter("record_type = 'response'").groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.max("page_id").alias("_page"), F.max("payload_bytes").alias("_bytes"))
    revisit = F.col("record_type") == "revisit"
    return light.join(held, F.col("payload_digest") == F.col("_digest"), "left").select(
        "page_id", F.when(revisit, F.col("_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", F.when(revisit, F.col("_page")).alias("refers_to"))
