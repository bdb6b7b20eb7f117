"""Web pages as WARC archives, and back.

A page is a record with an HTTP response in chunked framing. One that is too
long for a record goes on in continuation records, which readers put
together again by origin and segment number. A page whose content another one
already has becomes a short revisit record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
RECORDS_PER_FILE = 2048
# Two line ends close a record; the text writer puts them between rows.
RECORD_END = "\r\n\r\n"
_FIELDS = "id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def chunked(payload: bytes) -> bytes:
    """HTTP's chunked transfer framing: the size of each chunk in hexadecimal digits, then the chunk."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload in chunked framing; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if at > len(body):
            raise ValueError("a chunk is longer than the record")
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _records(segment_bytes: int, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, payload, digest, first in zip(*batch.columns, strict=True):
                page, payload, first = page.as_py(), payload.as_py(), first.as_py()
                url = url.as_py() and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url.as_py())
                own = f"urn:page:{page}" if page is not None else f"urn:uuid:{uuid.uuid4()}"
                http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                fields = {"WARC-Type": "response", "WARC-Date": date, "WARC-Record-ID": f"<{own}>", "WARC-Target-URI": url}
                fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                fields["Content-Type"] = "application/http; msgtype=response"
                if first is not None and first != page:
                    fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
                    rows.append(_record(fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()))
                    continue
                block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
                if len(block) <= segment_bytes:
                    rows.append(_record(fields, block))
                    continue
                # Rows that repeat a page each have segments of their own.
                origin = f"<{own}/{uuid.uuid4().hex}>" if page is not None else f"<{own}>"
                fields |= {"WARC-Record-ID": origin, "WARC-Segment-Number": 1}
                for number, at in enumerate(range(0, len(block), segment_bytes), 1):
                    if number > 1:
                        fields = {"WARC-Type": "continuation", "WARC-Date": date, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number}
                        fields["WARC-Segment-Total-Length"] = len(block) if at + segment_bytes >= len(block) else None
                    rows.append(_record(fields, block[at : at + segment_bytes]))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    return records


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", *, least_revisit: int = 0, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write every page to gzipped WARC files in a new ``folder``.

    Of pages with equal content of at least ``least_revisit`` bytes, the one with
    the smallest id is a response and the others are revisits of it. A null page
    is empty. Rows that repeat an id are written each time. A page without id has a
    generated record id, and no other page is a revisit of it.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = pages.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    marked = pages.join(shared.where("copies > 1").select("digest", "first"), "digest", "left").select("id", "url", "payload", "digest", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = marked.mapInArrow(_records(segment_bytes, date), "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("no WARC record starts here")
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> dict:
    name = lambda field: (found := re.fullmatch(r"<urn:page:([^/>]*).*>", field or "")) and found[1]
    head, _, body = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
    payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else None
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {
        "id": name(fields["warc-record-id"]), "record_type": fields["warc-type"], "refers_to": name(fields.get("warc-refers-to")),
        "payload_digest": digest, "payload_bytes": len(payload) if payload is not None else int(size[1]), "payload": payload,
    }


_PAGE = pa.schema([("id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])


def _read(segments: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    number = fields.get("warc-segment-number")
                    if segments and number:
                        origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                        total = fields.get("warc-segment-total-length")
                        rows.append({"origin": origin, "number": int(number), "total": total and int(total), "digest": fields.get("warc-payload-digest"), "block": block})
                    elif not segments and not number:
                        rows.append(_page(fields, block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, _SEGMENT if segments else _PAGE)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT if segments else _PAGE)

    return read


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for origin, segments in zip(*batch.columns, strict=True):
            origin, segments = origin.as_py(), segments.as_py()
            block = b"".join(x["block"] for x in segments)
            if [x["number"] for x in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block):
                raise ValueError(f"segments of {origin} are missing")
            fields = {"warc-record-id": origin, "warc-type": "response", "warc-payload-digest": segments[0]["digest"]}
            yield pa.RecordBatch.from_pylist([_page(fields, block)], _PAGE)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages in the gzipped WARC files of ``folder``.

    Returns ``id`` (null for a page without) and ``refers_to`` (the page that a revisit repeats) as text,
    ``record_type``, ``payload_digest`` (base32 SHA-1), ``payload_bytes`` and
    ``payload`` (null for a revisit). A record that is cut short, lacks a segment
    or doesn't match its digest is an error. A folder without pages gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    whole = files.mapInArrow(_read(False), _FIELDS)
    segments = files.mapInArrow(_read(True), "origin string, number long, total long, digest string, block binary")
    together = segments.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("number", "total", "digest", "block"))).alias("segments"))
    return whole.unionByName(together.mapInArrow(_reassembled, _FIELDS))
