"""WARC archives of web pages: segmented records, revisits of equal payloads, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from collections.abc import Iterator
from io import BytesIO
from itertools import islice
from uuid import UUID, uuid5

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.common import cut_lineage

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Records per archive file. With the segments' size this bounds a file, which one task reads as a whole.
FILE_RECORDS = 4096
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: Longest block of one record; the rest of a response follows in continuation records.
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
NAMES = UUID("6f0a5b0e-6f3c-5d0e-9d3f-2f6d5b1f5a11")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload in chunks of ``size`` bytes."""
    parts = (payload[at : at + size] for at in range(0, len(payload), size))
    return b"".join([*(b"%x\r\n%b\r\n" % (len(part), part) for part in parts), b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload inside chunk framing; raises ValueError where a chunk is cut short or malformed."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        start = line + 2
        if size == 0:
            return b"".join(out)
        if body[start + size : start + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[start : start + size])
        at = start + size + 2


def record_id(page: object, digest: str, segment: int = 1) -> str:
    return f"<urn:uuid:{uuid5(NAMES, f'{page}/{digest}/{segment}')}>"


def _record(kind: str, of: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": of, **fields, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return VERSION + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block


def page_records(
    page: object, url: str | None, payload: bytes, refers_to: object, date: str, size: int = SEGMENT_BYTES
) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and as many continuations as its length asks for."""
    digest = payload_digest(payload)
    uri = "".join(c for c in url or f"urn:page:{page}" if c not in "\r\n")
    known = {"WARC-Target-URI": uri, "WARC-Date": date, "X-Page-ID": page}
    http = {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        revisit = {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(refers_to, digest), "X-Refers-To-Page": refers_to,
            "X-Payload-Length": len(payload),
        }
        yield _record("revisit", record_id(page, digest), {**known, **revisit, **http}, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    cuts = range(0, len(block), size)
    for segment, at in enumerate(cuts, 1):
        part, of = block[at : at + size], record_id(page, digest, segment)
        if segment == 1:
            number = {"WARC-Segment-Number": 1} if len(cuts) > 1 else {}
            yield _record("response", of, {**known, **http, **number}, part)
        else:
            last = {"WARC-Segment-Total-Length": len(block)} if segment == len(cuts) else {}
            origin = {"WARC-Segment-Origin-ID": record_id(page, digest), "WARC-Segment-Number": segment}
            yield _record("continuation", of, {**known, **origin, **last}, part)


def write_archives(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write every page's HTML (NULL: empty) as UTF-8 payload of WARC records in ``folder``, replacing what it holds.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is
    the response and the others revisit it. Only ids and digests are grouped for that, so a
    payload that very many pages share is never gathered in one place.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    digests = source.where(F.octet_length("html") >= least_bytes).select("id", F.sha1("html").alias("sha1"))
    latest = cut_lineage(digests.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = cut_lineage(digests.join(latest, "sha1").where("id <> refers_to").select("id", "sha1", "refers_to"))
    marked = source.withColumn("sha1", F.sha1("html")).join(revisits.distinct(), ["id", "sha1"], "left")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                yield pd.DataFrame({"record": [
                    r
                    for page, address, payload, target in zip(part["id"], part["url"], part["html"], part["refers_to"])
                    for r in page_records(
                        page, address, payload.encode("utf-8", "surrogatepass"), target or None, date, segment_bytes)
                ]})

    rows = marked.select(F.col("id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    made = rows.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    writer = made.write.mode("overwrite").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip")
    writer.option("lineSep", RECORD_END).text(folder)


#: Header line of an HTTP response whose body comes in chunks.
CHUNKED = re.compile(rb"^transfer-encoding\s*:.*\bchunked\b", re.I | re.M)
#: Record types that hold pages or parts of them; others, such as requests and notes on the crawl, are passed over.
PAGE_TYPES = {"response", "revisit", "resource", "continuation"}


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a gzip archive; raises ValueError where one is malformed or cut short."""
    with gzip.open(BytesIO(content)) as archive:
        while line := archive.readline():
            if line == b"\r\n":
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("an archive record does not start with its version")
            fields = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
                fields[name.strip().lower()] = value.strip()
            block = archive.read(size := int(fields["content-length"]))
            if len(block) < size:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
            yield fields, block


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """Output row of a revisit or of a complete response block.

    Archives of other writers name pages by their address and may leave out digests and lengths.
    """
    page, kind = fields.get("x-page-id", fields.get("warc-target-uri")), fields["warc-type"]
    method, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if kind == "revisit":
        length = fields.get("x-payload-length")
        target = fields.get("x-refers-to-page", fields.get("warc-refers-to-target-uri", fields.get("warc-refers-to")))
        return page, length and int(length), digest or None, kind, target, None
    head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    payload = unchunked(body) if CHUNKED.search(head) else body
    own = payload_digest(payload)
    # some writers take the digest before they undo the chunks
    if method.lower() == "sha1" and digest not in (own, payload_digest(body)):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
    return page, len(payload), own, kind, None, payload


PAGE_COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
PAGE_SCHEMA = (
    "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page, with the payload of responses; ids are text. Archives must be gzip files.

    Records that came in one piece are decoded where they are read. Continuation records are
    grouped with their response by its record id, put in order of their segment
    numbers, checked for gaps and for the total length, and then decoded. A broken record fails the read.
    Archives of other writers are read as well; their pages go by their address instead of an id.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def found(batches: Iterator[pd.DataFrame], in_parts: bool) -> Iterator[list[tuple[dict[str, str], bytes]]]:
        for batch in batches:
            for content in batch["content"]:
                own = (
                    r for r in archive_records(content)
                    if r[0]["warc-type"] in PAGE_TYPES and ("warc-segment-number" in r[0]) == in_parts)
                while some := list(islice(own, 200)):
                    yield some

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in found(batches, in_parts=False):
            yield pd.DataFrame([_page(*r) for r in some], columns=PAGE_COLUMNS)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in found(batches, in_parts=True):
            rows = [(f.get("warc-segment-origin-id", f["warc-record-id"]), json.dumps(f), block) for f, block in some]
            yield pd.DataFrame(rows, columns=["origin", "fields", "block"])

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        parts = {int(f["warc-segment-number"]): (f, block) for f, block in zip(map(json.loads, group["fields"]), group["block"])}
        block = b"".join(parts[i][1] for i in sorted(parts))
        total = parts[max(parts)][0].get("warc-segment-total-length")
        if sorted(parts) != list(range(1, len(parts) + 1)) or total is None or int(total) != len(block):
            raise ValueError(f"segments of {group['origin'].iloc[0]} are missing")
        return pd.DataFrame([_page(parts[1][0], block)], columns=PAGE_COLUMNS)

    single = files.mapInPandas(whole, PAGE_SCHEMA)
    cut = files.mapInPandas(segments, "origin string, fields string, block binary")
    return single.unionAll(cut.groupBy("origin").applyInPandas(joined, PAGE_SCHEMA))


def archive_round_trip(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Archive pages in ``folder`` and report per page what the archives hold of it.

    Equal rows are archived as equal records and reported once.
    """
    write_archives(pages, folder, date, id_col, **columns)
    kind = pages.schema[id_col].dataType
    return read_archives(pages.sparkSession, folder).select(
        F.col("page_id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to")).distinct()
