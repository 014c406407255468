"""WARC archives in which equal payloads are stored once.

Headers are grouped by payload digest. The record with the smallest page_id keeps its payload
as a response, the others become revisit records that refer to it. Records get fresh headers.
Spark writes the archives as WARC 1.1 files, each record a gzip member of its own, and reads them back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

FILE_BYTES = 64 << 20  # payload aimed at per file
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def base32_sha1(data: F.Column) -> F.Column:
    """SHA-1 in upper-case base32, the form used in WARC digests."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, captured_at: str, *headers: F.Column) -> F.Column:
    """A record without its end mark. The HTTP header is the block's start and counts in its length."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(RECORD_END))
    body = F.col("html") if kind == "response" else F.lit("")
    # Control characters and spaces would end or split the header line.
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {captured_at}\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), *headers,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(RECORD_END), http, body)


@F.arrow_udf(BinaryType())
def _members(records: pa.Array) -> pa.Array:
    """Each record with its end mark as a gzip member, but for the last byte, which is always zero.

    A member ends with the record's length, highest byte last. That byte is zero below 16 MiB; longer records are
    followed by an empty member, whose length is zero.
    """
    def of(record: pa.Scalar) -> bytes:
        member = gzip.compress(record.as_py().encode() + RECORD_END.encode(), 6, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array(map(of, records), pa.binary())


def write_archives(pages: DataFrame, path: str, captured_at: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    ``captured_at`` is the records' UTC time, e.g. ``2026-07-01T00:00:00Z``. Payloads below
    ``min_bytes`` are always stored. NULL html is an empty payload. A page without page_id is stored as a response; rows
    that repeat the first page_id of a payload are responses, too. A reader can start at any record, as each is compressed alone.
    Spark gives the files the ending ``.txt``; tools that go by the name want ``.warc.gz``.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("bytes", F.octet_length("html")).withColumn("digest", base32_sha1(F.col("html")))
    headers = pages.drop("html").checkpoint()
    files = max(1, math.ceil((headers.agg(F.sum("bytes")).first()[0] or 0) / file_bytes))
    shared = headers.filter(F.col("bytes") >= min_bytes)
    # Digests of one page alone can't have revisits.
    first = shared.groupBy("digest", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = first.filter("n > 1").drop("n").checkpoint()
    revisits = shared.join(first, ["digest", "bytes"]).filter("page_id <> first").checkpoint()
    # Both sides are dealt alike, so payloads are shuffled once, straight into their files. An anti join would
    # be moved below the repartitioning and shuffle them twice.
    key = ["page_id", "digest"]
    seen = revisits.select(*key, "first").repartition(files, *key)
    stored = pages.repartition(files, *key).join(seen, key, "left").filter("first is null")
    refers = F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))
    records = stored.select(_record("response", captured_at).alias("value")).union(
        revisits.select(_record("revisit", captured_at, refers).alias("value")))
    # The text writer puts bytes out as they are, and its line separator is each member's last byte.
    records.select(_members("value").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def parsed(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed WARC stream."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, archive.read(int(fields["Content-Length"]))
        archive.read(len(RECORD_END))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda x: int(x[len("<urn:page:"):-1]) if x and x != "<urn:page:>" else None
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in parsed(io.BufferedReader(gzip.open(io.BytesIO(content.as_buffer())))):
                payload, kind = block.partition(b"\r\n\r\n")[2], fields["WARC-Type"]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else fields["WARC-Payload-Digest"][5:]
                rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, page(fields.get("WARC-Refers-To")),
                             len(payload) if kind == "response" else None, digest))
            if rows:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; revisits get the length of the payload they refer to.

    Lengths and digests of responses are taken from the payloads themselves.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_rows, RECORDS).checkpoint()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    sizes = records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes")).checkpoint()
    found = revisits.join(sizes, ["refers_to", "payload_digest"], "left")
    return records.filter("record_type = 'response'").unionByName(found)
