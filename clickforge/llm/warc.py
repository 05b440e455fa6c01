"""WARC archives without repeated payloads.

Pages meet the smallest id of their payload digest; that page is written as a response, the
others as revisit records that name it and carry headers only. Archives are gzip files of
WARC 1.1 records, written by Spark's text writer, so they are complete or absent after a lost
executor and can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as Spark's conv() writes them, and as RFC 4648 does.
DIGITS, RFC_4648 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 10_000


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers give it: five hex digits make four of base 32."""
    sha = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), DIGITS, RFC_4648)


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``; null html counts as empty) with the decision for each record.

    Of payloads that are equal and have ``least_bytes`` or more, the page with the smallest id is
    the response and the others refer to it. Rows that repeat this id are responses too, as are
    pages without an id.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    later = (F.col("page_id") != F.col("first")) & (F.col("payload_bytes") >= least_bytes)
    return (rows.join(firsts, "digest")
            .withColumn("refers_to", F.when(later, F.col("first"))).drop("first"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record for each page under ``path``; ``date`` (now by default) goes to all headers."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", urn(F.col("page_id"))), named("WARC-Date", F.lit(stamp)),
        named("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(named("WARC-Refers-To", urn(F.col("refers_to"))), named("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        named("Content-Type", F.lit("application/http;msgtype=response")),
        named("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")), F.lit("\r\n"))
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))  # the writer adds the last \n
    (archive_records(pages, least_bytes).select(record.alias("value")).write
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def _records(archive: bytes) -> Iterator[tuple]:
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive))
    number = lambda urn: int(urn[len("<urn:page:"):-1] or -1)
    while stream.readline():  # the version line
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        http = _headers(block)
        payload = block.read()
        revisit = head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if not revisit:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        page = head["warc-record-id"]
        yield (None if page == "<urn:page:>" else number(page), int(http["content-length"]) if revisit else len(payload), digest,
               head["warc-type"], number(head["warc-refers-to"]) if revisit else None)


def read_archives(spark, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest of a response are taken from its stored payload, those of a revisit from its headers.
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                columns = list(zip(*_records(archive.as_py()))) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=[x.split()[0] for x in schema.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, schema)
