"""Web archives: writing captures as WARC records and reading them back.

A capture is a request, a response (or a revisit, when another capture holds the
same payload) and a metadata record. The response is the main record; the other
two name it in WARC-Concurrent-To, which is how captures are put together again.

Archives are written by Spark's text writer with the record end as line
separator, so they land wherever Spark can write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .text import text_of

#: Bytes of pages in one archive file, which is read by one task. Only a larger page makes a larger file.
FILE_BYTES = 64 << 20

#: Pages up to this size share archives, then those up to 16 times as much, and so on.
SMALL_PAGE = 32 << 10

#: Payload bytes that a task hands to Spark at once when it reads archives.
_BATCH_BYTES = 8 << 20

_END = "\r\n"

RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
          "payload_digest string, payload_bytes long, payload binary")


def _digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: Column, block: Column, **headers: Column) -> Column:
    """One WARC record. Null headers are left out; the record end comes from the writer."""
    content = "application/warc-fields" if kind == "metadata" else f"application/http; msgtype={'request' if kind == 'request' else 'response'}"
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             F.lit(f"Content-Type: {content}")]
    lines += [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_END, *lines), F.lit(2 * _END), block)


def write_captures(pages: DataFrame, path: str, min_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one capture per row of (page_id, url, html) to archives under ``path``.

    A null html is an empty payload. Of equal payloads of at least ``min_bytes``
    bytes the one with the largest page_id is stored, and the others revisit it.
    Line breaks in an address are dropped, as a header ends with its line. Rows that
    repeat a page_id are captures with the same record id. ``date`` is the time of the
    captures, now by default. Pages of similar size share archives, so that a bound on
    their number bounds the bytes of a file.
    """
    written = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.pandas_udf(lambda texts: texts.map(lambda x: _digest(x.encode())), "string")
    rows = pages.select("page_id", F.regexp_replace(text_of("url"), "[\\r\\n]+", "").alias("url"), text_of("html").alias("html"))
    rows = rows.withColumn("digest", digest("html"))
    # Written, so that Spark can split the rows of a payload that very many pages share.
    stored = materialize(rows.where(F.octet_length("html") >= min_bytes).groupBy(F.col("digest").alias("same"))
                         .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored, F.col("digest") == F.col("same"), "left")

    capture = lambda page_id: F.concat(F.lit("urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")))
    main, again = capture(F.col("page_id")), F.col("stored_id") != F.col("page_id")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(2 * _END))
    when = {"Date": F.lit(written)}
    about = when | {"Target_URI": F.col("url"), "Payload_Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    response = _record("response", main, F.concat(http, F.col("html")), **about)
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = _record("revisit", main, http, Refers_To=F.concat(F.lit("<"), capture(F.col("stored_id")), F.lit(">")),
                      Profile=profile, **about)
    beside = when | {"Concurrent_To": F.concat(F.lit("<"), main, F.lit(">")), "Target_URI": F.col("url")}
    request = _record("request", F.concat(main, F.lit(":request")),
                      F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{2 * _END}")), **beside)
    metadata = _record("metadata", F.concat(main, F.lit(":metadata")),
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_END)), **beside)
    whole = F.concat_ws(2 * _END, request, F.when(again, revisit).otherwise(response), metadata).alias("value")
    ratio = F.octet_length("html") / SMALL_PAGE
    size = F.when(ratio > 1, F.ceil(F.log(ratio) / math.log(16))).otherwise(0)
    steps = sorted(r[0] for r in pages.select(text_of("html").alias("html")).select(size).distinct().collect()) or [0]
    for step in steps:
        (rows.where(size == step).select(whole).write.option("lineSep", 2 * _END).option("compression", "gzip")
         .option("maxRecordsPerFile", max(1, FILE_BYTES // (SMALL_PAGE * 16 ** step))).text(f"{path}/{step}"))


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive in order, as tuples of RECORD.

    Blocks are taken by their stated length, so a payload may hold anything.
    """
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        first, *lines = archive[at:head_end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {name.lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}
        start, size = head_end + 4, int(head["content-length"])
        block = archive[start:start + size]
        at = start + size + 4
        kind, payload, length = head["warc-type"], None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
        elif kind == "metadata":
            payload = block
        bare = lambda name: head[name].strip("<>") if name in head else None
        yield (bare("warc-record-id"), kind, bare("warc-concurrent-to"), bare("warc-refers-to"), head.get("warc-target-uri"),
               _digest(payload) if kind == "response" else head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               length, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; a response's digest is computed from its payload."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                batch, size = [], 0
                for record in parse_records(gzip.decompress(content)):
                    batch.append(record)
                    size += 1000 + len(record[-1] or b"")
                    if size >= _BATCH_BYTES:
                        yield pd.DataFrame(batch, columns=names)
                        batch, size = [], 0
                if batch:
                    yield pd.DataFrame(batch, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the main record with its request and metadata records.

    Columns: uri, response (the main record), request, metadata. The other two are
    null where an archive has none.
    """
    whole = F.struct(*[F.col(part.split()[0]) for part in RECORD.split(", ")])
    main = records.where("type IN ('response', 'revisit')").select("record_id", "uri", whole.alias("response"))
    beside = lambda kind: records.where(F.col("type") == kind).select(
        F.col("concurrent_to").alias(f"{kind}_of"), whole.alias(kind)).dropDuplicates([f"{kind}_of"])
    joined = main
    for kind in ("request", "metadata"):
        joined = joined.join(beside(kind), F.col("record_id") == F.col(f"{kind}_of"), "left")
    return joined.select("uri", "response", "request", "metadata")


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages to archives and describe every capture as it is read back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    write_captures(pages, path)
    page_of = lambda c: F.regexp_extract(c, r"([^:]*)$", 1).try_cast("long")
    return captures(read_records(pages.sparkSession, path)).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (\S*)", 1).try_cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        page_of("response.refers_to").alias("refers_to"))
