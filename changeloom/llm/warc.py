"""WARC archives of web pages, written and read with Spark.

Writing: one record per page. Of pages with equal payloads the one with the
smallest id is a ``response``; the others are ``revisit`` records that name it
and carry no payload.

Reading: the marker that starts a record can also stand inside a payload. So
every marker is only a candidate, with the offset at which the record after it
would start. Pointer jumping from the start of the file follows these offsets
and keeps the candidates that the chain of true record boundaries reaches.

Defined results for odd input: a NULL page is an empty payload, a NULL address
is left out of the record, and line ends inside an address are removed. Pages
that share an id are written one by one; those without one are responses.
Records of all types are read. The payload is what follows the HTTP head, or
the whole block where there is none; a chunked body is put together. Revisits
have no payload, and their size is the one that the HTTP head gives, if any.
A task holds one packed file and its largest record, however long.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import let, stored, table
from changeloom.session import new_work_dir

RECORD_END = "\r\n\r\n"
MARKER, MARKER_BYTES = re.compile(rb"WARC/1\.[01]\r\n"), 10
LENGTH = re.compile(rb"\r?\nContent-Length:[ \t]*(\d+)[ \t]*\r?\n", re.IGNORECASE)
CHUNKED = re.compile(rb"\nTransfer-Encoding:[^\n]*\bchunked\b", re.IGNORECASE)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
HEAD_END = re.compile(rb"\r?\n\r?\n")
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in an archive file, on average at most, and its most records.
FILE_BYTES, RECORDS_PER_FILE = 1 << 28, 50_000
#: Unpacked bytes that are searched at once, and bytes of payload after which records are passed on.
PIECE = 1 << 24


def base32_sha1(data: Column) -> Column:
    """SHA-1 as WARC writes it: in base 32, letters first."""
    digits = let(F.sha1(data), lambda sha1: F.concat(*(
        F.lpad(F.conv(F.substring(sha1, i + 1, 5), 16, 32), 4, "0") for i in range(0, 40, 5))))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                   date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write gzipped WARC files; payloads of fewer than ``least_bytes`` are never revisits."""
    payload, size = F.coalesce(F.col(payload_col), F.lit("")), F.octet_length("payload")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload").cast("binary")))
    # Copies are found on narrow rows; whole pages are only dealt to files, evenly even if most are copies.
    narrow = stored(rows.select("id", "digest", size.alias("size")), "page-digests")
    first = narrow.groupBy("digest").agg(F.min("id").alias("first"))
    copies = narrow.join(first, "digest").where((F.col("id") != F.col("first")) & (F.col("size") >= least_bytes)).select(
        "id", "digest", "first").distinct()
    files = max((narrow.agg(F.sum("size")).first()[0] or 0) // FILE_BYTES + 1, pages.sparkSession.sparkContext.defaultParallelism)
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                    F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda of: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.col("id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", uri(F.col("first"))), line("WARC-Profile", F.lit(SAME_PAYLOAD))))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    (rows.repartition(files, "id", "digest").join(copies, ["id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def candidates(file: BinaryIO, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, int]:
    """Where records may start, where the record after each would start, and the size of the file."""
    starts, following, data, before = [], [], b"", 0
    while new := file.read(piece):
        data += new
        # A marker at the end of the data may go on in the next piece, and so may a head.
        keep_from = max(len(data) - MARKER_BYTES + 1, 0)
        for found in MARKER.finditer(data):
            head_end = data.find(b"\r\n\r\n", found.start())
            if head_end < 0:
                keep_from = min(keep_from, found.start())
                break
            length = LENGTH.search(data, found.start(), head_end + 2)
            if length:
                starts.append(before + found.start())
                following.append(before + head_end + 4 + int(length[1]) + len(RECORD_END))
            keep_from = max(keep_from, found.end())
        data, before = data[keep_from:], before + keep_from
    return np.array(starts, np.int64), np.array(following, np.int64), before + len(data)


def reachable(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 visits, by doubling the length of the jumps."""
    n = len(starts)
    at = np.minimum(np.searchsorted(starts, following), max(n - 1, 0))
    # Candidate n stands for the end: no record starts where the chain left off.
    jump = np.append(np.where(starts[at] == following, at, n) if n else [], n).astype(np.int64)
    seen = np.append(starts == 0, False)
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        if np.array_equal(more, seen) and (jump == jump[jump]).all():
            return seen[:n]
        seen, jump = more, jump[jump]


def unchunked(body: bytes) -> bytes:
    """The data of a chunked HTTP body; a body that is not in whole chunks stays as it is."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        size = int(chunk[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[chunk.end():chunk.end() + size])
        at = chunk.end() + size + 2
    return body


def _has_digest(data: bytes, digest: str) -> bool:
    """Whether ``data`` has a SHA-1 digest, in base 32 or hexadecimal; other digests are not compared."""
    kind, _, value = digest.rpartition(":")
    found = hashlib.sha1(data)
    return kind.lower() not in ("", "sha1") or value.upper() in (base64.b32encode(found.digest()).decode(), found.hexdigest().upper())


def _record(data: bytes) -> tuple:
    head, _, block = data.removesuffix(RECORD_END.encode()).partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {name.lower(): value.removeprefix(" ") for name, _, value in (x.partition(":") for x in lines)}
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest")
    http, body = b"", block
    if kind in ("response", "revisit", "request") and fields.get("content-type", "application/http").startswith("application/http"):
        split = HEAD_END.search(block)
        http, body = (block[:split.start()], block[split.end():]) if split else (block, b"")
    payload = unchunked(body) if CHUNKED.search(http) else body
    # The digest of a record that was cut or continued elsewhere is that of the whole. Some writers take it of the chunks.
    whole = kind != "revisit" and not fields.keys() & {"warc-truncated", "warc-segment-number"}
    if whole and digest and not (_has_digest(payload, digest) or payload is not body and _has_digest(body, digest)):
        raise ValueError(f"damaged record {fields.get('warc-record-id')}")
    size = len(payload)
    if kind == "revisit":
        length = LENGTH.search(http + b"\r\n")
        size, payload = int(length[1]) if length else None, None
    name = lambda uri: uri and (uri.strip("<>").removeprefix(ID_PREFIX) or None)
    return (name(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind, name(fields.get("warc-refers-to")),
            digest and digest.removeprefix("sha1:"), size, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files: ids, address, type, digest and size of the full payload, and the payload."""
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def batch_of(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*records, strict=True), schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column(0)):
            packed = pa.BufferReader(content.as_buffer())
            # Many archives hold each record as a gzip member of its own; this reads all members in one pass.
            starts, following, size = candidates(gzip.GzipFile(fileobj=packed))
            true = reachable(starts, following)
            end = int(following[true][-1]) if true.any() else 0
            if end != size:
                raise ValueError(f"no record starts at offset {end}")
            packed.seek(0)
            # The true records follow each other without a gap, so a second pass reads them one by one.
            file, records, held = gzip.GzipFile(fileobj=packed), [], 0
            for length in (following - starts)[true].tolist():
                records.append(_record(file.read(length)))
                held += length
                if held >= PIECE or len(records) == 500:
                    yield batch_of(records)
                    records, held = [], 0
            if records:
                yield batch_of(records)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        run, "record_id string, url string, record_type string, refers_to string, payload_digest string, "
             "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    path = f"{new_work_dir(spark, 'warc')}/archives"
    write_archives(table(spark, folder, "pages"), path, "page_id", "url", "html")
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
