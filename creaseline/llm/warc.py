"""Web archives (WARC 1.1): write crawled pages, read the files back and put each capture together.

A capture is written as three records: the request, the response and metadata. Where an earlier
capture had the same payload, a short revisit record takes the response's place. Request and
metadata name the response they belong to (WARC-Concurrent-To), in whatever file and order they
come, and reading joins them through these names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import saved, ships_with_tasks
from creaseline.session import fresh_folder
from creaseline.sources.tables import read_table

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("path string, record_id string, record_type string, target string, concurrent_to string, refers_to string, "
          "content_length long, http_length long, payload_digest string, found_digest string, fields map<string, string>, payload binary")
CAPTURE = ["record_id", "record_type", "target", "refers_to", "payload_digest", "found_digest", "http_length", "payload"]

ships_with_tasks(__name__)


def digest_text(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(*values: Column | str) -> Column:
    """A UUID from the hash of some values, so that a task that runs again names its records alike."""
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    return F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def packed(kind: str, fields: dict[str, str | None], content: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(content)}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + content + b"\r\n\r\n") + pack.flush()


def capture_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page: response or revisit, request, metadata."""
    payload = page["payload"]
    target = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    about = {"WARC-Date": date, "WARC-Target-URI": target}
    http = {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest_text(payload)}"}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if page["refers_to"]:
        yield packed("revisit", {"WARC-Record-ID": page["record_id"], **about, **http, "WARC-Refers-To": page["refers_to"], "WARC-Profile": SAME_PAYLOAD}, head)
    else:
        yield packed("response", {"WARC-Record-ID": page["record_id"], **about, **http}, head + payload)
    host, path = re.fullmatch(r"(?:[^/:]*://)?([^/?#]*)([^#]*).*", target or "").groups()
    beside = {**about, "WARC-Concurrent-To": page["record_id"]}
    yield packed("request", {"WARC-Record-ID": page["request_id"], **beside, "Content-Type": "application/http;msgtype=request"},
                 f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode())
    yield packed("metadata", {"WARC-Record-ID": page["metadata_id"], **beside, "Content-Type": "application/warc-fields"},
                 f"page-id: {page['page_id']}\r\n".encode() if page["page_id"] is not None else b"")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as archives under ``folder``; returns their paths and numbers of records.

    A null html is an empty payload. Of pages with equal payloads of ``least_bytes`` or more, that with
    the smallest id (nulls last, ties by url) is the response and the others revisit it. Pages equal in
    all columns are one capture. A task that runs again writes a new file; the result names the one that counts.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha2("payload", 256).alias("digest")
    identity = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    # Few payloads come twice; their list is saved first, so that Spark knows its size before it moves any payload.
    repeats = saved(pages.where(F.octet_length("payload") >= least_bytes).select(digest, identity.alias("page")).groupBy("digest")
                    .agg(F.min("page").alias("first"), F.max("page").alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
                    .select("digest", "first"), "repeated-payloads")
    own, first = (record_name(F.lit("response"), page["page_id"], page["url"], "digest") for page in (F.struct("page_id", "url"), F.col("first")))
    named = pages.withColumn("digest", digest).join(repeats, "digest", "left").select(
        "page_id", "url", "payload", own.alias("record_id"), F.when(F.col("first").isNotNull() & (own != first), first).alias("refers_to"),
        *[record_name(F.lit(kind), "page_id", "url", "digest").alias(f"{kind}_id") for kind in ("request", "metadata")])
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        system, name = fs.FileSystem.from_uri(path)
        with system.open_output_stream(name, compression=None) as out:
            out.write(packed("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp, "Content-Type": "application/warc-fields"},
                             b"format: WARC File Format 1.1\r\n"))
            for batch in batches:
                for i in range(len(batch)):
                    for record in capture_records(batch.slice(i, 1).to_pylist()[0], stamp):
                        out.write(record)
                        count += 1
        yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return saved(named.mapInArrow(write, "path string, records long"), "archives")


def members(stream: pa.NativeFile, size: int = 1 << 20) -> Iterator[bytes]:
    """The uncompressed records of an archive, one at a time."""
    unpack, parts = zlib.decompressobj(wbits=31), []
    while data := stream.read(size):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise ValueError("the archive ends within a record")


def header_fields(head: bytes) -> dict[str, str]:
    """Named fields of a header by lower-case name; names may repeat, and the last counts."""
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")) if v}


def parsed(record: bytes, payloads: bool) -> dict:
    """One record as a row of RECORD."""
    head, _, rest = record.partition(b"\r\n\r\n")
    named = header_fields(head.partition(b"\r\n")[2])
    content = rest[:int(named["content-length"])]
    row = {"record_id": named.get("warc-record-id"), "record_type": named.get("warc-type"), "target": named.get("warc-target-uri"),
           "concurrent_to": named.get("warc-concurrent-to"), "refers_to": named.get("warc-refers-to"), "content_length": len(content),
           "payload_digest": named.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if row["record_type"] in ("response", "revisit"):
        http, _, payload = content.partition(b"\r\n\r\n")
        row["http_length"] = int(header_fields(http).get("content-length", len(payload)))
        if row["record_type"] == "response":
            row |= {"http_length": len(payload), "found_digest": digest_text(payload), "payload": payload if payloads else None}
    elif row["record_type"] == "metadata":
        row["fields"] = list(header_fields(content).items())
    return row


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives at ``path``, in rows of RECORD; without ``payloads``, only their lengths and digests."""
    kinds = pa.schema([("path", pa.string()), *((n, pa.string()) for n in ("record_id", "record_type", "target", "concurrent_to", "refers_to")),
                       ("content_length", pa.int64()), ("http_length", pa.int64()), ("payload_digest", pa.string()), ("found_digest", pa.string()),
                       ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for record in members(stream):
                    rows.append({"path": path, **parsed(record, payloads)})
                    held += 1000 + len(record) * payloads
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    files = archives.select("path")
    return files.repartition(max(files.count(), 1), "path").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, with the request and metadata that name it.

    What is missing is null. Of several requests or metadata records of one capture, that with the
    smallest record id counts, and a record that comes twice counts once. Records that belong to no response are left out.
    """
    def beside(kind: str, *columns: str) -> DataFrame:
        return (records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(F.struct("record_id", *columns), "record_id").alias(kind)))

    answers = records.where(F.col("record_type").isin("response", "revisit")).select(*CAPTURE).dropDuplicates(["record_id"])
    return (answers.join(beside("request", "target", "content_length"), "record_id", "left").join(beside("metadata", "fields"), "record_id", "left")
            .select("record_id", F.struct(*CAPTURE[1:]).alias("response"), "request", "metadata"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table, read the archives back and report each page's payload and where it is kept."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), fresh_folder(spark, "warc"))
    # Assembly looks at the records once per kind; saved, the archives themselves are read once.
    records = saved(read_records(archives, payloads=False), "archive-records")
    found = saved(captures(records).select(
        "record_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), F.col("response.http_length").alias("payload_bytes"),
        F.coalesce("response.found_digest", "response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("target_id")), "captures")
    responses = found.where("record_type = 'response'").select(F.col("record_id").alias("target_id"), F.col("page_id").alias("refers_to"))
    revisits = found.where("record_type = 'revisit'").join(responses, "target_id", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).select(*columns).unionByName(revisits.select(*columns))
