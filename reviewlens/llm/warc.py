"""Web archives: write captures as WARC records, read them back as nested rows.

A capture is one transaction: a request, a response (or a revisit that stands
for an earlier equal response) and a metadata record. Request and metadata name
the response they belong to in ``WARC-Concurrent-To``; reading joins the three
kinds of record on it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import filesystem, materialise, unique_name

FILES_SCHEMA = "file string, records long"
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
                 "payload_bytes long, payload_digest string, body binary")
VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_PAGES = 200


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One gzip member with a whole WARC record; fields that are None are left out."""
    # A line break in a value would end its header line early.
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None]
    head = VERSION + "".join(lines).encode() + f"Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def capture(capture_id: str, uri: str | None, payload: bytes, original: str | None) -> Iterator[bytes]:
    """The request, response or revisit, and metadata records of one capture.

    ``original`` is the id of the earlier response with the same payload; the
    revisit then holds only the HTTP header, which still states the length.
    """
    key = f"<{capture_id}>"
    path = re.sub(r"^[a-z]+://[^/]*", "", uri or "") or "/"
    yield record({"WARC-Type": "request", "WARC-Record-ID": f"<{capture_id}:request>", "WARC-Concurrent-To": key,
                  "WARC-Target-URI": uri, "Content-Type": "application/http; msgtype=request"},
                 f"GET {path} HTTP/1.1\r\n\r\n".encode())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = {"WARC-Type": "response"} if original is None else {
        "WARC-Type": "revisit", "WARC-Refers-To": f"<{original}>", "WARC-Profile": PROFILE}
    yield record(kind | {"WARC-Record-ID": key, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
                         "Content-Type": "application/http; msgtype=response"}, http + (payload if original is None else b""))
    yield record({"WARC-Type": "metadata", "WARC-Record-ID": f"<{capture_id}:metadata>", "WARC-Concurrent-To": key,
                  "WARC-Target-URI": uri, "Content-Type": "application/warc-fields"},
                 f"payloadLength: {len(payload)}\r\n".encode())


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures`` (capture_id, uri, payload, original_id) below ``folder``.

    One gzip archive per partition. Returns the committed files; a retried task
    writes a new file, and only the one named here counts.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        name = unique_name("captures", TaskContext.get().partitionId(), "warc.gz")
        for batch in batches:
            if out is None:
                target, path = filesystem(folder)
                out = target.open_output_stream(f"{path}/{name}", compression=None)
            for at in range(0, batch.num_rows, BATCH_PAGES):
                part = batch.slice(at, BATCH_PAGES)
                for capture_id, uri, payload, original in zip(*(c.to_pylist() for c in part.columns)):
                    for data in capture(capture_id, uri, payload, original):
                        out.write(data)
                        n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": n}])

    spark = captures.sparkSession
    target, path = filesystem(folder)
    target.create_dir(path, recursive=True)
    rows = captures.select("capture_id", "uri", "payload", "original_id")
    rows.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")


def parse_records(stream, with_body: bool) -> Iterator[dict]:
    """Rows of the records in an open archive, read one at a time.

    A stored payload is checked against its digest; ``ValueError`` if it differs.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        kind, size, digest, body = fields.get("warc-type"), None, None, block
        if kind in ("response", "revisit"):
            head, _, body = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(stated[1]) if stated else len(body)
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if kind == "response" and digest and sha1_base32(body) != digest:
                raise ValueError(f"payload of {fields.get('warc-record-id')} differs from its digest")
        yield {"record_id": fields.get("warc-record-id"), "type": kind, "concurrent_to": fields.get("warc-concurrent-to"),
               "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"), "payload_bytes": size,
               "payload_digest": digest, "body": body if with_body else None}


def read_records(files: DataFrame, folder: str, with_body: bool = True) -> DataFrame:
    """One row per WARC record of the named files, streamed record by record."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = filesystem(folder)
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "body" else pa.string())
                            for c in ("record_id", "type", "concurrent_to", "refers_to", "uri", "payload_bytes", "payload_digest", "body")])
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                with source.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in parse_records(stream, with_body):
                        rows.append(row)
                        if len(rows) >= BATCH_PAGES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # Row per file: spread them so that each is read by a task of its own.
    count = max(files.count(), 1)
    return files.select("file").repartitionByRange(count, "file").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: response, requests and metadata.

    Requests and metadata records join the response of their target URI that their
    concurrent-to identifier names. Records whose response is missing form a capture
    without one. Responses that repeat a record id stay apart as rows of their own;
    equal requests or metadata records count once.
    """
    target = F.coalesce("uri", F.lit("")).alias("target")

    def side(kind: str, name: str) -> DataFrame:
        rows = records.where(F.col("type") == kind)
        return rows.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"), target).agg(
            F.collect_set(F.struct("record_id", "uri", "body")).alias(name))

    responses = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"), target,
        F.struct("record_id", "type", "refers_to", "uri", "payload_bytes", "payload_digest", "body").alias("response"))
    key = ["capture", "target"]
    return responses.join(side("request", "requests"), key, "full").join(side("metadata", "metadata"), key, "full").drop("target")


def mark_revisits(pages: DataFrame, minimum_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``original``: the smallest page_id with an equal payload.

    Null where the row is that page itself, where its payload is shorter than
    ``minimum_bytes``, or where no equal page has an id. Rows repeating the
    smallest page_id all count as the original.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur more than once take part, so the join side is small.
    firsts = keyed.where(F.length("payload") >= minimum_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    joined = keyed.join(firsts, "digest", "left")
    original: Column = F.when(F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1), F.col("first_id"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, minimum_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the captures read back.

    Null html counts as empty. Returns page_id, payload_bytes, payload_digest,
    record_type and refers_to (the page that a revisit repeats), and the nested
    capture. Other columns are ignored; an empty table gives no captures.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    marked = mark_revisits(rows, minimum_bytes)
    # A page without an id gets a name of its own, so that no two of them are taken for one capture.
    name = lambda c: F.when(F.col(c).isNotNull(), F.concat(F.lit("urn:page:"), F.col(c).cast("string"))).otherwise(F.concat(F.lit("urn:uuid:"), F.uuid()))
    captures = marked.select(name("page_id").alias("capture_id"), F.col("url").alias("uri"), "payload",
                             F.when(F.col("original").isNotNull(), name("original")).alias("original_id"))
    files = write_archives(captures, folder)
    # Written without bodies, since responses, requests and metadata would each read the archives anew.
    records = materialise(read_records(files, folder, with_body=False), "records")
    found = assemble_captures(records).where("response IS NOT NULL")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return found.select(
        page("response.record_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"),
        F.col("response.uri").alias("url"), F.size("requests").alias("requests"), F.size("metadata").alias("metadata_records"))
