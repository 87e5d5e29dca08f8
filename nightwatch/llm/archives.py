"""Web pages in WARC archives with an index of byte ranges.

Each task writes archives of separately compressed records and reports where
each record lies.  The index of these places is stored only for tasks that
succeeded, so files left by a lost task are never read.  Reading sorts the
selected records by file and offset and fetches neighbours in one request.

A payload that several pages share is written once; the other pages get
revisit records, which carry the response headers and point to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.session import fresh_dir, store

INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, offset long, length long")
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
FILE_BYTES = 256 << 20
# Neighbours this close are fetched in one request, up to the size of a request.
MAX_GAP, MAX_REQUEST = 64 << 10, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or in the form Hadoop prints it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{uuid.uuid4() if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None,
            date: str) -> bytes:
    """One compressed record: a response, or a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:x-page:{page_id}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    press = zlib.compressobj(wbits=31)
    return press.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + press.flush()


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, root = _open(folder)
    out, name, offset = None, "", 0
    try:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                raw = _record(row["page_id"], row["url"], row["payload"] or b"", digest, row["size"], row["refers_to"], date)
                out.write(raw)
                rows.append((row["page_id"], row["url"], digest, "response" if row["refers_to"] is None else "revisit",
                             f"{folder}/{name}", offset, len(raw)))
                offset += len(raw)
            if rows:
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` into ``folder`` and return the index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null page is empty.
    Of equal payloads of at least ``min_bytes``, that of the largest
    ``page_id`` is the response that the others refer to.  Rows repeating
    that id, or without an id, are responses too.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")) \
        .withColumn("size", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    # Only payloads that several pages share are looked up.
    shared = store(rows.where(F.col("size") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "shared")
    rows = rows.join(shared, "sha1", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("last"), F.col("last"))) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return store(rows.select("page_id", "url", "payload", "size", "sha1", "refers_to")
                 .mapInArrow(lambda batches: _write(batches, folder, date), INDEX), "index")


def _parse(raw: bytes) -> tuple:
    """Type, digest, payload size, page referred to and payload of one compressed record."""
    data = zlib.decompress(raw, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return "revisit", digest, size, int(fields["WARC-Refers-To"][len("<urn:x-page:"):-1]), None
    if len(payload) != size or _digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return "response", digest, size, None, payload


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted index rows, joining neighbours into one request."""
    def requests():
        group: list[dict] = []
        for row in (r for b in batches for r in b.to_pylist()):
            if group and (row["file"] != group[0]["file"] or row["offset"] > group[-1]["offset"] + group[-1]["length"] + MAX_GAP
                          or row["offset"] + row["length"] > group[0]["offset"] + MAX_REQUEST):
                yield group
                group = []
            group.append(row)
        if group:
            yield group

    name, source = None, None
    for group in requests():
        if group[0]["file"] != name:
            name = group[0]["file"]
            system, path = _open(name)
            source = system.open_input_file(path)
        begin = group[0]["offset"]
        raw = source.read_at(group[-1]["offset"] + group[-1]["length"] - begin, begin)
        rows = []
        for r in group:
            kind, digest, size, refers_to, payload = _parse(raw[r["offset"] - begin:r["offset"] - begin + r["length"]])
            rows.append((r["page_id"], r["url"], kind, digest, size, refers_to, payload))
        kinds = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records that rows of the index name; a damaged record is an error.

    A revisit has no ``payload`` of its own; ``refers_to`` names the page that does.
    """
    region = F.expr(f"offset div {8 * MAX_REQUEST}")
    return selected.repartition("file", region).sortWithinPartitions("file", "offset").mapInArrow(_fetch, RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    index = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), fresh_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
