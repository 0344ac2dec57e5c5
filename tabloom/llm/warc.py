"""Web archives: pages as WARC records, repeated payloads as revisits.

Each record is a gzip member of its own, so a reader can start at any record and
a damaged one harms no other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import files
from tabloom.llm.spread import join_spread, settled
from tabloom.session import work_path
from tabloom.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 16
ROWS_A_BATCH = 256
UNDATED = "1970-01-01T00:00:00Z"
PAGE_URN = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str = UNDATED) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    named = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE_URN.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]+", "%20", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else PAGE_URN.format(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return (packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n")
            + packer.flush())


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def members(stream) -> Iterator[bytes]:
    """Unpack gzip members one after another; no more than one is held."""
    unpacker, parts, packed = zlib.decompressobj(wbits=31), [], stream.read(READ_BYTES)
    while packed:
        parts.append(unpacker.decompress(packed))
        packed = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        packed = packed or stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> dict:
    """A record's fields; its length, and the digest of a response, must be right."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    length = int(warc["content-length"])
    if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length is not what its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if warc["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} is damaged")

    def page(name: str) -> int | None:
        number = re.search(r"\d+|-\d+", warc.get(name, ""))
        return int(number[0]) if number else None

    return {"page_id": page("warc-record-id"), "url": warc.get("warc-target-uri"),
            "record_type": warc["warc-type"], "refers_to": page("warc-refers-to"),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
            "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``; null html is empty).

    Of equal payloads from 1,000 bytes on, the one with the largest ``page_id`` is a
    response and the others revisit it.  Returns the ``path`` of each archive; only
    those belong to the result, as a lost task may leave others.
    """
    hashed = pages.select(
        F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn(
        "shared", F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.col("digest")))
    repeated = settled(hashed.where("shared is not null").groupBy("shared").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = join_spread(hashed, repeated, ["shared"], "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = None, None
        for batch in batches:
            if out is None:
                path, out = files.create(folder, ".warc.gz")
            for page_id, url, html, digest, refers_to in zip(
                    *(column.to_pylist() for column in batch.columns)):
                out.write(record(page_id, url, html.encode(), digest, refers_to))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return settled(linked.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``, in a row each, verified as they are read."""
    schema = ("page_id bigint, url string, record_type string, refers_to bigint, "
              "payload_bytes bigint, payload_digest string" + ", payload binary" * payload)
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       *[("payload", pa.binary())] * payload])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_to_read(path) as stream:
                    for data in members(stream):
                        rows.append(parse(data))
                        if not payload:
                            del rows[-1]["payload"]
                        if len(rows) == ROWS_A_BATCH:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, schema)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and report every record."""
    folder = work_path(spark, "warc", fresh=True)
    written = write_archives(read_table(spark, tables_dir, "pages"), folder)
    result = settled(read_archives(written, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    files.remove_made(folder)
    return result
