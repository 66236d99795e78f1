"""WARC archives: writing captures as records, and assembling the records into captures again.

A capture is a transaction of three records: the request, the response (or a revisit of an
equal earlier payload) and metadata.  Each names the primary record in its
``WARC-Concurrent-To`` header.  Archives hold one gzip member per record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.common import file_system

VERSION = b"WARC/1.1"
WRITTEN = "2025-01-01T00:00:00Z"
RECORDS = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
           "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, uri: str, block: bytes, content_type: str, **headers: str) -> bytes:
    """One record as a gzip member.  Header names are given with ``_`` for ``-``."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", "WARC-Date": WRITTEN}
    head |= {"WARC-Target-URI": uri} if uri else {}
    head |= {k.replace("_", "-"): v for k, v in headers.items()}
    head |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    return gzip.compress(VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def capture(page_id: int, url: str | None, payload: bytes | None, payload_digest: str, size: int, first_page: int) -> bytes:
    """The records of one capture; without a payload it is a revisit of ``first_page``."""
    uri = "".join((url or "").split())  # a header line holds no white space
    ids = {k: str(uuid.uuid5(uuid.NAMESPACE_URL, f"{k} {page_id}")) for k in ("response", "request", "metadata")}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    primary = {"WARC_Payload_Digest": f"sha1:{payload_digest}"}
    if payload is None:
        original = uuid.uuid5(uuid.NAMESPACE_URL, f"response {first_page}")
        primary |= {"WARC_Refers_To": f"<urn:uuid:{original}>",
                    "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    together = {"WARC_Concurrent_To": f"<urn:uuid:{ids['response']}>"}
    parts = urlsplit(uri) if uri.isascii() and "[" not in uri else None
    asked = f"GET {(parts and parts.path) or '/'} HTTP/1.1\r\nHost: {(parts and parts.netloc) or ''}\r\n\r\n".encode()
    return (record("request", ids["request"], uri, asked, "application/http; msgtype=request", **together)
            + record("response" if payload is not None else "revisit", ids["response"], uri, http + (payload or b""),
                     "application/http; msgtype=response", **primary)
            + record("metadata", ids["metadata"], uri, f"page-id: {page_id}\r\n".encode(), "application/warc-fields", **together))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``folder``; returns the table of files.

    Of pages with equal payloads, the smallest ``page_id`` is stored as response and the others
    revisit it.  A null html is an empty payload.  Rows without a ``page_id`` are left out, since
    nothing could refer to them.  Files of tasks that ran again are not in the table.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html")).withColumn("size", F.octet_length("html"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first_page"))
    pages = pages.join(first, "sha1").select(
        "page_id", "url", "sha1", "size", "first_page", F.when(F.col("page_id") == F.col("first_page"), F.col("html")).alias("html"))

    def write(batches):
        out = None
        for batch in batches:
            if out is None:
                name = f"{folder}/data/part-{uuid.uuid4().hex}.warc.gz"
                system, path = file_system(name)
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            for page_id, url, sha1, size, first_page, html in zip(*(c.to_pylist() for c in batch.columns)):
                sha1 = base64.b32encode(bytes.fromhex(sha1)).decode()
                out.write(capture(page_id, url, None if html is None else html.encode(), sha1, size, first_page))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    pages.mapInArrow(write, "file string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("file string").parquet(f"{folder}/files")


class Unpacked:
    """The bytes of a gzip file of many members, or of a plain file, read a little at a time."""

    def __init__(self, file, chunk: int = 1 << 20):
        self.file, self.chunk, self.held, self.packed, self.inflate = file, chunk, b"", None, None

    def fill(self) -> bool:
        data = self.inflate.unused_data if self.inflate and self.inflate.eof else b""
        data = data or self.file.read(self.chunk)
        if not data:
            return False
        if self.packed is None:
            self.packed = data[:2] == b"\x1f\x8b"
        if self.packed:
            if self.inflate is None or self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
            data = self.inflate.decompress(data)
        self.held += data
        return True

    def line(self) -> bytes:
        while b"\n" not in self.held and self.fill():
            pass
        line, cut, self.held = self.held.partition(b"\n")
        return line + cut

    def take(self, size: int) -> bytes:
        parts, missing = [], size
        while missing > 0:
            if not self.held and not self.fill():
                raise ValueError("the archive ends within a record")
            part, self.held = self.held[:missing], self.held[missing:]
            parts.append(part)
            missing -= len(part)
        return b"".join(parts)


def parse_fields(lines: bytes) -> dict[str, str]:
    """``name: value`` lines by lower-case name; of repeated names the values are joined by a space."""
    found: dict[str, str] = {}
    for line in lines.decode("utf-8", "replace").splitlines():
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            found[name] = f"{found[name]} {value.strip()}" if name in found else value.strip()
    return found


def read_records(file):
    """``(headers, block)`` of every record of an open archive, one after another."""
    source = Unpacked(file)
    while line := source.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a record of a web archive")
        lines = []
        while (line := source.line()).strip():
            lines.append(line)
        headers = parse_fields(b"".join(lines))
        yield headers, source.take(int(headers.get("content-length", 0)))


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All records of the archives that ``files(file)`` lists, a task for each archive at most.

    An archive is read as a stream, so its size doesn't matter.  Payload size and digest of a
    response come from its payload, those of a revisit from its headers.
    """
    def bare(ids):
        return [i.strip("<>") for i in ids.split()]

    def read(batches):
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            system, path = file_system(name)
            rows, held = [], 0
            with system.open_input_stream(path, compression=None) as file:
                for headers, block in read_records(file):
                    kind, content = headers.get("warc-type"), headers.get("content-type", "")
                    fields, payload, size, sha1 = {}, None, None, None
                    if content.startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        fields = parse_fields(head)
                    elif content.startswith("application/warc-fields"):
                        fields = parse_fields(block)
                    if kind == "response":
                        payload = block if payload is None else payload
                        size, sha1 = len(payload), digest(payload)
                    elif kind == "revisit":
                        size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
                        sha1, payload = headers.get("warc-payload-digest", "").rpartition(":")[2] or None, None
                    rows.append((*bare(headers.get("warc-record-id", ""))[:1], kind, headers.get("warc-target-uri"),
                                 bare(headers.get("warc-concurrent-to", "")), *(bare(headers.get("warc-refers-to", "")) or [None])[:1],
                                 sha1, size, list(fields.items()), payload))
                    held += len(block)
                    if held > 8_000_000 or len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    def batch_of(rows):
        text = pa.string()
        kinds = (text, text, text, pa.list_(text), text, text, pa.int64(), pa.map_(text, text), pa.binary())
        names = [c.split()[0] for c in RECORDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return files.repartition(max(1, files.count())).select("file").mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata around it.

    Records belong together when either names the other in its concurrent-to identifiers.  Of
    several requests or metadata records the one with the smallest id is taken, and the row says
    how many there were.  Captures without such records have nulls there.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    side = records.where(F.col("record_type").isin("request", "metadata"))
    links = side.select(F.explode("concurrent_to").alias("primary"), "record_id").union(
        main.select("record_id", F.explode("concurrent_to"))).distinct()
    of = links.join(side.select("record_id", "record_type", "fields"), "record_id").groupBy("primary")

    def one(kind):
        found = F.when(F.col("record_type") == kind, F.struct("record_id", "fields"))
        return F.min_by(found, F.when(F.col("record_type") == kind, F.col("record_id"))).alias(kind), F.count(found).alias(f"n_{kind}")

    around = of.agg(*one("request"), *one("metadata"))
    return main.drop("concurrent_to", "fields").join(around, F.col("record_id") == F.col("primary"), "left").drop("primary")
