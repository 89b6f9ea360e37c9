"""Web archives: pages written as WARC files, and a sequential reader of such files.

``write_archives`` turns pages into WARC/1.1 records, each compressed as a gzip member of its own.  Of the
pages with equal content only one is stored as a ``response``; the others become ``revisit`` records
that refer to it.  ``read_archives`` reads files one after another in a stream: it decompresses piece by
piece, takes as many bytes as each record's Content-Length says, and checks the digests, so a task holds
one record and one batch of results at a time.

Folders are paths or URIs that both Spark and pyarrow can open (a shared folder, HDFS or an object store).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelflow.workspace import materialize, new_path, ship_package

#: A task begins another file beyond this size.
ARCHIVE_BYTES = 1 << 30
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """A WARC record of one page; a revisit of page ``first`` has no payload of its own."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Refers-To": _page(first), "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to WARC files in ``folder``; returns their paths and record counts.

    A null html is an empty page.  Of equal pages the one with the smallest page_id is the response, with any
    repeated rows of it.  Pages without an id are responses only where no equal page has one.  A task that is
    run again writes files of its own; only the files of the returned table belong to the archive.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", html.alias("html")).withColumn("sha", F.sha1("html"))
    shared = hashed.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = hashed.join(shared.select("sha", "first"), "sha", "left").select("page_id", "url", "html", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, written = None, []
        for batch in batches:
            for page_id, url, payload, first in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    written.append([f"{folder.rstrip('/')}/{name}", 0])
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                revisit = first is not None and first != page_id
                out.write(packer.compress(record(page_id, url, payload, first, revisit, date)) + packer.flush())
                written[-1][1] += 1
        if out is not None:
            out.close()
        paths, counts = zip(*written, strict=True) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "n_records"])

    return materialize(rows.mapInArrow(write, "path string, n_records long"), "archive-files")


class _Inflated:
    """The decompressed bytes of a file of gzip members, read in order."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.data = source, b"", bytearray()
        self.member, self.started = zlib.decompressobj(31), False

    def _more(self) -> bool:
        """Decompresses another piece; False at the end of the file."""
        packed = self.packed or self.source.read(_READ_BYTES)
        if not packed:
            if self.member.unconsumed_tail or not self.member.eof and self.started:
                raise ValueError("the archive ends within a compressed record")
            return False
        if self.member.eof:
            self.member = zlib.decompressobj(31)
        self.data += self.member.decompress(packed, _READ_BYTES)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        self.started = True
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and without ``mark``; None at the end of the file."""
        start = 0
        while (at := self.data.find(mark, start)) < 0:
            start = max(0, len(self.data) - len(mark))
            if not self._more():
                if self.data.strip():
                    raise ValueError("the archive ends within a record's header")
                return None
        return self._take(at + len(mark))[:at]

    def exactly(self, n: int) -> bytes:
        while len(self.data) < n:
            if not self._more():
                raise ValueError("the archive ends within a record's block")
        return self._take(n)

    def _take(self, n: int) -> bytes:
        taken = bytes(self.data[:n])
        del self.data[:n]
        return taken


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(source: BinaryIO) -> Iterator[dict]:
    """The records of an open WARC file, in order; ValueError if one is cut short or fails its digests."""
    inflated = _Inflated(source)
    while (head := inflated.until(b"\r\n\r\n")) is not None:
        if not head.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {head[:40]!r}")
        fields = _fields(head)
        block = inflated.exactly(int(fields["content-length"]))
        if inflated.exactly(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        payload, size, kind = block, len(block), fields["warc-type"]
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(_fields(http).get("content-length", len(payload)))
        claims = [(fields.get("warc-block-digest"), block)]
        if kind != "revisit":
            claims.append((fields.get("warc-payload-digest"), payload))
        for claim, data in claims:
            if claim and claim.startswith("sha1:") and claim[5:] != digest(data):
                raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": kind,
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": size,
            "payload": None if kind == "revisit" else payload,
        }


_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in ``files`` (path), each file read by one task.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes (of the full payload,
    also for revisits) and, if ``payloads``, payload.  A damaged file fails the job.
    """
    ship_package(files.sparkSession)
    schema = StructType.fromDDL(_RECORD + ", payload binary" * payloads)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                rows, size = [], 0
                for found in records(source):
                    rows.append(found)
                    size += 500 + len(found["payload"] or b"") * payloads
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, target)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, target)

    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(read, schema)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the pages in the shared folder, and lists the records as read back from there."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = read_archives(write_archives(pages, new_path(spark, "web-archive")), payloads=False)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return found.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
