"""Web archives: write WARC files with an index, and read selected records back.

Tasks write one archive each, every record as a gzip member of its own, and return an
index row per record: file, offset, length, url and digest. Readers start from the index:
they pick rows, sort them by position, join ranges that lie close together, and fetch each
joined range with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.tables import keep, read_corpus_table
from humeur.session import job_folder

SMALLEST_SHARED = 100
"""Payloads of fewer bytes are always stored, as a revisit record would save nothing."""

GAP = 64 << 10
LONGEST_READ = 8 << 20
"""Ranges at most ``GAP`` bytes apart are read together, up to this many bytes."""

TASK_BYTES = 32 << 20
"""Archive bytes that one task reads back, on average."""

INDEX = "page_id bigint, url string, digest string, record_type string, file string, offset bigint, length bigint"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit that names the
    response with the same payload. The HTTP header tells the payload's full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    address = "".join(c if " " < c < "\x7f" or c > "\xa0" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")
    return header, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into ``folder`` and
    return their index.

    Of pages with equal payloads of 100 bytes or more, those with the smallest page_id are
    stored and the others refer to it. A null html is an empty payload; a null url is
    written as ``about:blank``. Each attempt of a task writes a file of its own, and the
    index names those of the attempts that counted.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    large = F.octet_length("html") >= SMALLEST_SHARED
    first = (pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page_id, url, html, digest, first in zip(*(batch.column(k) for k in range(5)), strict=True):
                page_id, first, body = page_id.as_py(), first.as_py(), html.as_py().encode("utf-8")
                revisit = first is not None and first != page_id
                member = gzip.compress(record(page_id, url.as_py(), body, digest.as_py(), len(body), first, revisit, date), 5, mtime=0)
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                rows.append((page_id, url.as_py(), digest.as_py(), "revisit" if revisit else "response", name, at, len(member)))
                at += len(member)
            if rows:
                columns = zip(pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string()),
                                         ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]), zip(*rows, strict=True), strict=True)
                yield pa.RecordBatch.from_pydict({field.name: pa.array(values, field.type) for field, values in columns})
        if out:
            out.close()

    return keep(pages.join(first, "digest", "left").select("page_id", "url", "html", "digest", "first").mapInArrow(write, INDEX), "warc-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Read the records that rows of the index name.

    Columns: page_id, url, record_type, refers_to, payload_bytes and payload_digest (both
    of the full payload, also for a revisit), and payload (null for a revisit). A payload
    that doesn't have its record's digest is an error.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "length")), strict=True))
            start = 0
            while start < len(rows):
                name, low, length = rows[start]
                high, stop = low + length, start + 1
                while (stop < len(rows) and rows[stop][0] == name and 0 <= rows[stop][1] - high <= GAP
                       and rows[stop][1] + rows[stop][2] - low <= LONGEST_READ):
                    high, stop = rows[stop][1] + rows[stop][2], stop + 1
                with files.open_input_file(f"{root}/{name}") as source:
                    data = source.read_at(high - low, low)
                yield _records([gzip.decompress(data[offset - low:offset - low + size]) for _, offset, size in rows[start:stop]])
                start = stop

    # The index is small beside the archives, so its own size says nothing about the work.
    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(fetch, "page_id bigint, url string, record_type string, refers_to bigint, "
                               "payload_bytes bigint, payload_digest string, payload binary"))


def _records(members: list[bytes]) -> pa.RecordBatch:
    rows = []
    for header, http, payload in map(parse, members):
        kind, digest = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind == "response" and sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {header['WARC-Record-ID']}")
        number, other = (header.get(name, "<urn:page:>")[len("<urn:page:"):-1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
        rows.append((int(number) if number else None, header["WARC-Target-URI"], kind, int(other) if other else None,
                     int(http["Content-Length"]), digest, payload if kind == "response" else None))
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    return pa.RecordBatch.from_pydict({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), zip(*rows, strict=True), strict=True)})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    folder = job_folder(spark, "warc")
    index = write_archives(read_corpus_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
