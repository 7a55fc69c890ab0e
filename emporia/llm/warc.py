"""Web archives: pages written as WARC records, and a reader that splits the files."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import settled, texts

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, which Hadoop may write with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is a response and the others are revisits of it.  A null
    ``html`` is an empty payload.  Rows that repeat the largest ``page_id`` are
    all responses, as are rows without ``page_id``.

    Each task writes a file under a name of its own.  Returns ``path``,
    ``length`` and ``records`` of the files of those attempts that succeeded;
    what a lost attempt left behind is in no row.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    same = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    marked = pages.join(same.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
            fields = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
            for page, url, digest, earlier, payload in zip(*fields, texts(batch.column("html"))):
                out.write(_record(page, url, payload, digest, earlier, date))
                count += 1
        if out is not None:
            out.close()
            size = store.get_file_info(path).size
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rsplit('/', 1)[1]}"]), pa.array([size]), pa.array([count])], ["path", "length", "records"])

    return settled(marked.select("page_id", "url", "html", "digest", refers_to).mapInArrow(write, "path string, length long, records long"))


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of all archives below a folder."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", "length")


class _Bytes:
    """Any part of a file, read in large steps."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.data = file, file.size(), 0, b""

    def at(self, offset: int, length: int) -> bytes:
        if not self.start <= offset <= offset + length <= self.start + len(self.data) and offset < self.size:
            self.file.seek(offset)
            self.start, self.data = offset, self.file.read(max(READ, length))
        return self.data[offset - self.start : offset - self.start + length]


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def record_at(source: _Bytes, offset: int) -> Record | None:
    """The record whose gzip member starts at ``offset``, or None if no record does."""
    unzip, content = zlib.decompressobj(31), bytearray()
    while not unzip.eof:
        piece = source.at(offset, 1 << 14)
        try:
            content += unzip.decompress(piece)
        except zlib.error:
            return None
        offset += len(piece)
        if not piece or len(content) >= 5 and content[:5] != b"WARC/":
            return None
    head, found, rest = bytes(content).partition(b"\r\n\r\n")
    headers = dict(re.findall(r"^([\w-]+): *(.*?)\r?$", head.decode("utf-8", "replace"), re.MULTILINE))
    if not found or "WARC-Type" not in headers or not headers.get("Content-Length", "").isdigit():
        return None
    return Record(headers, rest[: int(headers["Content-Length"])], offset - len(unzip.unused_data))


def records_between(source: _Bytes, start: int, end: int) -> Iterator[Record]:
    """The records that start in ``[start, end)``; the last may reach beyond it."""
    while start < end:
        if source.at(start, 3) == MAGIC and (record := record_at(source, start)):
            yield record
            start = record.end
            continue
        found = source.at(start + 1, READ // 2).find(MAGIC)
        start += 1 + (found if found >= 0 else READ // 2 - 2)


def read_archives(files: DataFrame, split_bytes: int = 32_000_000) -> DataFrame:
    """The page records of gzip-compressed archives (``path``, ``length``).

    Large files are read by several tasks.  Each scans its range of bytes for
    the start of a gzip member, takes a candidate only if it decodes to a
    record's header, and owns the records that start inside.  Returns
    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) of the full payload, and ``payload``, which
    is null for revisits.  Records of other types are passed over.  A payload
    that doesn't match its digest is an error.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("start")).select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def number(name: str | None) -> int | None:
        found = re.search(r"urn:page:(-?\d+)", name or "")
        return int(found[1]) if found else None

    def rows(path: str, start: int, end: int) -> Iterator[tuple]:
        store, name = _opened(path)
        with store.open_input_file(name) as file:
            for headers, block, _ in records_between(_Bytes(file), start, end):
                kind, digest = headers["WARC-Type"], headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                if kind not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                size = len(payload)
                if kind == "revisit":
                    told = re.search(rb"(?i)^content-length: *(\d+)", http, re.MULTILINE)
                    size, payload = int(told[1]) if told else None, None
                elif hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {headers.get('WARC-Record-ID')} in {path} does not match its digest")
                yield number(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), kind, number(headers.get("WARC-Refers-To")), size, digest, payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                held, size = [], 0
                for row in rows(**part):
                    held.append(row)
                    size += row[4] or 0
                    if size > READ << 4:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # A number of its own for each range: rows this small would else share a task.
    ranges = settled(ranges)
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, schema)
