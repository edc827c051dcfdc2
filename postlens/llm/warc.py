"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

Each task writes one bundle.  Records are grouped into independent frames; a seek table
in a skippable frame at the end gives their sizes, so any frame can be read alone, and
the returned index maps each record to its frame and its place in it.  Pages with the
same payload are stored once: the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import run_folder, stored

# Frame of the Zstandard seekable format: magic numbers of its skippable frame and footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
_INDEX = "record string, path string, frame long, offset long, length long"
_PREFIX = "urn:page:"


def _open(path: str):
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit keeps the page's HTTP headers, which tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PREFIX}{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PREFIX}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """Writes frames to one file and keeps the sizes for its seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, inner = _open(self.path)
        store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.out, self.sizes, self.buffer = store.open_output_stream(inner, compression=None), [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its place there."""
        if len(self.buffer) >= FRAME_BYTES:
            self.flush()
        place = len(self.sizes), len(self.buffer)
        self.buffer += record
        return place

    def flush(self) -> None:
        if self.buffer:
            frame = self.packer.compress(bytes(self.buffer))
            self.out.write(frame)
            self.sizes.append((len(frame), len(self.buffer)))
            self.buffer = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def write_bundles(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page under ``folder``; returns the index of all records.

    Of the pages with one payload the one with the largest id holds it.  A null page has
    an empty payload.  Pages that share an id and a payload all hold it; a page without
    an id refers to another if there is one.  A task that is repeated writes a new file,
    and only files of finished tasks are in the index.
    """
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Stored and merged, so that Spark can split the pages of a payload that many share.
    holders = stored(rows.groupBy("digest").agg(F.max("page").alias("holder")), folder, "holders")
    marked = rows.join(holders.hint("merge"), "digest").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", F.col("html").cast("binary").alias("html"),
        F.when(~F.col("page").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [c.split()[0] for c in _INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            bundle = bundle or _Bundle(folder)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(*row, date)
                index.append((row[0], bundle.path, *bundle.add(record), len(record)))
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index)], names=names)
        if bundle:
            bundle.close()

    return stored(marked.mapInArrow(write, _INDEX), folder, "index")


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """Position, packed size and size of every frame of a bundle."""
    store, inner = _open(path)
    with store.open_input_file(inner) as f:
        end = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table, at = f.read_at(8 * n, end - 9 - 8 * n), 0
    found = []
    for packed, size in struct.iter_unpack("<II", table):
        found.append((at, packed, size))
        at += packed
    return found


def read_frame(path: str, frame: tuple[int, int, int]) -> bytes:
    store, inner = _open(path)
    with store.open_input_file(inner) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(frame[1], frame[0]), max_output_size=frame[2])


def read_record(path: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its place in the index."""
    return read_frame(path, seek_table(path)[frame])[offset : offset + length]


def parse_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, data[start : at - 4]


def read_bundles(index: DataFrame, id_type: str = "long") -> DataFrame:
    """Read all bundles of an index: one row per record, digests taken from the payloads."""
    schema = "page string, payload_bytes long, payload_digest string, record_type string, refers string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for frame in seek_table(path):
                    rows = []
                    for headers, block in parse_records(read_frame(path, frame)):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        page, refers = (headers.get(h, "")[len(_PREFIX) + 1 : -1] for h in ("WARC-Record-ID", "WARC-Refers-To"))
                        if headers["WARC-Type"] == "response":
                            rows.append((page, len(payload), _digest(payload), "response", None))
                        else:
                            size = int(http.rsplit(b"Content-Length: ", 1)[1])
                            rows.append((page, size, headers["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", refers))
                    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in schema.split(", ")]
                    )

    paths = index.select("path").distinct()
    found = paths.repartition(max(1, paths.count())).mapInArrow(read, schema)
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast(id_type)
    return found.select(number("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers").alias("refers_to"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to new bundles on the shared storage and read them back."""
    return read_bundles(write_bundles(pages, run_folder(pages.sparkSession, "warc")), pages.schema["page_id"].dataType.simpleString())
