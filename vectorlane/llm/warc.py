"""WARC archives compressed with a shared Zstandard dictionary.

Web pages repeat their markup, which a compressor can't use if each record is
compressed on its own, as random access needs.  So a dictionary is trained on a
bounded sample of the records.  Each archive begins with it, in a skippable
frame that other readers know, and every record after it is a frame of its own.

Spark's text writer puts each archive into a file, so archives can lie in any store
that Spark writes to, and a lost task leaves nothing behind.  Its line separator
is an empty skippable frame, which every Zstandard reader passes over.  A
partition becomes as many archives of bounded size as it needs.

Of the pages with equal payloads, the one with the smallest id is archived as a
response; the others are revisits that refer to it.  NULL payloads count as
empty.  Rows that repeat the smallest id are responses as well; pages without an
id never stand for others.  An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.llm.common import broadcast_if_small, python_ready, read_table, stage
from vectorlane.session import fresh_dir

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"

#: The dictionary is trained on the beginnings of so many records and has so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16 << 10, 64 << 10

#: An archive is closed once its compressed records have so many bytes; readers hold one archive at a time.
ARCHIVE_BYTES = 32 << 20

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record_id(page_id: int | None, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url if page_id is None else ""}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but names its digest and length."""
    url = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    block = HTTP + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "X-Payload-Length": str(len(payload)),
    }
    if page_id is not None:
        headers["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        headers["WARC-Refers-To"] = record_id(refers_to, "")
        headers["X-Refers-To-Page-ID"] = str(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``RECORD``; a damaged payload raises an error."""
    words, at = None, 0
    if archive[:4] == DICTIONARY_FRAME:
        at = 8 + struct.unpack("<I", archive[4:8])[0]
        words = zstandard.ZstdCompressionDict(archive[8:at])
    stream = zstandard.ZstdDecompressor(dict_data=words).stream_reader(memoryview(archive)[at:], read_across_frames=True)
    with io.BufferedReader(stream, 1 << 20) as reader:
        while reader.readline():
            headers = {}
            while line := reader.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = reader.read(int(headers["Content-Length"]))
            reader.read(4)
            payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
            number = lambda name: int(headers[name]) if name in headers else None
            length = number("X-Payload-Length") if payload is None else len(payload)
            yield number("X-Page-ID"), headers["WARC-Target-URI"], headers["WARC-Type"], length, digest, number("X-Refers-To-Page-ID"), payload


def train(pages: DataFrame, date: str) -> bytes:
    """A dictionary from a bounded sample of records; empty if there is too little to learn from."""
    rows = pages.count()
    sample = pages.sample(min(1.0, 2 * SAMPLE_ROWS / max(rows, 1)), seed=5).select(
        "page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload")
    )
    records = [build_record(r.page_id, r.url, bytes(r.payload), None, date) for r in sample.limit(SAMPLE_ROWS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``; smaller payloads than ``least_bytes`` are never revisits.

    An archive is at most one record larger than ``archive_bytes``.
    """
    python_ready(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    words = train(payloads, date)
    marked = payloads.withColumn("_digest", F.sha1("payload"))
    first = (
        marked.where(F.octet_length("payload") >= least_bytes)
        .groupBy("_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = marked.join(broadcast_if_small(stage(first, "payloads"), 80), "_digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        head = DICTIONARY_FRAME + struct.pack("<I", len(words)) + words if words else b""
        frames, held = [], 0
        for batch in batches:
            columns = [batch.column(n) for n in ("page_id", "url", "payload", "refers_to")]
            for row in zip(*columns):
                frames.append(writer.compress(build_record(*(v.as_py() for v in row), date)))
                held += len(frames[-1])
                if held >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([head + b"".join(frames)], pa.binary())], ["archive"])
                    frames, held = [], 0
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array([head + b"".join(frames)], pa.binary())], ["archive"])

    # The cast only relabels the bytes; the text writer puts them down as they are, each archive in a file of its own.
    archives = rows.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in read_records(archive.as_py()):
                    rows.append(row)
                    held += row[3]
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = python_ready(spark.read.format("binaryFile").load(path).select("content"))
    return files.mapInArrow(run, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page and report what the archives hold."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
