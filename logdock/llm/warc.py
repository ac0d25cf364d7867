"""WARC archives: written by tasks, and read back in parts of files.

Every record is a gzip member of its own, so a file can be read from any
place. A reading task scans its byte range for the gzip magic number, accepts
a match only if what follows decodes to a WARC header, and owns the records
that start inside its range.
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
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.session import materialize, read_table, run_dir, ship_package
from logdock.sources.objects import open_root

FILE_BYTES, SPLIT_BYTES = 1 << 30, 16 << 20
_CHUNK = 64 << 10
_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One compressed record; a revisit has the HTTP header of its payload, but not the payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    named = f"{_PAGE}{page['page_id']}" if page["page_id"] is not None else f"urn:uuid:{uuid.uuid4()}"
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{named}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        *([f"WARC-Refers-To: <{_PAGE}{page['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, root: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` under the new folder ``root``; returns the files: ``path``, ``length``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload, a null url ``about:blank``. Of records with equal payloads of at
    least ``min_revisit_bytes`` bytes, that with the largest ``page_id`` holds
    the payload and the others revisit it; rows that repeat this ``page_id``
    each hold it. If none has a ``page_id``, all hold the payload. Only files
    of tasks that succeeded are returned, so retries leave no double records.
    """
    ship_package(pages.sparkSession)
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes
    owners = hashed.where(long_enough).groupBy("sha1").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = hashed.join(owners, "sha1", "left").withColumn("refers_to", F.expr("case when page_id is null or page_id <> owner then owner end")).drop("owner")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        filesystem.create_dir(base, recursive=True)
        out = name = None
        size = 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.record_batch([[name], [size]], names=["path", "length"])

        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                size += out.write(record := _record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, date)) or len(record)
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return materialize(placed.mapInArrow(write, "path string, length long"), "archives")


def _starts(file, at: int, end: int) -> int | None:
    """Where the first record that begins in ``[at, end)`` starts."""
    while at < end:
        file.seek(at)
        data = file.read(_CHUNK)
        found = data.find(_MAGIC)
        while 0 <= found < end - at:
            file.seek(at + found)
            try:
                if zlib.decompressobj(31).decompress(file.read(4096), 16).startswith(b"WARC/1."):
                    return at + found
            except zlib.error:
                pass
            found = data.find(_MAGIC, found + 1)
        if len(data) < _CHUNK:
            return None
        at += len(data) - len(_MAGIC) + 1
    return None


def _records(member: bytes) -> Iterator[bytes]:
    """The records in one gzip member; most archives put each into its own, some several into one."""
    at = 0
    while member.startswith(b"WARC/1.", at):
        body = member.find(b"\r\n\r\n", at) + 4
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", member[at:body])
        if body < 4 or not length:
            return
        end = body + int(length[1])
        yield member[at:end]
        at = end + 4  # two line ends close a record


def _members(file, begin: int, end: int) -> Iterator[bytes]:
    """The gzip members with records that start in ``[begin, end)``; bytes that are no whole record are passed over."""
    at = _starts(file, begin, end)
    data, data_at = b"", 0
    while at is not None and at < end:
        unpacker, parts, position = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof:
                if not data_at <= position < data_at + len(data):
                    file.seek(position)
                    data, data_at = file.read(_CHUNK), position
                    if not data:
                        break
                chunk = data[position - data_at :]
                parts.append(unpacker.decompress(chunk))
                position += len(chunk)
        except zlib.error:
            parts = []
        record = b"".join(parts)
        if unpacker.eof and record.startswith(b"WARC/1."):
            yield record
            at = position - len(unpacker.unused_data)
        else:
            at = _starts(file, at + 1, end)


def _parsed(record: bytes) -> dict:
    """Fields of one record; size and digest of a payload are taken from the payload, if it is there."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    header = {name.lower(): value for name, _, value in lines}
    block = rest[: int(header["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = header["warc-type"] == "revisit"
    stated = re.search(rb"(?i)content-length: (\d+)", http)

    def page(field: str) -> int | None:
        value = header.get(field, "").strip("<>")
        return int(value.removeprefix(_PAGE)) if value.startswith(_PAGE) else None

    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": header["warc-type"],
        "refers_to": page("warc-refers-to"),
        "url": header.get("warc-target-uri"),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """The records of the archives ``files`` (``path`` below ``root``, ``length``), one row each.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1), ``record_type``, ``refers_to``, ``url`` and, unless ``payloads``
    is false, ``payload``. Files are read in parts of ``SPLIT_BYTES``.
    """
    spark = files.sparkSession
    ship_package(spark)
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    kinds += ", payload binary" if payloads else ""
    schema = pa.schema([(c, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for c, k in (x.split() for x in kinds.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                with filesystem.open_input_file(f"{base}/{part['path']}") as file:
                    members = _members(file, part["begin"], min(part["begin"] + SPLIT_BYTES, part["length"]))
                    for record in (record for member in members for record in _records(member)):
                        rows.append(_parsed(record))
                        size += len(record) if payloads else 0
                        if len(rows) >= 1000 or size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    splits = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(SPLIT_BYTES).cast("long"))).alias("begin"))
    # One task per part; Spark would merge them, as their rows are short.
    return splits.repartition(max(1, splits.count())).mapInArrow(read, kinds)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as WARC archives in the shared folder and list the records read back from them."""
    root = run_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, folder, "pages"), root), root, payloads=False).drop("url")
