"""Web archives: pages as WARC records inside ZIP packages, and a reader that seeks in them.

A package is a ZIP file with stored members: archives below ``archive/``, whose records are
compressed one by one, and below ``indexes/`` a table of where each record lies.  The reader
parses the ZIP directories, ZIP64 ones included, and reads single records by range; nothing
is extracted.  Files are reached through Arrow's file systems, so packages may lie on any
storage that it knows.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit.functions.json import let
from entitykit.session import fresh_dir, stage

PACKAGE_BYTES = 32 << 20
BYTES_AT_ONCE = 16 << 20
LEVEL = 3
REVISIT_LEAST_BYTES = 0

_LONG, _SHORT = 0xFFFFFFFF, 0xFFFF
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits become four characters."""
    def spell(digits: Column) -> Column:
        fours = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
        return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)

    return let(F.sha1(payload), spell)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = json.dumps(url)[1:-1] if url is not None else None  # a line break in a URL must not end the header
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {target}"] if target is not None else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: None if fields[name] == "<urn:page:none>" else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": int(sent["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None,
        "url": None if url is None else json.loads(f'"{url}"'), "payload": None if revisit else payload,
    }


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark would use for it, for readers outside of Spark."""
    jvm = spark.sparkContext._jvm
    there = jvm.org.apache.hadoop.fs.Path(path)
    found = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(there).toString()
    return found if "://" in found else found.replace(":/", ":///", 1)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages (page_id, url, payload, digest, refers_to)``; returns ``(path, records)``.

    Each task writes packages of about ``PACKAGE_BYTES``.  A package gets a new name on every
    attempt and counts only once the attempt has reported it, so a lost or repeated task
    leaves no half or double package in the result.
    """
    folder = qualified(pages.sparkSession, folder)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)

        def save(archive: io.BytesIO, index: list[str]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr("archive/data.warc.gz", archive.getbuffer())
                package.writestr("indexes/index.jsonl", "\n".join(index))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

        archive, index = io.BytesIO(), []
        for part in parts:
            for page_id, url, payload, digest, refers_to in zip(*(part.column(i).to_pylist() for i in range(5))):
                data = gzip.compress(record_bytes(page_id, url, payload, digest, refers_to), LEVEL, mtime=0)
                index.append(json.dumps({"filename": "data.warc.gz", "offset": archive.tell(), "length": len(data)}))
                archive.write(data)
                if archive.tell() >= PACKAGE_BYTES:
                    yield save(archive, index)
                    archive, index = io.BytesIO(), []
        if index:
            yield save(archive, index)

    rows = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return rows.mapInArrow(run, "path string, records bigint")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """``{name: (offset, length)}`` of the stored members of a ZIP file, from its directories."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 42)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if _SHORT == count or _LONG in (length, start):
        if end < 20 or tail[end - 20 : end - 16] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator found")
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory = file.read(length)
    members, at = {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, held = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand in for those that are full, in this order
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                full = next(wide) if full == _LONG else full
                packed = next(wide) if packed == _LONG else packed
                header = next(wide) if header == _LONG else header
            extra = extra[4 + held :]
        if method == 0:
            file.seek(header)
            name_size, extra_size = struct.unpack_from("<HH", file.read(30), 26)
            members[name] = (header + 30 + name_size + extra_size, packed)
    return members


def read_packages(packages: DataFrame) -> DataFrame:
    """The records (see ``RECORD``) of ``packages (path)``, each read by its own range."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for part in parts for p in part.column(0).to_pylist()):
            store, inner = _open(path)
            with store.open_input_file(inner) as file:
                members = stored_members(file)
                for index in (m for m in members if m.startswith("indexes/")):
                    begin, length = members[index]
                    file.seek(begin)
                    entries = [json.loads(line) for line in file.read(length).splitlines()]
                    found, held = [], 0
                    for entry in entries:
                        file.seek(members[f"archive/{entry['filename']}"][0] + entry["offset"])
                        record = gzip.decompress(file.read(entry["length"]))
                        found.append(parse_record(record))
                        held += len(record) + 100
                        if held >= BYTES_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(found, schema=SCHEMA)
                            found, held = [], 0
                    if found:
                        yield pa.RecordBatch.from_pylist(found, schema=SCHEMA)

    return packages.select("path").mapInArrow(run, RECORD)


SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
])


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_LEAST_BYTES) -> DataFrame:
    """``pages (page_id, url, html)`` ready to be written, with each payload's original.

    Of equal payloads of ``least_bytes`` or more, the one with the largest page id is the
    original, and ``refers_to`` of the others names it.  A null html is an empty payload.
    Rows without an id, and rows that repeat the original's id, refer to nothing.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", payload_digest(F.col("payload"))
    )
    return _refer(rows, least_bytes)


def _refer(rows: DataFrame, least_bytes: int) -> DataFrame:
    long_enough: Column = F.octet_length("payload") >= least_bytes
    originals = rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    joined = rows.join(originals.where("n > 1").drop("n"), "digest", "left")
    return joined.withColumn(
        "refers_to", F.when(long_enough & (F.col("page_id") != F.col("original")), F.col("original"))
    ).drop("original")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page of the crawl and reads the archives back.

    Returns the size and digest of each full payload, and whether its record holds it or
    refers to another page's.
    """
    folder = fresh_dir(spark, "web-archive")
    packages = stage(write_packages(with_revisits(spark.read.parquet(f"{root}/pages.parquet")), folder), "web-archive-packages")
    # one task per package: the list is small, but each row stands for a whole file
    spread = packages.repartition(max(1, packages.count()))
    return read_packages(spread).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
