"""Web archives packaged as ZIP files: written by many tasks, read by byte ranges.

A package holds one WARC file, whose records are compressed one by one, and an
index of where each record lies. Both are stored in the ZIP file without
further compression, so a reader finds them through the ZIP directory and
fetches single records, without extracting anything.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.storage import shared_folder, stored
from sparktally.sources.readers import read_folder_table

SMALLEST_REVISIT = 100
PACKAGE_BYTES = 64 << 20
READ_BYTES = 4 << 20
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGES = "path string, records long"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


class Member(NamedTuple):
    """A file inside a ZIP package: where its directory entry points, and its size there."""

    header: int
    size: int
    stored: bool


def record_name(page_id: int | None) -> str:
    """The WARC record id of a page."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page: dict, date: str) -> bytes:
    """A response with the page's payload, or a revisit with its HTTP head only."""
    payload = page["payload"].encode()
    first = page["first_id"]
    revisit = first is not None and first != page["page_id"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_name(first)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_package(path: str, pages: Iterator[dict], date: str, limit: int = PACKAGE_BYTES) -> int:
    """Write records until ``limit`` bytes are full or the pages end; returns how many."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    index, offset = [], 0
    with system.open_output_stream(place) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record = gzip.compress(warc_record(page, date), 6, mtime=0)
                member.write(record)
                index.append({"id": record_name(page["page_id"]), "offset": offset, "length": len(record)})
                offset += len(record)
                if offset >= limit:
                    break
        package.writestr(INDEX_MEMBER, "\n".join(map(json.dumps, index)))
    return len(index)


def write_archives(pages: DataFrame, folder: str, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)``; returns the packages ``(path, records)``.

    The payload is the html in UTF-8, empty for null. Of pages whose payloads
    are equal and have at least ``smallest`` bytes, the one with the smallest
    id is stored as response, and the others are revisits that refer to it.
    Rows that repeat a page with that id are responses too. Other columns are
    ignored. Every task names its own files, and only the packages returned
    count: what a lost task left behind is never read.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = hashed.where(F.octet_length("payload") >= smallest)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    linked = hashed.join(firsts.where("copies > 1").drop("copies"), "digest", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
        for page in pages:
            rest = (row for some in ([page], pages) for row in some)
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = write_package(path, rest, date)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(linked.select("page_id", "url", "payload", "digest", "first_id").mapInArrow(write, PACKAGES), "packages")


def directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, read from its central directory.

    Where a number does not fit the classic directory, the ZIP64 end record
    and the entries' ZIP64 fields hold it.
    """
    size = file.size()
    tail_start = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    locator = tail_start + at - 20
    if locator >= 0 and (raw := file.read_at(20, locator))[:4] == b"PK\6\7":
        end = file.read_at(56, struct.unpack_from("<Q", raw, 8)[0])
        count, length, start = struct.unpack_from("<QQQ", end, 32)
    entries, found, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        method, packed, full, names, extras, notes, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, at)
        name = entries[at + 46 : at + 46 + names].decode()
        extra, place = entries[at + 46 + names : at + 46 + names + extras], 0
        while place + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, place)
            if kind == 1:
                # Holds, in this order, only the numbers whose classic field is full.
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, place + 4))
                full, packed, header = (next(wide) if old == 0xFFFFFFFF else old for old in (full, packed, header))
            place += 4 + width
        found[name] = Member(header, packed, method == 0)
        at += 46 + names + extras + notes
    return found


def content_start(file: pa.NativeFile, member: Member) -> int:
    """Where a member's bytes begin, behind its local header."""
    if not member.stored:
        raise ValueError("only stored members can be read by ranges")
    names, extras = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + names + extras


def parse_record(raw: bytes) -> dict:
    """The fields and the payload of one uncompressed WARC record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(sizes[1]) if sizes else len(payload),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def package_records(path: str) -> Iterator[list[dict]]:
    """All records of a package, some MB at a time."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        members = directory(file)
        index = members[INDEX_MEMBER]
        entries = [json.loads(line) for line in file.read_at(index.size, content_start(file, index)).splitlines()]
        start, at = content_start(file, members[WARC_MEMBER]), 0
        while at < len(entries):
            first, end = entries[at]["offset"], at + 1
            while end < len(entries) and entries[end]["offset"] + entries[end]["length"] - first <= READ_BYTES:
                end += 1
            size = entries[end - 1]["offset"] + entries[end - 1]["length"] - first
            raw = memoryview(file.read_at(size, start + first))
            places = ((entry["offset"] - first, entry["length"]) for entry in entries[at:end])
            yield [parse_record(gzip.decompress(raw[a : a + length])) for a, length in places]
            at = end


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages ``(path)``, with its payload; a revisit has none of its own.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload``. Digest and size are
    those of the full payload.
    """
    types = pa.schema([
        *((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for records in package_records(path):
                    yield pa.RecordBatch.from_pylist(records, types)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as the archives hold them.

    The digest of a response is computed again from the payload read.
    """
    packages = write_archives(read_folder_table(spark, data_dir, "pages"), shared_folder(spark, "archives"))
    page = lambda name: F.try_element_at(F.split(name, "[:>]"), F.lit(3)).try_cast("long")
    return read_archives(packages).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
