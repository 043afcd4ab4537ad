"""Web pages in WARC files that are packed in ZIP archives.

Each archive holds a stored (uncompressed) WARC file and an index of its
records.  Since stored members are plain runs of bytes, a reader that knows
where a member starts can fetch one record by its range.  The reader takes
the members' places from the archive's central directory, in ZIP64 form
where sizes or counts need it, and never unpacks anything.

Pages with the same payload are written once; the others are revisit records
that refer to the first.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.tables import shared_path, table, written
from moodflow.session import ship_package

# Payloads from this size on are written once.
MIN_SHARED_BYTES = 100
# Bytes of payload after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
# Bytes of records that are read with one request, and by one task.
RANGE_BYTES = 4 << 20
TASK_BYTES = 64 << 20
# Largest number of repeated payloads whose digests are sent to every executor, at about 100 bytes each.
MAX_BROADCAST_COPIES = 1_000_000

RECORDS, INDEX = "pages.warc", "pages.idx"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_FIELDS = "page_id {0}, payload_bytes long, payload_digest string, record_type string, refers_to {0}"


# Reading ZIP archives ---------------------------------------------------------------
@dataclass(frozen=True)
class Member:
    """A file in an archive: its name, compression method, size, and where its header starts."""

    name: str
    method: int
    size: int
    header: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends before byte {start + size}")
    return data


def _end_of_archive(file: BinaryIO, size: int) -> tuple[int, int, int]:
    """Number of members, and size and place of the central directory."""
    tail_start = max(0, size - 22 - 0xFFFF)  # the end record has up to 64 KiB of comment behind it
    tail = _read(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack("<HII", tail[at + 10 : at + 20])
    locator = tail_start + at - 20
    if locator >= 0 and (found := _read(file, locator, 20))[:4] == b"PK\x06\x07":
        record = _read(file, struct.unpack("<Q", found[8:16])[0], 56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack("<QQQ", record[32:56])
    return count, length, start


def members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members listed in the central directory, by name."""
    count, length, start = _end_of_archive(file, size)
    directory, at, out = _read(file, start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, plain, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header = int.from_bytes(directory[at + 42 : at + 46], "little")
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values, only for the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        out[name] = Member(name, method, packed, header)
        at += 46 + name_size + extra_size + comment_size
    return out


def data_start(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so its records have no fixed place")
    header = _read(file, member.header, 30)
    if header[:4] != b"PK\x03\x04":
        raise ValueError(f"the header of {member.name} is damaged")
    return member.header + 30 + sum(struct.unpack("<HH", header[26:30]))


# WARC records ---------------------------------------------------------------------------
def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object = None) -> bytes:
    """One WARC record.  A revisit holds the HTTP header of its page, but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        f"WARC-Target-URI: {_one_line(url or 'about:blank')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Page-ID: {json.dumps(page_id)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To-Page: {json.dumps(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in data.decode().split("\r\n")[1:] if ": " in line)
    return {name.lower(): value for name, value in pairs}


def parse_record(data: bytes) -> tuple:
    """Page id, payload size and digest, record type and the page referred to.

    A response's digest is taken from the payload itself and must match the
    one in the header.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest, size = warc["warc-payload-digest"].removeprefix("sha256:"), int(_headers(http)["content-length"])
    if warc["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of page {warc['warc-page-id']} is damaged")
    refers_to = json.loads(warc.get("warc-refers-to-page", "null"))
    return json.loads(warc["warc-page-id"]), size, digest, warc["warc-type"], refers_to


# Spark jobs --------------------------------------------------------------------------------
def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``, the smallest page with the same payload if that is another one.

    Payloads that occur more than once are found by their digests alone.  Up
    to ``MAX_BROADCAST_COPIES`` of them go to the pages, so that pages stay
    where they are read; beyond that the pages are shuffled to them.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.withColumn("digest", F.sha2(payload.cast("binary"), 256))
    large = F.octet_length(payload) >= MIN_SHARED_BYTES
    shared = (
        rows.where(large)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_page")
    )
    shared = written(shared, "shared-payloads")
    shared = F.broadcast(shared) if shared.count() <= MAX_BROADCAST_COPIES else shared
    first = F.when(F.col("first_page") < F.col("page_id"), F.col("first_page"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", first.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (``page_id, url, html, digest, refers_to``) to ZIP archives under ``path``.

    Returns ``archive`` and ``size``.  Every attempt of a task writes files of
    its own; those of failed attempts are not in the result.
    """
    ship_package(pages.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(path)
        store.create_dir(root, recursive=True)
        rows = (row for frame in frames for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as warc:
                    while row is not None and at < archive_bytes:
                        data = record(row.page_id, row.url, (row.html or "").encode(), row.digest, row.refers_to)
                        warc.write(data)
                        index.append(f"{at} {len(data)}\n")
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            size = store.get_file_info(f"{root}/{name}").size
            yield pd.DataFrame({"archive": [f"{path}/{name}"], "size": [size]})

    return written(pages.mapInPandas(run, "archive string, size long"), "archives")


def _ranges(index: bytes) -> Iterator[tuple[int, int, list[int]]]:
    """Start and size of runs of whole records, and the records' sizes."""
    start = total = 0
    sizes: list[int] = []
    for line in index.splitlines():
        at, size = map(int, line.split())
        if sizes and total + size > RANGE_BYTES:
            yield start, total, sizes
            start, total, sizes = at, 0, []
        sizes.append(size)
        total += size
    if sizes:
        yield start, total, sizes


def locate_records(archives: DataFrame) -> DataFrame:
    """Byte ranges that hold whole records: ``archive, start, size, sizes``."""
    ship_package(archives.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(row.archive)
                with store.open_input_file(name) as file:
                    found = members(file, row.size)
                    base = data_start(file, found[RECORDS])
                    index = _read(file, data_start(file, found[INDEX]), found[INDEX].size)
                ranges = [(row.archive, base + start, size, sizes) for start, size, sizes in _ranges(index)]
                yield pd.DataFrame(ranges, columns=["archive", "start", "size", "sizes"])

    return archives.mapInPandas(run, "archive string, start long, size long, sizes array<long>")


def read_records(ranges: DataFrame, tasks: int, id_type: str = "bigint") -> DataFrame:
    """Read the records in the given ranges, dealt out over ``tasks`` tasks, and check their payloads."""
    schema = PAGE_FIELDS.format(id_type)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(row.archive)
                with store.open_input_file(name) as file:
                    data, at, out = _read(file, row.start, row.size), 0, []
                for size in row.sizes:
                    out.append(parse_record(data[at : at + size]))
                    at += size
                yield pd.DataFrame(out, columns=names, dtype=object)

    # An archive may hold many ranges.  A range is a few bytes here, so Spark would put all in one task.
    return ranges.repartition(tasks, "archive", "start").mapInPandas(run, schema)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages to archives under ``path`` and read every record back.

    One row per input row.  A null page counts as empty; pages without an id
    are written too, but none refers to them.  ``path`` is a URI that all
    executors can write to.
    """
    chosen = mark_revisits(pages.select("page_id", "url", "html"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    archives = write_archives(chosen, path)
    size = archives.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return read_records(locate_records(archives), 1 + size // TASK_BYTES, id_type)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page on shared storage and read the archives back."""
    path = shared_path(spark, "archives")
    return archive_pages(table(spark, folder, "pages"), path if "://" in path or path.startswith("file:") else f"file://{path}")
