"""WARC archives as a Spark data source, and page archives in which equal payloads are stored once.

`register(spark)` adds the format "warc". Reading plans one partition per archive file (small files share
one). Filters on `record_type`, `record_id` and `target_uri` are pushed down: the reader parses a
record's headers first and passes over the payload of a record that they rule out. With the option
`payload` set to `false`, no payload is read at all. Archives ending in `.gz` are read as gzip members. With
the option `tasks`, small files are spread over that many tasks. A folder without archives has no records.

Writing makes archives of about `max_file_bytes` each, every record a gzip member of its own. The member's header
tells its length, so that a reader jumps over a payload that it doesn't want without unpacking it. A file gets its
final name only when the whole write has succeeded, so a lost executor or a repeated task leaves no half-written
archive.

Files are reached through Arrow's file systems, so any of its addresses will do, such as `file:`, `hdfs:` and
`s3:`. The folder must be shared by all executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: Headers of the columns that filters can be pushed down on.
FILTERED = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
}
DATE = "1970-01-01T00:00:00Z"
MAX_FILE_BYTES = 128 << 20
#: A gzip header with one extra field, "sl": the member's length packed and unpacked.
MEMBER_HEADER = struct.Struct("<3sB6sH2sHII")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of an address, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(
    record_id: str,
    record_type: str,
    payload: bytes | None,
    digest: str,
    length: int,
    uri: str | None = None,
    refers_to: str | None = None,
    date: str = DATE,
) -> bytes:
    """One record. A revisit keeps the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if record_type == "revisit" else http + (payload or b"")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%~") if uri else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": REVISIT_PROFILE if record_type == "revisit" else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member whose header tells its length."""
    packed = gzip.compress(data, mtime=0)
    start, rest = packed[:10], packed[10:]
    size = MEMBER_HEADER.size + len(rest)
    return MEMBER_HEADER.pack(start[:3], 4, start[4:], 12, b"sl", 8, size, len(data)) + rest


def member_length(start: bytes) -> int | None:
    """The length of the gzip member that starts so, if its header tells it."""
    if len(start) < MEMBER_HEADER.size:
        return None
    magic, flags, _, _, name, _, size, _ = MEMBER_HEADER.unpack(start)
    return size if magic == b"\x1f\x8b\x08" and flags & 4 and name == b"sl" else None


class Stretch:
    """The next `left` bytes of an open file."""

    def __init__(self, file: io.BufferedIOBase, left: int):
        self.file, self.left = file, left

    def read(self, size: int) -> bytes:
        data = self.file.read(min(size, self.left))
        self.left -= len(data)
        return data


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The next record's headers, by lower-case name; None at the end of the file."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    return _fields(stream)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_record(
    stream: io.BufferedIOBase, headers: dict[str, str], wanted: dict[str, set[str]], with_payload: bool
) -> tuple | None:
    """The record with these headers as a row of `SCHEMA`, or None if its columns lack the `wanted` values.

    The stream stands after the headers, and is read no further than needed.
    """
    size = int(headers.get("content-length", 0))
    plain = lambda name: headers[name].strip("<>") if name in headers else None
    if any(plain(FILTERED[column]) not in values for column, values in wanted.items()):
        return None
    length, at = size, 0
    if headers.get("content-type", "").startswith("application/http"):
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        at = stream.tell() - start
        length = int(http.get("content-length", size - at))
    return (
        plain("warc-record-id"),
        plain("warc-type"),
        headers.get("warc-target-uri"),
        plain("warc-refers-to"),
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        length,
        stream.read(size - at) if with_payload and plain("warc-type") != "revisit" else None,
    )


def read_records(
    stream: io.BufferedIOBase, wanted: dict[str, set[str]], with_payload: bool = True
) -> Iterator[tuple]:
    """The records of an open archive, as rows of `SCHEMA`, whose columns have the `wanted` values."""
    while (headers := _headers(stream)) is not None:
        end = stream.tell() + int(headers.get("content-length", 0))
        row = read_record(stream, headers, wanted, with_payload)
        stream.seek(end)
        if row:
            yield row


def read_members(
    file: io.BufferedIOBase, wanted: dict[str, set[str]], with_payload: bool = True
) -> Iterator[tuple]:
    """As `read_records`, for gzip members. From the first that doesn't tell its length, all are unpacked whole."""
    at = 0
    while length := member_length(file.read(MEMBER_HEADER.size)):
        file.seek(at)
        stream = gzip.GzipFile(fileobj=Stretch(file, length))
        row = read_record(stream, _headers(stream) or {}, wanted, with_payload)
        if row:
            yield row
        at += length
        file.seek(at)
    file.seek(at)
    yield from read_records(gzip.GzipFile(fileobj=file), wanted, with_payload)


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.task_bytes = int(options.get("task_bytes", MAX_FILE_BYTES))
        self.tasks = int(options.get("tasks", 1))
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if name not in FILTERED:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Archives]:
        system, folder = open_folder(self.path)
        files = system.get_file_info(fs.FileSelector(folder, recursive=True))
        files = sorted((f.path, f.size) for f in files if re.search(r"\.warc(\.gz)?$", f.base_name))
        most = min(self.task_bytes, sum(size for _, size in files) // self.tasks)
        planned = [Archives([])]
        room = most
        for path, size in files:
            if size > room and planned[-1].paths:
                planned.append(Archives([]))
                room = most
            planned[-1].paths.append(path)
            room -= size
        return planned

    def read(self, partition: Archives) -> Iterator[tuple]:
        system, _ = open_folder(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 20)
                read = read_members if path.endswith(".gz") else read_records
                yield from read(stream, self.wanted, self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    """Archives that a task has finished, under their temporary names."""

    paths: list[str]


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.most = int(options.get("max_file_bytes", MAX_FILE_BYTES))

    def write(self, rows: Iterator) -> Written:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        paths, file, size = [], None, 0
        for row in rows:
            if file is None or size > self.most:
                if file:
                    file.close()
                paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz.part")
                file, size = system.open_output_stream(paths[-1]), 0
            data = gzip_member(
                record(
                    row.record_id,
                    row.record_type,
                    row.payload,
                    row.payload_digest,
                    row.payload_length,
                    row.target_uri,
                    row.refers_to,
                )
            )
            file.write(data)
            size += len(data)
        if file:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = open_folder(self.path)
        for path in (p for m in messages if m for p in m.paths):
            system.move(path, path.removesuffix(".part"))

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = open_folder(self.path)
        for path in (p for m in messages if m for p in m.paths):
            system.delete_file(path)


class WarcSource(DataSource):
    """The format "warc"."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of a payload in base32 (RFC 4648), as archives write it."""

    @F.pandas_udf("string")
    def digest(payloads: pd.Series) -> pd.Series:
        return payloads.map(
            lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode(), na_action="ignore"
        )

    return digest(payload)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One record for each page (`page_id`, `url`, `html`), as rows of `SCHEMA`.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest page_id is a
    response and the others revisit it. Rows that tie for the smallest page_id are all responses, as are
    pages without an id whose payload no page with an id has. A null page is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload")), "length": F.octet_length("payload").cast("long")}
    )
    first = (
        own.where(F.col("length") >= least_bytes)
        .groupBy("digest", "length")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.isnotnull("first_id"))
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    return own.join(first, ["digest", "length"], "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name(F.col("first_id"))).alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.col("length").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Archives pages in `folder`."""
    register(pages.sparkSession)
    page_records(pages, least_bytes).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in `folder`."""
    register(spark)
    reader = spark.read.format("warc").option("tasks", spark.sparkContext.defaultParallelism)
    return reader.option("payload", str(payload).lower()).load(folder)


def page_id(record_id: Column) -> Column:
    """The page_id in a record id made by `page_records`."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

