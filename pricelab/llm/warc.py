"""WARC archives as a Spark data source.

Call ``register(spark)`` once; then
``df.write.format("warc").save(folder)`` and ``spark.read.format("warc").load(folder)``
write and read a folder of archives. Those of other writers can be read too, plain
(``.warc``) or compressed (``.warc.gz``), in a folder or by the path of one file.

Each record is written as a gzip member that names its own size, so a reader decodes
its headers and steps over the rest if the record is not wanted.
"""

from __future__ import annotations

import base64
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    IsNotNull, WriterCommitMessage)

from pricelab.llm.texts import read_corpus
from pricelab.session import tables_dir

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")
# Record headers behind the columns that a filter can be checked on before the payload.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A task starts a new archive beyond this size, and reads about as much.
ARCHIVE_BYTES = 128_000_000
MANIFEST = "_archives.json"
CHUNK = 1 << 14  # bytes inflated at once while headers are read
# A gzip header with one extra field, "sl": the sizes of the member, packed and not.
MEMBER = struct.Struct("<4BI2BH2sH2I")


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that every executor can reach."""
    if re.match(r"^\w+:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` = false to leave all payloads undecoded and null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads."""

    names: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Archive files that one task has written, with their sizes."""

    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else {*f.value}))
            elif not (isinstance(f, IsNotNull) and f.attribute[0] == "record_type"):
                yield f

    def partitions(self) -> list[Archives]:
        """The archives, put together to about one archive's full size."""
        parts, size = [Archives([])], 0
        for name, length in listed(self.path):
            if parts[-1].names and size + length > ARCHIVE_BYTES:
                parts.append(Archives([]))
                size = 0
            parts[-1].names.append(name)
            size += length
        return parts

    def read(self, partition: Archives) -> Iterator[tuple]:
        files, _ = open_folder(self.path)
        for name in partition.names:
            with files.open_input_file(name) as file:
                for stream, single in streams(io.BufferedReader(file, 1 << 20)):
                    yield from self._records(stream, single)

    def _records(self, stream: io.BufferedReader, single: bool) -> Iterator[tuple]:
        """Wanted records of a stream; with ``single`` it holds one, and its rest need not be read."""
        while line := stream.readline():
            if not line.strip():
                continue  # between records
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            headers, _ = read_headers(stream)
            left = int(headers["content-length"])
            row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
            row["payload_digest"] = plain_digest(row["payload_digest"])
            if all(row[column] in values for column, values in self.wanted):
                http = {}
                if headers.get("content-type", "").startswith("application/http"):
                    http, used = read_headers(stream, left)
                    left -= used
                size, payload = left, None
                if row["record_type"] == "revisit":
                    size = int(http["content-length"]) if "content-length" in http else None
                elif self.payload:
                    payload = stream.read(left)
                    left = 0
                yield (row["record_id"], row["record_type"], row["target_uri"], row["payload_digest"],
                       size, row["refers_to"], payload)
            if single:
                return
            step_over(stream, left)


def listed(path: str) -> list[tuple[str, int]]:
    """Paths and sizes of the archives at ``path``.

    In folders that this format wrote, those are the committed ones; in others, all
    files named as archives.
    """
    files, folder = open_folder(path)
    if files.get_file_info(folder).type == fs.FileType.File:
        return [(folder, files.get_file_info(folder).size)]
    if files.get_file_info(f"{folder}/{MANIFEST}").type == fs.FileType.File:
        with files.open_input_stream(f"{folder}/{MANIFEST}") as stream:
            return [(f"{folder}/{name}", size) for name, size in json.loads(stream.read())]
    return sorted((f.path, f.size) for f in files.get_file_info(fs.FileSelector(folder))
                  if f.path.endswith((".warc", ".warc.gz")))


class Member(io.RawIOBase):
    """One gzip member of a file, inflated as it is read."""

    def __init__(self, packed: io.BufferedReader):
        self.packed, self.unpack = packed, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out: memoryview) -> int:
        data = b""
        while not data and not self.unpack.eof:
            more = self.unpack.unconsumed_tail or self.packed.read(CHUNK)
            data = self.unpack.decompress(more, len(out))
            if not more and not data and not self.unpack.eof:
                raise EOFError("the archive ends within a record")
        out[:len(data)] = data
        return len(data)


def streams(file: io.BufferedReader) -> Iterator[tuple[io.BufferedReader, bool]]:
    """The gzip members of an archive, and whether each names its size; a plain archive is one stream."""
    at = 0
    while head := file.read(MEMBER.size):
        file.seek(at)
        if head[:2] != b"\x1f\x8b":
            yield file, False
            return
        member = Member(file)
        stream = io.BufferedReader(member, CHUNK)
        sized = len(head) == MEMBER.size and head[3] == 4 and head[12:14] == b"sl"
        yield stream, sized
        if sized:
            at += MEMBER.unpack(head)[-2]
        else:
            while stream.read(1 << 20):
                pass
            at = file.tell() - len(member.unpack.unused_data)
        file.seek(at)


def step_over(stream: io.BufferedReader, length: int) -> None:
    """Leave out the next ``length`` bytes."""
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
        return
    while length > 0:
        length -= len(stream.read(min(length, 1 << 20))) or length


def read_headers(stream: io.BufferedReader, most: int = 1 << 40) -> tuple[dict[str, str], int]:
    """Header lines up to the empty line, by lower-case name, and the bytes they take (``most`` at most)."""
    headers, used = {}, 0
    while used < most and (line := stream.readline(most - used)):
        used += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, used


def labelled_digest(digest: str | None) -> str | None:
    """A hex SHA-1 as archives write it: with its name, in base 32."""
    if digest is None or not re.fullmatch("[0-9a-f]{40}", digest):
        return digest
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def plain_digest(digest: str | None) -> str | None:
    """Lower-case hex of a labelled SHA-1; other digests stay as they are."""
    label, _, value = (digest or "").partition(":")
    if label.lower() != "sha1":
        return digest
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives under fresh names; the commit lists those that count."""

    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        done, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(record({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
                if out.tell() > ARCHIVE_BYTES:
                    done.append((name, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((name, out.tell()))
            out.close()
        return Written(done)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        listed = []
        if not self.overwrite and files.get_file_info(f"{folder}/{MANIFEST}").type == fs.FileType.File:
            with files.open_input_stream(f"{folder}/{MANIFEST}") as stream:
                listed = json.loads(stream.read())
        listed += [file for message in messages if message for file in message.files]
        with files.open_output_stream(f"{folder}/{MANIFEST}") as stream:
            stream.write(json.dumps(listed).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives of a failed write stay unlisted, so no reader sees them."""


def record(row: dict) -> bytes:
    """One WARC record as a gzip member. Line breaks in header values become spaces.

    A revisit has the HTTP headers of its response, but no payload.
    """
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"" if row["record_type"] == "response" else b"")
    headers = {header: row.get(column) for column, header in HEADERS.items()}
    headers["WARC-Payload-Digest"] = labelled_digest(row["payload_digest"])
    headers["WARC-Date"] = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers["WARC-Profile"] = PROFILE if row["record_type"] == "revisit" else None
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    lines = [re.sub(r"[\r\n]", " ", f"{k}: {v}") for k, v in headers.items() if v is not None]
    data = "\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, wbits=-15)
    packed = packer.compress(data) + packer.flush()
    size = MEMBER.size + len(packed) + 8
    head = MEMBER.pack(0x1F, 0x8B, 8, 4, 0, 4, 255, 12, b"sl", 8, size, len(data))
    return head + packed + struct.pack("<2I", zlib.crc32(data), len(data))


LEAST_REVISIT_BYTES = 1000


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of (page_id, url, html); of equal large payloads only one is stored.

    That is the one with the largest page_id. The others become revisit records
    that refer to it. A null html is an empty payload. Rows that share a page_id are
    records of their own, each judged by its payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    stored = (sized.filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1"))
    revisits = sized.join(stored, "digest").filter("page_id < stored").select("page_id", "digest", "stored").distinct()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("stored").isNotNull()
    records = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    return records.join(revisits, ["page_id", "digest"], "left").select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.col("digest").alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"), name("stored").alias("refers_to"),
        F.when(~revisit, payload).alias("payload"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list what each record holds.

    Size and digest of a stored payload are taken from the payload as read, those
    of a revisit from its headers.
    """
    register(spark)
    folder = f"{tables_dir(spark)}/warc-{uuid.uuid4().hex}"
    page_records(read_corpus(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return spark.read.format("warc").load(folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
