"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

``use_warc`` makes the format known to a session.  Reading plans one partition per archive file.  Record headers are parsed first
and the filters on them that Spark pushes down are applied, so the content of
an unwanted record is skipped without being read or decoded.  With the option
``payload`` set to ``false`` no content is read at all.

Response records hold an HTTP response whose body is gzip-encoded.  A revisit
record stands for content that another record holds: it keeps the HTTP
headers, the content's digest and the id of that record.  The digest and
``Content-Length`` header are those of the decoded content.

Paths may be in any file system that pyarrow opens by URI.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)
from pyspark.sql.types import StructType

from payerlake.llm.work import written

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")

# Columns that record headers give, and so can be filtered before content is read.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Content shorter than this is archived again instead of being referred to.
LEAST_REVISIT = 1000


@dataclass
class Archive(InputPartition):
    """One archive file to read."""

    file: str


@dataclass
class WrittenFile(WriterCommitMessage):
    """One archive file that a task wrote, still under its temporary name."""

    file: str


class WarcDataSource(DataSource):
    """Reads and writes WARC 1.1 files in a folder; reads those ending in ``.warc`` and ``.warc.gz``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added; write with mode append")
        return WarcWriter(self.options["path"], schema.names)


def use_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcReader(DataSourceReader):
    """Reads the records that pass the filters on their headers."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull)) and one.attribute[0] in HEADERS:
                self.wanted.append(one)
            else:
                yield one

    def partitions(self) -> list[Archive]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path))
        return [Archive(one.path) for one in found if one.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.file) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.file.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
            while headers := read_headers(stream):
                size, own = int(headers["content-length"]), headers_to_columns(headers)
                if all(passes(one, own) for one in self.wanted):
                    length, payload = self._content(stream, size, own["record_type"])
                    yield (*own.values(), length, payload)
                else:
                    stream.seek(size, io.SEEK_CUR)

    def _content(self, stream: io.BufferedIOBase, size: int, kind: str | None) -> tuple[int | None, bytes | None]:
        """Length and bytes of a record's decoded content; only the HTTP headers of it are read if it is not wanted."""
        end = stream.tell() + size
        if kind not in ("response", "revisit"):
            body = stream.read(size) if self.with_payload else None
            stream.seek(end)
            return size, body
        http = read_headers(stream)
        length, payload = int(http.get("content-length", 0)), None
        if self.with_payload and kind == "response":
            payload = stream.read(end - stream.tell())
            if http.get("content-encoding") == "gzip":
                payload = gzip.decompress(payload)
        stream.seek(end)
        return length, payload


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Named fields up to the next empty line, names in lower case; empty at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):  # between records
        line = stream.readline()
    fields: dict[str, str] = {}
    while line.strip():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
        else:
            fields[""] = name.strip()  # the version or status line
        line = stream.readline()
    return fields


def headers_to_columns(headers: dict[str, str]) -> dict[str, str | None]:
    """The header columns of a record, ids and digest without their wrapping."""
    own = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        own[column] = own[column] and own[column].strip("<>")
    own["payload_digest"] = own["payload_digest"] and own["payload_digest"].removeprefix("sha1:")
    return own


def passes(wanted: Filter, own: dict[str, str | None]) -> bool:
    """Whether a record's headers meet a pushed filter."""
    value = own[wanted.attribute[0]]
    if isinstance(wanted, IsNotNull):
        return value is not None
    return value is not None and value in (wanted.value if isinstance(wanted, In) else (wanted.value,))


class WarcWriter(DataSourceWriter):
    """Writes a file per task; the files get their names when all tasks are done, so failed tasks leave none."""

    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names

    def write(self, rows: Iterator) -> WrittenFile:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        file = f"{path}/{uuid.uuid4().hex}.warc.open"
        with store.open_output_stream(file) as out:
            for row in rows:
                out.write(record(dict(zip(self.names, row))))
        return WrittenFile(file)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for one in filter(None, messages):
            store.move(one.file, one.file.removesuffix(".open"))

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for one in filter(None, messages):
            store.delete_file(one.file)


def record(row: dict) -> bytes:
    """A WARC record of a row with the columns of ``archive_records``."""
    revisit = row["record_type"] == "revisit"
    body = b""
    if not revisit:
        packer = zlib.compressobj(1, wbits=31)
        body = packer.compress(bytes(row["payload"])) + packer.flush()
    http = f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
              "WARC-Target-URI": " ".join((row["target_uri"] or "").split()),
              "WARC-Date": row["date"], "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(body)}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{row['refers_to']}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + body + b"\r\n\r\n"


def archive_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Rows to write as archives: one per page, content held once.

    ``pages`` needs ``page_id``, ``url`` and ``html``; null html is empty.  Of
    pages with equal content of ``LEAST_REVISIT`` bytes or more, the one with
    the largest ``page_id`` is a response and the others revisit it.  A page
    without an id is always a response.  ``date`` is when the pages were fetched.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = (pages.select("page_id", "url", content.alias("payload"))
            .select("page_id", "url", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.sha1("payload").alias("payload_digest")))
    repeated = written(rows.where((F.col("payload_bytes") >= LEAST_REVISIT) & F.col("page_id").isNotNull())
                       .groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("count"))
                       .where("count > 1").select("payload_digest", "holder"), "repeated")
    known = lambda number: F.concat(F.lit("urn:page:"), number.cast("string"))
    revisit = F.col("page_id") != F.col("holder")
    return (rows.join(repeated, "payload_digest", "left")
            .select(F.coalesce(known(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.col("url").alias("target_uri"), F.when(revisit, known(F.col("holder"))).alias("refers_to"),
                    "payload_digest", "payload_bytes", F.when(revisit, None).otherwise(F.col("payload")).alias("payload"),
                    F.lit(date).alias("date")))


def page_number(column: str) -> Column:
    """The ``page_id`` in a record id that ``archive_records`` made."""
    return F.expr(f"try_cast(substring({column}, 10) as bigint)")
