"""Web archives (WARC 1.1) as a Spark data source, for writing and reading.

``spark.read.format("warc")`` plans one partition per archive file, plain or
compressed (``.warc.gz``).  Filters on the record type and on other headers are
pushed down: a record's headers are parsed first, and the payload of a record that
they rule out is skipped.  A schema without ``payload`` skips all payloads.

Every write adds archives and a manifest that names them, so that those of failed
tasks don't count.  A folder without manifests is read whole.
"""

from __future__ import annotations

import gzip
import io
import json
import operator
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    GreaterThan, GreaterThanOrEqual, In, InputPartition, IsNotNull,
                                    LessThan, LessThanOrEqual, WriterCommitMessage)

from lessonscope.llm.tables import whole_text
from lessonscope.session import work_dir

SCHEMA = ("record_type string, page_id bigint, url string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")
# Payloads shorter than this are always stored, as a reference would save nothing.
LEAST_REVISIT = 100
# What can be read besides: the record's own identifier, such as urn:uuid:...
READABLE = f"record_id string, {SCHEMA}"
ARCHIVE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "_archives-"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and its path there; Hadoop's names for S3 are understood."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def record(kind: str, page_id: int | None, url: str | None, refers_to: int | None, digest: str,
           size: int, payload: bytes) -> bytes:
    """One archive record; a revisit names the record that holds its payload.

    Only payloads are compressed, so that headers can be read without them.
    Digest and length are those of the payload before compression.
    """
    body = b"" if kind == "revisit" else gzip.compress(payload, 6, mtime=0)
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n"
             f"Content-Length: {len(body)}\r\n\r\n").encode() + body
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Payload-Digest: sha256:{digest}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"X-Payload-Length: {size}", f"Content-Length: {len(block)}"]
    head.append(f"WARC-Record-ID: <urn:page:{uuid.uuid4() if page_id is None else page_id}>")
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~%')}")
        head.append(f"X-URL: {json.dumps(url)}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(value: str | None) -> int | None:
    name = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name.lstrip("-").isdigit() else None


def _values(headers: dict[str, str]) -> dict[str, object]:
    """A record's columns, but for the payload, from its headers."""
    own = headers.get("x-url")
    size = headers.get("x-payload-length")
    return {"record_id": (headers.get("warc-record-id") or "").strip("<>") or None,
            "record_type": headers.get("warc-type"), "page_id": _page(headers.get("warc-record-id")),
            "url": json.loads(own) if own else headers.get("warc-target-uri"),
            "refers_to": _page(headers.get("warc-refers-to")),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "payload_bytes": int(size) if size else None}


def _record_headers(stream) -> Iterator[dict[str, str]]:
    """The headers of each record; the caller reads or skips the block that follows."""
    lines = []
    while line := stream.readline():
        if line.strip():
            lines.append(line.decode("utf-8", "replace").strip())
        elif lines:  # the first line is the version
            yield {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            lines = []


def _payload(headers: dict[str, str], block: bytes) -> bytes:
    """A record's payload: the body of an HTTP message, or the whole block of other records."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    http, _, payload = block.partition(b"\r\n\r\n")
    return gzip.decompress(payload) if payload and b"\r\ncontent-encoding: gzip" in http.lower() else payload


COMPARE = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
           LessThan: operator.lt, LessThanOrEqual: operator.le,
           In: lambda value, options: value in options}


@dataclass
class Archive(InputPartition):
    """One archive file."""

    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options, schema):
        self.folder, self.schema, self.tests = options["path"], schema, []

    def pushFilters(self, filters) -> Iterator:
        """Takes over comparisons of header columns; Spark keeps the rest."""
        for f in filters:
            column = getattr(f, "attribute", ("",))
            known = len(column) == 1 and column[0] != "payload" and column[0] in self.schema.names
            if known and type(f) in COMPARE:
                self.tests.append((column[0], type(f), f.value))
            elif known and isinstance(f, IsNotNull):
                self.tests.append((column[0], None, None))
            else:
                yield f

    def partitions(self):
        files, folder = open_store(self.folder)
        found = [f.path for f in files.get_file_info(FileSelector(folder))]
        manifests = [p for p in found if p.rpartition("/")[2].startswith(MANIFEST)]
        names = [p for p in found if p.endswith((".warc", ".warc.gz"))] if not manifests else []
        for manifest in manifests:
            with files.open_input_stream(manifest) as file:
                names += [f"{folder}/{name}" for name in json.loads(file.read())]
        return [Archive(name) for name in names] or [Archive("")]

    def _wanted(self, values) -> bool:
        return all(values[name] is not None and (kind is None or COMPARE[kind](values[name], value))
                   for name, kind, value in self.tests)

    def read(self, partition):
        if not partition.path:
            return
        files, _ = open_store(self.folder)
        names, rows, size = self.schema.names, [], 0
        schema = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64()}.get(
            f.dataType.simpleString(), pa.binary())) for f in self.schema])
        with files.open_input_file(partition.path) as file:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file)
            for headers in _record_headers(stream):
                values, length = _values(headers), int(headers["content-length"])
                if not self._wanted(values) or "payload" not in names:
                    stream.seek(length, os.SEEK_CUR)
                    if not self._wanted(values):
                        continue
                else:
                    payload = _payload(headers, stream.read(length))
                    values["payload"] = payload if values["record_type"] != "revisit" else None
                    size += len(payload)
                rows.append(values)
                if size > BATCH_BYTES or len(rows) == 4096:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    """The archives that a task wrote."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives under new names; only those of committed tasks count."""

    def __init__(self, options):
        self.folder = options["path"]

    def write(self, iterator):
        files, folder = open_store(self.folder)
        files.create_dir(folder, recursive=True)
        names, file = [], None
        try:
            for batch in iterator:
                for i in range(batch.num_rows):
                    if file is None or file.tell() >= ARCHIVE_BYTES:
                        if file:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc")
                        file = files.open_output_stream(f"{folder}/{names[-1]}")
                    r = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                    file.write(record(r["record_type"], r["page_id"], r["url"], r["refers_to"],
                                      r["payload_digest"], r["payload_bytes"], r["payload"]))
        finally:
            if file:
                file.close()
        return Written(names)

    def commit(self, messages):
        files, folder = open_store(self.folder)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([n for m in messages if m for n in m.names]).encode())


class WarcSource(DataSource):
    """The data source ``warc``; its option ``path`` is a folder in any store."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options, schema)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes ``warc`` a format of the session and lets filters reach its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each page; equal payloads are stored once.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty).  Of pages with
    equal payloads of LEAST_REVISIT bytes or more, that with the smallest
    ``page_id`` is a response and the others revisit it.  Pages without an
    identifier are always responses.
    """
    payload = whole_text("html").cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), "payload")
    first = (records.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    again = F.col("page_id") > F.col("first")
    return records.join(first, "payload_digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), "page_id", "url",
        F.when(again, F.col("first")).alias("refers_to"), "payload_digest", "payload_bytes", "payload")


def archive_pages(pages: DataFrame, folder: str | None = None) -> str:
    """Writes the pages' records as archives and returns their folder.

    Without ``folder`` they go to a new one in the session's shared folder.
    """
    register(pages.sparkSession)
    folder = folder or f"{work_dir(pages.sparkSession)}/archive-{uuid.uuid4().hex}"
    page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def read_archives(spark: SparkSession, folder: str, columns: str = READABLE) -> DataFrame:
    """The records under a folder, with the given columns of READABLE."""
    register(spark)
    return spark.read.format("warc").schema(columns).load(folder)
