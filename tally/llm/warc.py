"""A Spark data source for web archives (WARC files)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Columns and the header that each is read from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, content_type string, headers map<string,string>, payload_bytes long, payload binary"
)
_TESTS = {
    EqualTo: lambda value, f: value is not None and value == f.value,
    EqualNullSafe: lambda value, f: value == f.value,
    In: lambda value, f: value is not None and value in f.value,
    IsNull: lambda value, f: value is None,
    IsNotNull: lambda value, f: value is not None,
    StringStartsWith: lambda value, f: value is not None and value.startswith(f.value),
    StringEndsWith: lambda value, f: value is not None and value.endswith(f.value),
    StringContains: lambda value, f: value is not None and f.value in value,
}
#: Files are read together up to this size; a larger one is a partition of its own.
_PARTITION_BYTES = 32 << 20


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 header value such as ``sha1:`` and base 32 or hexadecimal digits, as bare lower-case hex."""
    if value is None:
        return None
    bare = value.rpartition(":")[2]
    if len(bare) == 32:
        return base64.b32decode(bare.upper()).hex()
    return bare.lower()


def _fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, names in lower case, and the bytes they took."""
    fields: dict[str, str] = {}
    name, taken = "", 0
    while line := stream.readline():
        taken += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, taken


def read_records(stream: io.BufferedIOBase, filters: Sequence[Filter] = (), payloads: bool = True) -> Iterator[dict]:
    """The records of an archive that pass ``filters``, as rows of ``SCHEMA``.

    Headers are read first; the block of a record that fails a filter is
    skipped, and so is the payload if ``payloads`` is false.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers, _ = _fields(stream)
        left = int(headers["content-length"])
        row: dict = {column: headers.get(header) for column, header in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = _hex_digest(row["payload_digest"])
        if not all(_TESTS[type(f)](row[f.attribute[0]], f) for f in filters):
            stream.seek(left, io.SEEK_CUR)
            continue
        size = None
        if (row["content_type"] or "").startswith("application/http"):
            http, taken = _fields(stream)
            left -= taken
            if row["record_type"] == "revisit" and http.get("content-length", "").isdigit():
                size = int(http["content-length"])
        row |= {"headers": headers, "payload_bytes": left if size is None else size, "payload": None}
        if payloads and row["record_type"] != "revisit":
            row["payload"] = stream.read(left)
            if len(row["payload"]) < left:
                raise ValueError(f"the archive ends inside record {row['record_id']}")
        else:
            stream.seek(left, io.SEEK_CUR)
        yield row


def record_bytes(row: dict) -> bytes:
    """A response record with its payload, or a revisit record with the payload's size and digest only."""
    payload = row.get("payload") or b""
    revisit = row.get("record_type") == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row.get("record_type") or "response",
        "WARC-Record-ID": f"<{row.get('record_id') or uuid.uuid4().urn}>",
        "WARC-Date": row.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit and row.get("refers_to") else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {' '.join(str(value).split())}\r\n" for name, value in headers.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.filters = path, schema.fieldNames(), []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if type(f) in _TESTS and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        system, base = FileSystem.from_uri(self.path)
        info = system.get_file_info(base)
        files = [info] if info.type == FileType.File else system.get_file_info(FileSelector(base, recursive=True))
        groups: list[list[str]] = []
        room = 0
        for file in sorted(files, key=lambda f: f.path):
            hidden = any(part[0] in "_." for part in file.path[len(base) :].split("/") if part)
            if file.type != FileType.File or hidden:
                continue
            if file.size > room or not groups:
                groups.append([])
                room = _PARTITION_BYTES
            groups[-1].append(file.path)
            room -= file.size
        return [InputPartition(g) for g in groups] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, _ = FileSystem.from_uri(self.path)
        for path in partition.value:
            with system.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
                for row in read_records(io.BufferedReader(stream), self.filters, "payload" in self.columns):
                    yield tuple(row[c] for c in self.columns)


@dataclass
class _Written(WriterCommitMessage):
    file: str


class _Writer(DataSourceArrowWriter):
    """Each task writes a file of its own; only those of tasks that succeeded get their final name."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, base = FileSystem.from_uri(self.path)
        system.create_dir(f"{base}/_unfinished", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{base}/_unfinished/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(record_bytes(row), 5, mtime=0))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, base = FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            system.move(f"{base}/_unfinished/{message.file}", f"{base}/{message.file}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, base = FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            system.delete_file(f"{base}/_unfinished/{message.file}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` for folders of WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return _Writer(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """The records below ``path``, one row each, in the columns of ``SCHEMA`` or those named.

    Filters on header columns are applied before a payload is read, and no
    payload is read when ``columns`` leaves it out.  Names starting with an
    underscore or a dot are skipped, and a damaged archive raises an error.
    Paths are local or of any store that pyarrow opens, such as s3 and hdfs.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    fields = StructType.fromDDL(SCHEMA)
    schema = StructType([fields[c] for c in columns or fields.fieldNames()])
    return spark.read.format("warc").schema(schema).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Write a WARC record for each row, one compressed file per partition, below ``path``.

    Reads the columns record_id, record_type, target_uri, date, refers_to and
    payload (binary); any may be missing or null, and others are ignored.  A
    revisit keeps its payload's size and digest but not the payload.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    known = ("record_id", "record_type", "target_uri", "date", "refers_to", "payload")
    records.select(*(c for c in records.columns if c in known)).write.format("warc").mode("append").save(path)
