"""WARC archives as a Spark data source, named ``warc``.

Reading plans one task per file. A record's headers are parsed first; records
that the query's filters on ``record_type``, ``target_uri`` or ``record_id``
rule out are skipped, and so are payloads that aren't asked for. Records are
written as gzip members that carry their own compressed length, so skipping
one is a seek. Archives without these lengths, and uncompressed ones, are read
too.

Options: ``payload=false`` leaves payloads NULL; ``verify=true`` fails if a
response's payload doesn't have the length and digest of its headers.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)

#: Header of a gzip member with an extra field: its id, then the member's compressed length.
_GZIP = struct.Struct("<4sIBBH2sHQ")
_LENGTH_ID = b"SL"

_CHUNK = 1 << 16


def _filesystem(path: str):
    """(file system, path in it) for a URI or a local path."""
    from pyarrow import fs

    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def gzip_member(data: bytes) -> bytes:
    """A gzip member that states its compressed length in an extra field."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    length = _GZIP.size + len(body) + 8
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, _LENGTH_ID, 8, length)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFF_FFFF)


class _Content:
    """A record's bytes, decompressed only as far as they are read."""

    def __init__(self, file, compressed: bool):
        self._file, self._start = file, file.tell()
        self._data, self._unzip, self._length = b"", None, None
        if compressed:
            head = file.read(_GZIP.size)
            if len(head) == _GZIP.size and head[3] == 4:
                *_, name, _, length = _GZIP.unpack(head)
                self._length = length if name == _LENGTH_ID else None
            file.seek(self._start)
            self._unzip = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def _more(self) -> bool:
        if self._unzip is not None and self._unzip.eof:
            return False
        chunk = self._file.read(_CHUNK)
        self._data += chunk if self._unzip is None else self._unzip.decompress(chunk)
        return bool(chunk)

    def head(self) -> bytes:
        """Everything before the first empty line; b"" at the end of the file."""
        while b"\r\n\r\n" not in self._data and self._more():
            pass
        head, _, self._data = self._data.partition(b"\r\n\r\n")
        return head

    def read(self, size: int) -> bytes:
        parts, have = [self._data], len(self._data)
        self._data = b""
        while have < size and self._more():
            parts.append(self._data)
            have += len(self._data)
            self._data = b""
        joined = b"".join(parts)
        self._data = joined[size:]
        return joined[:size]

    def skip_to_next(self, left: int) -> None:
        """Move the file to the next record; ``left`` bytes of this one's block are unread."""
        if self._unzip is None:
            self._file.seek(self._file.tell() - len(self._data) + left + 4)
        elif self._length is not None:
            self._file.seek(self._start + self._length)
        else:
            while not self._unzip.eof and self._more():
                self._data = b""
            self._file.seek(self._file.tell() - len(self._unzip.unused_data))


def _fields(head: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Reads the archives of a folder, or one archive."""

    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() == "true"
        self.verify = str(options.get("verify", "false")).lower() == "true"
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters that headers can answer; return the others to Spark."""
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column not in ("record_type", "target_uri", "record_id"):
                yield f
            elif isinstance(f, EqualTo):
                self.wanted.append((column, "in", (f.value,)))
            elif isinstance(f, In):
                self.wanted.append((column, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.wanted.append((column, "starts", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        files, root = _filesystem(self.path)
        info = files.get_file_info(root)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(root, recursive=True))
        names = [f.path for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
        return [_File(name) for name in sorted(names)] or [_File("")]

    def _passes(self, row: dict) -> bool:
        for column, how, values in self.wanted:
            value = row[column]
            if value is None or (value not in values if how == "in" else not value.startswith(values)):
                return False
        return True

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.path:
            return
        files, _ = _filesystem(self.path)
        with files.open_input_file(partition.path) as file:
            end = file.size()
            while file.tell() < end:
                content = _Content(file, partition.path.endswith(".gz"))
                fields = _fields(content.head())
                left = int(fields.get("content-length", 0))
                row = {
                    "record_id": fields.get("warc-record-id", "").strip("<>"),
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                if self._passes(row):
                    body, left = self._body(content, fields, left)
                    refers_to = fields.get("warc-refers-to")
                    yield (*row.values(), refers_to and refers_to.strip("<>"), *body)
                content.skip_to_next(left)

    def _body(self, content: _Content, fields: dict[str, str], left: int) -> tuple[tuple, int]:
        """((payload length, digest, payload), unread bytes) of a record."""
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if not fields.get("content-type", "").startswith("application/http"):
            length = left
        else:
            head = content.head()
            left -= len(head) + 4
            length = int(_fields(head).get("content-length", left))
        if fields.get("warc-type") == "revisit" or not (self.with_payload or self.verify):
            return (length, digest, None), left
        payload = content.read(left)
        if self.verify and digest is not None:
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if (len(payload), found) != (length, digest):
                raise ValueError(f"{fields.get('warc-record-id')}: payload and headers differ")
        return (length, digest, payload if self.with_payload else None), 0


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; it gets its final name once all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def _record(self, row: dict, date: str) -> bytes:
        http = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n"
        ).encode()
        revisit = row["record_type"] == "revisit"
        block = http if revisit else http + (row["payload"] or b"")
        fields = {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": date,
            "WARC-Target-URI": row["target_uri"] and urllib.parse.quote(row["target_uri"], safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["payload_digest"]).decode(),
            "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
            "WARC-Profile": revisit and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"

    def write(self, iterator) -> _Written:
        files, root = _filesystem(self.path)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{root}/{name}.part", compression=None) as out:
            info = "software: idstitch\r\nformat: WARC File Format 1.1\r\n".encode()
            out.write(gzip_member(
                f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {date}\r\n"
                f"Content-Type: application/warc-fields\r\nContent-Length: {len(info)}\r\n\r\n".encode() + info + b"\r\n\r\n"
            ))
            for batch in iterator:
                columns = [batch.column(c) for c in batch.schema.names]
                for i in range(batch.num_rows):  # a row at a time, as payloads can be long
                    row = {c: values[i].as_py() for c, values in zip(batch.schema.names, columns)}
                    out.write(gzip_member(self._record(row, date)))
        return _Written(name)

    def commit(self, messages) -> None:
        files, root = _filesystem(self.path)
        for message in messages:
            if message is not None:
                files.move(f"{root}/{message.name}.part", f"{root}/{message.name}")

    def abort(self, messages) -> None:
        files, root = _filesystem(self.path)
        for message in messages:
            if message is not None:
                files.delete_file(f"{root}/{message.name}.part")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: use mode('append') and a new folder")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, *, payload: bool = True, verify: bool = False) -> DataFrame:
    """Records of the archives under ``path``, with filters on headers pushed into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", payload).option("verify", verify).load(path)


def write_pages(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page into new archives under ``path``; equal payloads are stored once.

    The page with the smallest id of those with equal payloads is a
    ``response``; the others are ``revisit`` records that refer to it and hold
    no payload. A NULL payload counts as empty, a NULL URL is left out, and
    pages without an id come after the others. Repeated rows that have the
    smallest id are responses each.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), F.col("id"))).alias("first"))
    marked = rows.join(firsts.select("digest", F.col("first.id").alias("first_id")), "digest")
    revisit = ~F.col("id").eqNullSafe(F.col("first_id"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    pages.sparkSession.dataSource.register(WarcSource)
    marked.select(
        name("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, name("first_id")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.unhex("digest").alias("payload_digest"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)

