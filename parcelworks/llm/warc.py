"""Web archives (WARC 1.1): writing one gzip member per record, and reading them back in order.

Files are opened through Arrow's file systems, so a path may lie on a shared disk,
HDFS or an object store, and are read and written as streams: memory holds one
record, never a file. A task writes a file under a name of its own and reports it
in its result; only files that a finished task has reported are read.

Of records with equal payloads only the one with the smallest id is stored in full;
the others are revisits that refer to it and keep the headers of the response.

Defined results: null content is an empty payload; records that repeat an id and its
payload are stored alike; a record that is cut short or whose digest does not match
raises ``ArchiveError``.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.storage import fresh_key, working_path, write_once

CHUNK = 1 << 20
REVISIT_FROM = 100  # bytes; smaller payloads are always stored in full
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")

RECORD = "id bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


class ArchiveError(ValueError):
    """An archive that is damaged or does not follow the format."""


@dataclass
class Record:
    """A record's named fields, and its content block."""

    fields: dict[str, str]
    block: bytes


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path as Spark writes it, and the path inside it."""
    path = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def record_bytes(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = fields | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its content; read one before asking for the next."""
    rest = b""

    def content() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            data = unpacker.unconsumed_tail or rest or stream.read(CHUNK)
            rest = b""
            if not data:
                raise ArchiveError("the archive ends inside a record")
            yield unpacker.decompress(data, CHUNK)
        rest = unpacker.unused_data

    while rest or (rest := stream.read(CHUNK)):
        yield content()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """All records of an archive, in order, framed by their lengths and checked against their block digests."""
    for member in members(stream):
        head = b""
        for data in member:
            head += data
            if b"\r\n\r\n" in head:
                break
        head, _, start = head.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ArchiveError(f"not a record: {version[:40]!r}")
        fields = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["Content-Length"])
        content = b"".join([start, *member])
        if len(content) != length + 4 or not content.endswith(b"\r\n\r\n"):
            raise ArchiveError(f"a record of {length} bytes holds {len(content) - 4}")
        block = content[:length]
        if fields.get("WARC-Block-Digest", "").startswith("sha256:"):
            if fields["WARC-Block-Digest"][7:] != hashlib.sha256(block).hexdigest():
                raise ArchiveError(f"the digest of {fields.get('WARC-Record-ID')} does not match")
        yield Record(fields, block)


def _name(record_id: int | None) -> str:
    return f"<urn:x-page:{'' if record_id is None else record_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(digits) if digits else None


def page_record(record_id: int | None, uri: str | None, payload: bytes, digest: str, first: int | None, when: str) -> bytes:
    """A response with its payload or, if ``first`` is given, a revisit of that record."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _name(record_id),
        "WARC-Date": when,
        "WARC-Target-URI": _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", uri or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is None:
        return record_bytes(fields, head + payload)
    return record_bytes(fields | {"WARC-Refers-To": _name(first), "WARC-Profile": PROFILE}, head)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", content_column: str = "html") -> DataFrame:
    """Write one record per row into archives under ``folder``; returns their ``path`` and number of ``records``."""
    content = F.coalesce(content_column, F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(uri_column).alias("uri"), content.alias("content"),
        F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"),
    )
    firsts = (
        rows.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(fresh_key(F.col("digest")).alias("_digest"), "first")
    )
    firsts = write_once(firsts, "first-records")
    marked = rows.join(firsts, fresh_key(F.col("digest")) == F.col("_digest"), "left").select(
        "id", "uri", "content", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first")
    )
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for record_id, uri, content, digest, first in zip(*batch.columns):
                if out is None:
                    system, inner = file_system(folder)
                    system.create_dir(inner, recursive=True)
                    out = system.open_output_stream(f"{inner}/{path.rpartition('/')[2]}", compression=None)
                payload = content.as_buffer().to_pybytes()
                out.write(page_record(record_id.as_py(), uri.as_py(), payload, digest.as_py(), first.as_py(), when))
                count += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return write_once(marked.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """All records of the archives in column ``path``, one row each; payload digests are checked.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the full payload.
    ``with_payload`` adds the payload itself (null for a revisit).
    """
    schema = RECORD + ", payload binary" * with_payload
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][: len(names)]

    def rows(path: str) -> Iterator[tuple]:
        system, inner = file_system(path)
        with system.open_input_stream(inner, compression=None) as stream:
            for record in read_records(stream):
                fields = record.fields
                head, _, payload = record.block.partition(b"\r\n\r\n")
                digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
                kind = fields["WARC-Type"]
                if kind == "response" and digest != hashlib.sha256(payload).hexdigest():
                    raise ArchiveError(f"the payload digest of {fields['WARC-Record-ID']} does not match")
                size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)
                yield (
                    _number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _number(fields.get("WARC-Refers-To")),
                    int(size[1]) if size else len(payload), digest, payload if kind == "response" else None,
                )[: len(names)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 200 + (len(row[-1] or b"") if with_payload else 0)
                    if size > 4 * CHUNK:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, schema)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new folder of the shared checkpoint folder and read them back."""
    return read_archives(write_archives(pages, working_path(pages, "archives")))
