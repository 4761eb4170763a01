"""WARC archives: a deduplicating writer and a sequential, verifying reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.llm.storage import stored

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 16
COMPRESSION = 2
BATCH_BYTES = 8 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _folder(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors reach."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, one after the other, from small reads."""
    data = stream.read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not data:
                raise ValueError("archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _holds(digest: str | None, data: bytes) -> bool:
    """Whether `algorithm:value` is the data's digest, in base32 or hex; true without one or for an unknown algorithm."""
    algorithm, _, value = (digest or "").partition(":")
    if not value or algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm.lower(), data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def parsed(content: bytes) -> dict:
    """A record's values, framed by its content length; ValueError if the length or a given digest doesn't hold.

    The payload is the body of an HTTP message and the whole block of any other record. Optional headers may be missing.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    block = rest[:length]
    if not head.startswith(b"WARC/1.") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's content length doesn't match its content")
    if not _holds(fields.get("warc-block-digest"), block):
        raise ValueError("a record's block digest doesn't match its content")
    kind, message = fields.get("warc-type"), fields.get("content-type", "").startswith("application/http")
    http, _, body = block.partition(b"\r\n\r\n") if message else (b"", b"", block)
    payload, digest, given = None if kind == "revisit" else body, fields.get("warc-payload-digest"), _fields(http)
    # digests of chunked or cut bodies may be those of the body as it was before
    if payload is not None and "transfer-encoding" not in given and "warc-truncated" not in fields and not _holds(digest, payload):
        raise ValueError("a record's payload doesn't match its digest")
    size = given.get("content-length", "") if payload is None else str(len(payload))

    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value.removeprefix("-").isdecimal() else None

    return {
        "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": int(size) if size.isdecimal() else None,
        "payload_digest": digest.partition(":")[2] if digest else None if payload is None else base32_sha1(payload), "record_type": kind,
        "refers_to": page("warc-refers-to"), "record_id": fields.get("warc-record-id"), "refers_to_id": fields.get("warc-refers-to"),
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of pages (page_id, url, html) as a record and return the archives' paths, one row each.

    Of the pages with one payload of at least `min_revisit_bytes`, that with the smallest page_id holds it and the
    others refer to it; smaller payloads are always written. Null html is an empty payload. A row that repeats the
    smallest page_id is a response again; pages without an id refer to one with an id, if there is any. Archives
    get new names under `folder`, so a task that runs again leaves an unlisted file at worst.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("_key"))
    # one small row for each distinct payload; stored, so that the join below can split the rows of a frequent one
    first = stored(keyed.groupBy("_key").agg(F.min("page_id").alias("_first")))
    refers = F.when((F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    records = keyed.join(first, "_key").select("page_id", "url", "payload", refers.cast("long").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _folder(folder)
        files.create_dir(root)
        paths, out = [], None
        for batch in batches:
            for page_id, url, content, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{root}/{uuid.uuid4()}.warc.gz")
                    out = files.open_output_stream(paths[-1], compression=None)
                out.write(record(page_id, url, content, refers_to))
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return stored(records.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives at `path`: url, payload size and digest, type, ids and the payload.

    Archives of any writer can be read if each record is a gzip member of its own. `record_id` and `refers_to_id` are
    the ids as they stand there; `page_id` and `refers_to` are the page numbers in those that `write_archives` gave, else
    null. Records of all types are returned, also those that describe the archive or a request. Each file is read from start to end by one task, a record at a time; lengths and digests are verified, and a
    damaged archive fails the job. A revisit has the size and digest of the payload it refers to, and no payload.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "record_id string, refers_to_id string"
              + ", payload binary" * with_payload)
    names = [field.split()[0] for field in schema.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=False)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for content in members(stream):
                        rows.append(parsed(content))
                        size += len(content)
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    return archives.select("path").mapInArrow(read, schema)
