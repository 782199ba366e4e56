"""Streaming reader and writer for WARC 1.1 files (ISO 28500). Records are processed in chunks to bound memory use."""

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import IO, Any
from urllib.parse import quote

from pyarrow import fs

Chunk = dict[str, Any]

_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 31
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_LINE_BYTES = 1 << 24
# Standard profile URI for a revisit record whose payload is identical to that of an existing response.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3"}.get(scheme, scheme) + colon + rest)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _build_headers(record: Chunk, captured_at: str) -> bytes:
    """Build the record's WARC header and the HTTP header that starts its content block."""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {record['payload_bytes']}\r\n\r\n"
    is_revisit = record["record_type"] == "revisit"
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            record["url"] or _UNKNOWN_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "X-Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def write_record(archive: IO[bytes], chunks: Iterable[Chunk], captured_at: str) -> None:
    """Append one record as a separate gzip member. Chunks must be in order; duplicates are skipped."""
    chunks = iter(chunks)
    record = next(chunks)
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    size = 0
    next_chunk_no = 0
    archive.write(compressor.compress(_build_headers(record, captured_at)))
    for chunk in chain([record], chunks):
        if chunk["chunk_no"] == next_chunk_no:
            digest.update(chunk["data"])
            archive.write(compressor.compress(chunk["data"]))
            size = size + len(chunk["data"])
            next_chunk_no = next_chunk_no + 1
    declared = record["payload_bytes"], record["payload_digest"]
    if (
        size
        if record["record_type"] == "revisit"
        else (size, _base32(digest)) != declared
    ):
        raise ValueError(
            f"The chunks of {record['record_id']} don't add up to its declared payload"
        )
    archive.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_fields(archive: IO[bytes], max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to the next blank line or ``max_bytes``. Return them with the number of bytes read."""
    fields, bytes_read = {}, 0
    while True:
        line = archive.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        if not line.strip():
            return fields, bytes_read
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()


def read_archive(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record of a plain or compressed archive in chunks. A record with no payload yields one empty chunk."""
    file_system, fs_path = open_file_system(path)
    with io.BufferedReader(file_system.open_input_stream(fs_path), 1 << 16) as archive:
        while line := archive.readline(_MAX_HEADER_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(archive, path, chunk_bytes)
            elif line.strip():
                raise ValueError(
                    f"{path} holds {line[:40]!r} where a record should begin"
                )


def _read_record(archive: IO[bytes], path: str, chunk_bytes: int) -> Iterator[Chunk]:
    fields, _ = _read_fields(archive, _MAX_HEADER_LINE_BYTES)
    if not fields.get("content-length", "").isdigit():
        raise ValueError(f"{path} holds a record without a length")
    size = int(fields["content-length"])
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, header_bytes = _read_fields(
            archive, min(size, _MAX_HEADER_LINE_BYTES)
        )
        size -= header_bytes
    is_revisit = fields.get("warc-type") == "revisit"
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    url = fields.get("warc-target-uri", _UNKNOWN_URL)
    record = {
        "archive": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None,
        "url": None if url == _UNKNOWN_URL else url,
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": (
            int(http_fields.get("content-length", 0)) if is_revisit else size
        ),
        "payload_digest": declared_digest if algorithm == "sha1" else None,
    }
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = archive.read(read_size)
        if len(data) < read_size:
            raise EOFError(f"{path} ends within record {record['record_id']}")
        digest.update(data)
        bytes_read += read_size
        progress = {
            "read_bytes": bytes_read,
            "read_digest": _base32(digest),
            "last_chunk": bytes_read == size,
        }
        yield {**record, "chunk_no": chunk_no, "data": data, **progress}
        if bytes_read == size:
            return
