"""Serialise and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = "\r\n\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_HEAD_END = re.compile(rb"\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )


def parse_response(message: bytes) -> tuple[int, bytes]:
    """Return an HTTP response's status code and its payload without chunk framing or trailers."""
    status = _STATUS.match(message)
    header_end = _HEAD_END.search(message)
    if not status or not header_end:
        raise ValueError("bad HTTP head")
    offset, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(message, 0, offset):
        return int(status[1]), message[offset:]
    while size_line := _CHUNK_SIZE.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return int(status[1]), b"".join(chunks)
        if not (line_end := _LINE_END.match(message, size_line.end() + size)):
            break
        chunks.append(message[size_line.end() : line_end.start()])
        offset = line_end.end()
    raise ValueError("bad chunk framing")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record without the trailing ``RECORD_END``, omitting headers set to None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode() + block


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield the headers, content block and error of each record in a plain or gzipped archive.

    Header names are lowercased. After malformed input, parsing resumes at the next version line.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    is_skipping = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = _parse_record(stream)
                is_skipping = record[2] is not None
                yield record
            elif line.strip() and not is_skipping:
                is_skipping = True
                yield {}, b"", "not a record"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, b"", "damaged compression"


def _parse_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, str | None]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return headers, b"", "bad content length"
    # Read in chunks so a bogus Content-Length cannot allocate more memory than the data needs.
    chunks = []
    remaining = int(headers["content-length"])
    while remaining and (chunk := stream.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return (
        (headers, b"", "truncated record")
        if remaining
        else (headers, b"".join(chunks), None)
    )
