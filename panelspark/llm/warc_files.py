"""Streaming, record-at-a-time I/O for the WARC 1.1 format (ISO 28500), for use inside tasks."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

Fields = list[tuple[str, str]]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, unescaped) to an Arrow filesystem and path."""
    uri = path if path.startswith("/") else quote(path, safe=":/@")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create_archive(path: str) -> BinaryIO:
    """Open a new file for writing :func:`packed_record` output, with no further compression."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def format_warc_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``Name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def packed_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that it can be read from its offset."""
    digest = format_warc_digest(hashlib.sha1(block).digest())
    headers = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (format_fields(headers.items()), block)
    return zlib.compress(record, wbits=_GZIP_WBITS)


def parse_fields(lines: bytes) -> Fields:
    """Parse ``Name: value`` lines, lowercasing names and unfolding indented continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", lines.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def parse_http_message(block: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and body. The body is not decoded."""
    head, *body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    first_line, _, headers = head.partition(b"\n")
    return (
        first_line.decode(errors="replace").strip(),
        parse_fields(headers),
        b"".join(body),
    )


def _read_record(stream: BinaryIO) -> tuple[Fields, bytes]:
    lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
    headers = parse_fields(b"".join(lines))
    length = dict(headers).get("content-length", "")
    if not length.isdecimal() or len(block := stream.read(int(length))) < int(length):
        raise ValueError("a record is cut short or has no length")
    return headers, block


def read_archive(path: str) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's headers and block from a plain or ``.gz`` file. Raise if it is corrupt."""
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_stream(fs_path), 2**20) as stream:
        try:
            for line in filter(bytes.strip, stream):
                if not line.startswith(b"WARC/"):
                    raise ValueError("a record does not start with its version")
                yield _read_record(stream)
        except (OSError, ValueError) as error:
            raise ValueError(
                f"{path} cannot be read as a WARC file: {error}"
            ) from error
