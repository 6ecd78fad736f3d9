"""Serialization and parsing of WARC web archive records (ISO 28500)."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping

GZIP_MAGIC = b"\x1f\x8b"
GZIP_BITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    compressor = zlib.compressobj(level=3, wbits=GZIP_BITS)
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return compressor.compress(record) + compressor.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed or gzipped record into headers (with lowercase names) and payload."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_BITS)
    headers, start, end = _locate_block(data)
    if end > len(data):
        raise ValueError("a WARC record is cut off")
    block = data[start:end]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, block
    http_headers, _, body = block.partition(BLANK_LINE)
    is_chunked = (
        _parse_headers(http_headers).get("transfer-encoding", "").lower() == "chunked"
    )
    return headers, b"".join(_iter_http_chunks(body)) if is_chunked else body


def record_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    """Scan an entire archive and yield the stored length of each record."""
    chunks, buffer = iter(chunks), b""

    def read_next_chunk() -> bytes:
        if not (chunk := next(chunks, b"")):
            raise ValueError("a WARC record is cut off")
        return chunk

    while buffer := buffer or next(chunks, b""):
        if buffer.startswith(GZIP_MAGIC[:1]):
            decompressor = zlib.decompressobj(GZIP_BITS)
            length = len(buffer)
            decompressor.decompress(buffer)
            while not decompressor.eof:
                decompressor.decompress(buffer := read_next_chunk())
                length += len(buffer)
            buffer = decompressor.unused_data
            yield length - len(buffer)
        else:
            while BLANK_LINE not in buffer:
                buffer += read_next_chunk()
            length = remaining = _locate_block(buffer)[2] + len(BLANK_LINE)
            while remaining > len(buffer):
                remaining = remaining - len(buffer)
                buffer = read_next_chunk()
            buffer = buffer[remaining:]
            yield length


def _locate_block(data: bytes) -> tuple[dict[str, str], int, int]:
    header_size = data.find(BLANK_LINE)
    headers = _parse_headers(data[: max(header_size, 0)])
    if (
        not data.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC record starts here")
    start = header_size + len(BLANK_LINE)
    return headers, start, start + int(headers["content-length"])


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    position = 0
    while (line_end := body.find(b"\r\n", position)) >= 0:
        if not (size := int(body[position:line_end].partition(b";")[0], 16)):
            return
        yield body[line_end + 2 : line_end + 2 + size]
        position = line_end + 2 + size + 2
