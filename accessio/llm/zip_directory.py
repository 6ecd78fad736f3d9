"""List the members of a ZIP file from its central directory without extracting them."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from accessio.llm.storage import read_range

# ZIP record signatures and struct formats. Fields not needed to locate data are skipped.
END_OF_CENTRAL_DIR = b"PK\x05\x06", "<4sH4xHIIH"
ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", "<4s12xI12xQQQ"
CENTRAL_DIR_ENTRY = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
ZIP64_EXTRA = 0x0001
SEE_ZIP64 = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF
STORED, DEFLATED = 0, 8
IS_ENCRYPTED, HAS_UTF8_NAME = 0x0001, 0x0800

CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    header_offset: int
    packed_size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in central directory order. Raise ``ValueError`` for an invalid ZIP."""
    count, size, offset = _find_central_directory(file)
    directory = read_range(file, offset, size)
    position = 0
    members = []
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = _unpack(
            CENTRAL_DIR_ENTRY, directory, position
        )
        position += _record_size(CENTRAL_DIR_ENTRY)
        name = directory[position : position + lengths[0]]
        extra = directory[position + lengths[0] : position + lengths[0] + lengths[1]]
        position += sum(lengths)
        if flags & IS_ENCRYPTED:
            raise ValueError(f"{name!r} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        encoding = "utf-8" if flags & HAS_UTF8_NAME else "cp437"
        members.append(
            Member(name.decode(encoding), method, header_offset, compressed_size)
        )
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data, found by reading its variable-length local header."""
    header = read_range(file, member.header_offset, _record_size(LOCAL_HEADER))
    return member.header_offset + len(header) + sum(_unpack(LOCAL_HEADER, header))


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.packed_size, CHUNK_BYTES):
        chunk = read_range(
            file, start + bytes_read, min(CHUNK_BYTES, member.packed_size - bytes_read)
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(),
        _record_size(ZIP64_LOCATOR)
        + _record_size(END_OF_CENTRAL_DIR)
        + LONGEST_COMMENT,
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    position = max(tail_size - _record_size(END_OF_CENTRAL_DIR) + 1, 0)
    while (
        position := tail.rfind(
            END_OF_CENTRAL_DIR[0], 0, position + len(END_OF_CENTRAL_DIR[0]) - 1
        )
    ) >= 0:
        disk_number, *directory, comment_size = _unpack(
            END_OF_CENTRAL_DIR, tail, position
        )
        if position + _record_size(END_OF_CENTRAL_DIR) + comment_size == tail_size:
            break
    else:
        raise ValueError("the file does not end in a ZIP directory")
    locator = position - _record_size(ZIP64_LOCATOR)
    if locator >= 0 and tail.startswith(ZIP64_LOCATOR[0], locator):
        [offset] = _unpack(ZIP64_LOCATOR, tail, locator)
        disk_number, *directory = _unpack(
            ZIP64_END_OF_CENTRAL_DIR,
            read_range(file, offset, _record_size(ZIP64_END_OF_CENTRAL_DIR)),
        )
    if disk_number:
        raise ValueError("the file is one part of a split ZIP")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values, in order, with those from the ZIP64 extra field."""
    overflow_count = values.count(SEE_ZIP64)
    position = 0
    while overflow_count and position + 4 + 8 * overflow_count <= len(extra):
        header_id, size, *zip64_values = struct.unpack_from(
            f"<HH{overflow_count}Q", extra, position
        )
        if header_id == ZIP64_EXTRA:
            return [
                zip64_values.pop(0) if value == SEE_ZIP64 else value for value in values
            ]
        position += 4 + size
    if overflow_count:
        raise ValueError("an entry lacks its ZIP64 sizes")
    return values


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack(
    record: tuple[bytes, str], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record
    if not data.startswith(signature, position) or position + _record_size(
        record
    ) > len(data):
        raise ValueError(f"a ZIP record {signature!r} is missing or cut off")
    return struct.unpack_from(struct_format, data, position)[1:]
