"""Reader and writer for compressed files with random access to individual documents.

Files follow the Zstandard seekable format, so any Zstandard tool can decompress one into the
concatenated documents. All integers are little-endian.

    frame ...    one independent Zstandard frame per document
    id table     a skippable frame with an 8-byte id per document
    seek table   a skippable frame with the compressed size, decompressed size and checksum of each
                 frame above, followed by the frame count, a checksum flag and a magic number
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from accessio.llm.batches import lengths_to_offsets, find_run_bounds
from accessio.llm.storage import read_range

# Magic numbers and struct layouts of the seekable format.
ID_TABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))
# Adjacent frames are coalesced into one read, up to roughly this many decompressed bytes.
READ_BYTES = 2**20


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, file: pa.NativeFile, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._ids = bytearray()
        self._entries = bytearray()

    def add(self, doc_id: int, content: bytes) -> None:
        self._ids += struct.pack("<q", doc_id)
        self._add_frame(self._compressor.compress(content), content)

    def finish(self) -> None:
        self._add_frame(_build_skippable_frame(ID_TABLE_MAGIC, self._ids), b"")
        frame_count = len(self._entries) // ENTRY_BYTES
        footer = struct.pack(FOOTER, frame_count, CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._file.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(ENTRY, len(frame), len(content), checksum(content))


class SeekableReader:
    """Loads the id and seek tables eagerly and frames on demand. Raises ``ValueError`` on corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER_BYTES
        frame_count, flags, magic = struct.unpack(
            FOOTER, read_range(file, footer_offset, FOOTER_BYTES)
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or not frame_count:
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = read_range(
            file, footer_offset - frame_count * ENTRY_BYTES, frame_count * ENTRY_BYTES
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        id_table = read_range(file, int(self._offsets[-2]), int(compressed_sizes[-1]))
        if id_table[:HEADER_BYTES] != struct.pack(
            HEADER, ID_TABLE_MAGIC, 8 * (frame_count - 1)
        ):
            raise ValueError("the seek table does not lead to an id table")
        self.doc_ids = np.frombuffer(id_table, "<i8", offset=HEADER_BYTES)
        self.plain_offsets = lengths_to_offsets(decompressed_sizes)

    def read(
        self, frame_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield (indices, contents) for each coalesced read. ``frame_indices`` must be ascending."""
        decompressor = zstandard.ZstdDecompressor()
        run_ids = frame_indices - np.arange(len(frame_indices))
        chunk_ids = self.plain_offsets[frame_indices] // READ_BYTES
        for group_start, group_end in pairwise(find_run_bounds(run_ids, chunk_ids)):
            group = frame_indices[group_start:group_end]
            offsets = self._offsets[group[0] : group[-1] + 2].tolist()
            data = read_range(self._file, offsets[0], offsets[-1] - offsets[0])
            try:
                contents = [
                    decompressor.decompress(data[start - offsets[0] : end - offsets[0]])
                    for start, end in pairwise(offsets)
                ]
            except zstandard.ZstdError as error:
                raise ValueError(
                    f"a frame after offset {offsets[0]} is damaged"
                ) from error
            for frame_index, content in zip(group, contents):
                if checksum(content) != self._checksums[frame_index]:
                    raise ValueError(
                        f"the frame of document {self.doc_ids[frame_index]} is damaged"
                    )
            yield group, contents


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(content)) + content
