"""File I/O on shared storage for Spark tasks. Accepts local paths and any URI that Arrow supports."""

from __future__ import annotations

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def open_for_reading(path: str) -> pa.NativeFile:
    filesystem, location = _locate(path)
    return filesystem.open_input_file(location)


def create(directory: str, filename: str) -> pa.NativeFile:
    filesystem, location = _locate(directory)
    filesystem.create_dir(location)
    return filesystem.open_output_stream(
        f"{location}/{filename}", compression=None, buffer_size=2**20
    )


def unique_attempt_filename(suffix: str) -> str:
    """Return a file name unique to the current task attempt.

    Writers list their files in a manifest, which Spark commits for only one attempt. Orphan files
    from failed or superseded attempts appear in no manifest, so they are never read.
    """
    return f"{TaskContext.get().partitionId():06d}-{uuid4().hex}{suffix}"


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes starting at ``offset``."""
    if offset < 0 or size < 0 or offset + size > file.size():
        raise ValueError(f"the file has no {size} bytes at offset {offset}")
    return file.read_at(size, offset)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
