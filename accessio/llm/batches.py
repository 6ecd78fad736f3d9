"""Helpers for processing a task's Arrow batches in size-bounded blocks, as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Small enough that arrays with several numbers per word still fit in the CPU cache.
BLOCK_BYTES = 2**19

Batches = Iterable[pa.RecordBatch]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]


def iter_blocks(
    batches: Batches, column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``block_bytes`` bytes in a binary column, never splitting a value."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_binary_array(batch[column])
            for start, end in pairwise(find_run_bounds(offsets[:-1] // block_bytes)):
                yield batch.slice(start, end - start)


def iter_grouped_blocks(
    batches: Batches, key: list[str], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks like ``iter_blocks``, keeping rows with the same key in one block.

    The input must be sorted by the numeric ``key`` columns.
    """
    pending: list[pa.RecordBatch] = []
    for block in iter_blocks(batches, column, block_bytes):
        last_group_start = find_run_bounds(*(block[name].to_numpy() for name in key))[
            -2
        ]
        if last_group_start or (
            pending and any(pending[-1][name][-1] != block[name][0] for name in key)
        ):
            yield pa.concat_batches([*pending, block.slice(0, last_group_start)])
            pending = []
        pending.append(block.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
