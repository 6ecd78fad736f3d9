"""Vectorized splitting of text blocks into words, delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from accessio.llm.batches import build_binary_array, flatten_binary_array, expand_ranges
from accessio.llm.hashing import span_hashes


class Words:
    """Word boundaries for a block of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = flatten_binary_array(texts)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] | is_space[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        self.ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return build_binary_array(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), expand_ranges(
            self.offsets[:-1], window_counts
        )

    def window_keys(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return fixed-width keys that are equal if and only if the given windows are equal."""
        if not len(window_starts):
            return np.empty(0, f"S{4 * size}")
        word_ids = self.values().dictionary_encode().indices.to_numpy()
        return (
            sliding_window_view(word_ids, size)[window_starts]
            .view(f"S{4 * size}")
            .ravel()
        )

    def window_numbers(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return dense integer IDs that are equal if and only if the given windows are equal."""
        keys = self.window_keys(window_starts, size)
        key_array = pa.Array.from_buffers(
            pa.binary(4 * size), len(keys), [None, pa.py_buffer(keys)]
        )
        return key_array.dictionary_encode().indices.to_numpy()
