"""Compute exact overlaps between the shingle sets of texts within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from accessio.llm.batches import find_run_bounds
from accessio.llm.words import Words

# Maximum number of shingles per matrix multiplication.
MATRIX_COLUMNS = 4096


class ShingleSets:
    """A collection of shingle sets, stored as distinct (row index, shingle id) pairs."""

    def __init__(self, rows: np.ndarray, shingles: np.ndarray):
        self.rows, self.shingles = rows, shingles
        self.sizes = np.bincount(rows)

    def links(self, threshold: Fraction) -> np.ndarray:
        """Return the adjacency matrix for Jaccard similarity >= ``threshold`` (no self-loops)."""
        overlap = self._count_common()
        adjacency = _meets_threshold(
            overlap, self.sizes[:, None] + self.sizes - overlap, threshold
        )
        np.fill_diagonal(adjacency, False)
        return adjacency

    def near_consensus(self, voter_mask: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Flag sets whose similarity to the majority-vote shingle set meets ``threshold``."""
        shingles, votes = np.unique(
            self.shingles[voter_mask[self.rows]], return_counts=True
        )
        consensus = shingles[2 * votes > voter_mask.sum()]
        in_consensus = np.isin(self.shingles, consensus)
        overlap = np.bincount(self.rows[in_consensus], minlength=len(self.sizes))
        return _meets_threshold(
            overlap, self.sizes + len(consensus) - overlap, threshold
        )

    def _count_common(self) -> np.ndarray:
        order = np.argsort(self.shingles)
        doc_freqs = np.diff(find_run_bounds(self.shingles[order]))
        rows = self.rows[order[np.repeat(doc_freqs > 1, doc_freqs)]]
        columns = np.repeat(
            np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
        )
        overlap = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        for start, end in pairwise(find_run_bounds(columns // MATRIX_COLUMNS)):
            matrix = np.zeros(
                (len(overlap), columns[end - 1] % MATRIX_COLUMNS + 1), np.float32
            )
            matrix[rows[start:end], columns[start:end] % MATRIX_COLUMNS] = 1
            overlap += (matrix @ matrix.T).astype(np.int64)
        return overlap


def iter_shingle_sets(
    texts: pa.Array, shingle_size: int, bounds: np.ndarray
) -> Iterator[tuple[slice, ShingleSets]]:
    """Yield the row slice and sets for each range in ``bounds``. Every text must have a shingle."""
    words = Words(texts)
    rows, window_starts = words.windows(shingle_size)
    entries = np.sort(rows << 32 | words.window_numbers(window_starts, shingle_size))
    entries = entries[find_run_bounds(entries)[:-1]]
    groups = np.split(entries, np.searchsorted(entries, bounds[1:-1] << 32))
    for (start, end), group in zip(pairwise(bounds), groups):
        yield slice(start, end), ShingleSets((group >> 32) - start, group & 0xFFFFFFFF)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest row index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        propagated = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(propagated, labels):
            return labels
        labels = propagated[propagated]


def _meets_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator
