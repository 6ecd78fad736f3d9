"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string (see
``minimisers``). Within each bucket, windows are sorted by their words to get exact counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accessio.llm.batches import Batches, iter_blocks, find_run_bounds
from accessio.llm.corpus import prepare_binary_texts
from accessio.llm.hashing import rolling_hashes
from accessio.llm.minimisers import (
    BUCKET_SKEW_THRESHOLD,
    SPANS_TYPE,
    WindowConfig,
    between,
    merge_by_owner,
    merge_span_lists,
    search_buckets,
    with_spans,
)
from accessio.llm.words import Words


class WordWindows(WindowConfig):
    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        return words.hashes(), words.offsets

    def anchor_hashes(self, units: np.ndarray) -> np.ndarray:
        return rolling_hashes(units, self.anchor)

    def pack(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[start:end]) for start, end in spans]


def remove_repeated_words(
    docs: DataFrame, window: int = 35, crowd: int = BUCKET_SKEW_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` words that is duplicated within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original
    input. For each ``doc_id``, the result has ``n_words``, the ``removed`` word positions as
    half-open spans [``start``, ``end``), and ``text``, the remaining words joined by single spaces.
    No words are removed from null texts or texts shorter than a window, and empty input produces
    empty output. See ``corpus`` for how ids and extra columns are handled. ``crowd`` is the bucket
    skew threshold and does not affect the result.
    """
    texts = prepare_binary_texts(docs)
    window_config = WordWindows(size=window, anchor=max(window // 4, 1))
    spans = search_buckets(
        texts, window_config, partial(_find_repeated_windows, window), crowd
    )
    schema = "doc_id long, n_words long, removed array<struct<start: int, end: int>>, text binary"
    deduplicated = with_spans(texts, spans).mapInArrow(_remove_spans, schema)
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))


def _find_repeated_windows(
    size: int, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word spans in ``strings`` covered by windows that occur more than once."""
    words = Words(strings)
    row_indices, window_starts = words.windows(size)
    keys = words.window_keys(window_starts, size)
    order = np.argsort(keys)
    counts = np.diff(find_run_bounds(keys[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    relative_starts = window_starts[repeated] - words.offsets[row_indices[repeated]]
    return merge_by_owner(
        row_indices[repeated], relative_starts, np.full(len(repeated), size)
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        removed_spans = merge_span_lists(block["spans"])
        n_words, deduplicated_texts = [], []
        for text, spans in zip(block["text"].to_pylist(), removed_spans):
            words = text.split()
            parts = (b" ".join(words[word_slice]) for word_slice in between(spans))
            n_words.append(len(words))
            deduplicated_texts.append(b" ".join(filter(None, parts)))
        columns = {
            "doc_id": block["doc_id"],
            "n_words": pa.array(n_words, pa.int64()),
            "removed": pa.array(removed_spans, SPANS_TYPE),
            "text": pa.array(deduplicated_texts, pa.binary()),
        }
        yield pa.record_batch(columns)
