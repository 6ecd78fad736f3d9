"""Exact substring deduplication of a corpus using suffix arrays.

The corpus's suffix array is too large for one task, but suffixes with a common prefix of
``shortest`` bytes also share that prefix's minimiser. The array is therefore built per bucket (see
``minimisers``) and scanned for maximal repeats (see ``suffix_array``). A bucket contains every
occurrence of its repeats, but only within the range its minimiser covers, so a long repeat is
found as overlapping fragments. This is sufficient for removal; ``maximal_repeats`` also extends
the fragments to their full length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from accessio.llm.batches import (
    Batches,
    iter_blocks,
    flatten_binary_array,
    expand_ranges,
    find_run_bounds,
)
from accessio.llm.corpus import prepare_binary_texts
from accessio.llm.hashing import byte_window_hashes
from accessio.llm.minimisers import (
    BUCKET_SKEW_THRESHOLD,
    SPANS_TYPE,
    SCAN_CHUNK_SIZE,
    WindowConfig,
    between,
    merge_by_owner,
    merge_span_lists,
    search_buckets,
    with_spans,
)
from accessio.llm.suffix_array import (
    LEFT_DIVERSE,
    EnhancedSuffixArray,
    common_prefix_length,
)
from accessio.operators.frames import aggregate_by_key, union_all
from accessio.operators.running import RunningSum, with_running_aggregates
from accessio.runtime.scratch import materialize

MARKED_SCHEMA = "doc_id long, text binary, pieces array<struct<start: int, end: int>>"
SUFFIX_KEY_TYPE = pa.struct([("left", pa.int32()), ("digest", pa.string())])
MEMBERSHIP_SCHEMA = pa.schema(
    [("name", SUFFIX_KEY_TYPE), ("repeat", pa.string()), ("length", pa.int32())]
)


class ByteWindows(WindowConfig):
    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary_array(texts)

    def anchor_hashes(self, units: np.ndarray) -> np.ndarray:
        return byte_window_hashes(units, self.anchor)

    def pack(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        return [text[start:end] for start, end in spans]


def remove_repeated_bytes(
    docs: DataFrame, shortest: int = 200, crowd: int = BUCKET_SKEW_THRESHOLD
) -> DataFrame:
    """Remove all repeated substrings of at least ``shortest`` UTF-8 bytes.

    Every occurrence is removed, including the first. Occurrences may overlap or appear in the same
    document, but never span documents.

    Returns one row per ``doc_id`` with ``n_bytes``, the merged ``removed`` spans (``start``
    inclusive, ``end`` exclusive) and the remaining bytes in ``kept``, which is binary because a
    span boundary may split a character. Nothing is removed from null texts or texts shorter than
    ``shortest``, and empty input produces empty output. See ``corpus`` for how IDs and extra
    columns are handled. ``crowd`` is the bucket skew threshold and does not affect the result.
    """
    texts_df = prepare_binary_texts(docs)

    def find_repeated_spans(
        strings: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return merge_by_owner(*_find_longest_repeats(shortest, strings, nested=False))

    spans_df = search_buckets(
        texts_df, _build_byte_windows(shortest), find_repeated_spans, crowd
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return with_spans(texts_df, spans_df).mapInArrow(_remove_spans, schema)


def maximal_repeats(
    docs: DataFrame, shortest: int = 200, crowd: int = BUCKET_SKEW_THRESHOLD
) -> DataFrame:
    """Return all occurrences of maximal repeats of at least ``shortest`` bytes.

    A repeat is maximal if it cannot be extended in either direction without losing an occurrence.
    Each row contains ``repeat`` (its SHA-256), ``length``, ``n_occurrences``, and the ``doc_id``
    and ``start`` of one occurrence. Input is handled as in ``remove_repeated_bytes``. All nested
    repeats are included, so a periodic run of n bytes can produce about n * n / 2 occurrences.
    """
    texts_df = prepare_binary_texts(docs)
    find_repeats = partial(_find_longest_repeats, shortest)
    fragments_df = search_buckets(
        texts_df, _build_byte_windows(shortest), find_repeats, crowd
    )
    marked_df = with_spans(texts_df, fragments_df).filter("spans IS NOT NULL")
    marked_df = materialize(marked_df.mapInArrow(_mark_runs, MARKED_SCHEMA))
    suffixes_df = _left_diverse_suffixes(marked_df, shortest)

    # LCP intervals that span slices are deferred to the next pass, with each suffix truncated to
    # the prefix it shares outside its slice. Few distinct suffixes remain, and slice size doubles.
    pass_results = []
    while not (pass_results and suffixes_df.isEmpty()):
        memberships_df = suffixes_df.join(
            _scan_in_slices(suffixes_df, shortest, crowd << len(pass_results)), "name"
        )
        is_unresolved = isnull("repeat")
        pass_results.append(
            memberships_df.filter(~is_unresolved).select(
                "repeat", "length", "doc_id", "start"
            )
        )
        shared_prefix = substring("suffix", 1, col("length"))
        suffixes_df = _with_suffix_key(
            memberships_df.filter(is_unresolved).withColumn("suffix", shared_prefix)
        )
    occurrences_df = materialize(union_all(pass_results))
    counts_df = aggregate_by_key(
        occurrences_df, ["repeat", "length"], count("*").alias("n_occurrences")
    )
    return counts_df.join(occurrences_df, ["repeat", "length"])


def _left_diverse_suffixes(marked_df: DataFrame, shortest: int) -> DataFrame:
    """Return the suffixes of fragments that cannot extend left because preceding bytes differ."""
    start = col("start")
    left_byte = conv(F.hex(substring("text", start, 1)), 16, 10).cast("int")
    fragments_df = marked_df.select("doc_id", "text", inline("pieces")).select(
        "doc_id",
        "start",
        "end",
        when(start > 0, left_byte).otherwise(LEFT_DIVERSE).alias("left"),
        xxhash64(substring("text", start + 1, shortest)).alias("bucket"),
    )
    is_diverse = (F.min("left") == LEFT_DIVERSE) | (F.min("left") != F.max("left"))
    diverse_buckets_df = aggregate_by_key(
        fragments_df, ["bucket"], is_diverse.alias("is_diverse")
    ).filter("is_diverse")
    fragment_list = collect_list(struct("start", "end", "left", "bucket")).alias(
        "heads"
    )
    doc_fragments_df = (
        fragments_df.join(diverse_buckets_df, "bucket")
        .groupBy("doc_id")
        .agg(fragment_list)
    )
    return _with_suffix_key(
        marked_df.join(doc_fragments_df, "doc_id")
        .select("doc_id", "text", inline("heads"))
        .withColumn("suffix", substring("text", start + 1, col("end") - start))
    )


def _with_suffix_key(suffixes_df: DataFrame) -> DataFrame:
    suffix_key = struct("left", sha2("suffix", 256).alias("digest")).alias("name")
    return materialize(
        suffixes_df.select("doc_id", "start", "bucket", "left", "suffix", suffix_key)
    )


def _scan_in_slices(
    suffixes_df: DataFrame, shortest: int, slice_size: int
) -> DataFrame:
    """Scan each bucket's sorted distinct suffixes in slices; see ``_iter_repeat_memberships``."""
    distinct_df = suffixes_df.groupBy("bucket", "name", "left", "suffix").agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_aggregates(
        materialize(distinct_df),
        ["bucket"],
        ["suffix", "left"],
        rank=RunningSum(lit(1)),
    )
    prev_row_slice, own_slice, next_row_slice = (
        floor((col("rank") + offset) / slice_size) for offset in (-1, 0, 1)
    )
    slice_ids = explode(sequence(greatest(prev_row_slice, lit(0)), next_row_slice))
    sliced_df = ranked_df.withColumn("slice", slice_ids).withColumn(
        "is_own", col("slice") == own_slice
    )
    sliced_df = sliced_df.repartition("bucket", "slice").sortWithinPartitions(
        "bucket", "slice"
    )
    return materialize(
        sliced_df.mapInArrow(
            partial(_scan, shortest), from_arrow_schema(MEMBERSHIP_SCHEMA)
        )
    )


def _build_byte_windows(shortest: int) -> ByteWindows:
    return ByteWindows(
        size=shortest, anchor=shortest // 32 * 8 or max(shortest // 4, 1)
    )


def _find_longest_repeats(
    shortest: int, strings: pa.Array, nested: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset and length of the longest maximal repeat at each repeat start.

    If ``nested`` is false, skip occurrences contained in one that starts a byte earlier.
    """
    data, offsets = flatten_binary_array(strings)
    text = data.tobytes()
    max_lengths = np.zeros(len(data), np.int32)
    for starts, left_bytes in _iter_candidate_suffixes(shortest, data, offsets):
        ends = offsets[np.searchsorted(offsets, starts, "right")]
        suffixes = (
            text[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )
        max_lengths[starts] = _repeat_lengths(shortest, suffixes, left_bytes)
    if not nested:
        max_lengths[1:][max_lengths[1:] < max_lengths[:-1]] = 0
    repeat_starts = np.flatnonzero(max_lengths)
    row_indices = np.searchsorted(offsets, repeat_starts, "right") - 1
    return row_indices, repeat_starts - offsets[row_indices], max_lengths[repeat_starts]


def _repeat_lengths(
    shortest: int, suffixes: Iterable[bytes], left_bytes: np.ndarray
) -> np.ndarray:
    """Return the length of the longest maximal repeat that prefixes each suffix, or 0 if none."""
    suffix_to_id: dict[bytes, int] = {}
    suffix_ids = np.fromiter(
        (suffix_to_id.setdefault(suffix, len(suffix_to_id)) for suffix in suffixes),
        np.int32,
    )
    distinct_suffixes = list(suffix_to_id)
    left_by_id = np.empty(len(suffix_to_id), left_bytes.dtype)
    left_by_id[suffix_ids] = left_bytes
    left_by_id[suffix_ids[left_by_id[suffix_ids] != left_bytes]] = LEFT_DIVERSE

    # Insert duplicated suffixes twice so they are still detected as repeats.
    entry_ids = np.repeat(
        np.arange(len(distinct_suffixes)), np.minimum(np.bincount(suffix_ids), 2)
    )
    suffix_array = EnhancedSuffixArray(
        [distinct_suffixes[suffix_id] for suffix_id in entry_ids.tolist()],
        left_by_id[entry_ids].tolist(),
    )
    # Reverse the scan to visit outer intervals first, so longer nested repeats overwrite them.
    lengths_by_rank = np.zeros(len(entry_ids), np.int32)
    lengths_by_id = np.zeros(len(distinct_suffixes), np.int32)
    for length, low, high in reversed(list(suffix_array.maximal_repeats(shortest))):
        lengths_by_rank[low:high] = length
    lengths_by_id[entry_ids[suffix_array.order]] = lengths_by_rank
    return lengths_by_id[suffix_ids]


def _iter_candidate_suffixes(
    shortest: int, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate suffix offsets and preceding bytes in chunks of about ``SCAN_CHUNK_SIZE``.

    Suffixes with the same first ``shortest`` bytes form a subtree, which is never split across
    chunks. A subtree has no maximal repeat if all its suffixes follow the same byte. Subtrees are
    identified by hash; collisions only add extra candidates.
    """
    positions = expand_ranges(offsets[:-1], np.diff(offsets) - shortest + 1)
    preceding_bytes = np.roll(data, 1).astype(np.int16)
    preceding_bytes[offsets[:-1]] = LEFT_DIVERSE
    hashes = np.concatenate(
        [
            byte_window_hashes(data[chunk[0] : chunk[-1] + shortest], shortest)[
                chunk - chunk[0]
            ]
            for chunk in np.array_split(positions, len(data) // SCAN_CHUNK_SIZE + 1)
            if len(chunk)
        ]
    )
    n_chunks = len(positions) // SCAN_CHUNK_SIZE + 1
    chunk_ids = (hashes % np.uint64(n_chunks)).astype(np.min_scalar_type(n_chunks))
    for chunk_id in range(n_chunks):
        order = np.flatnonzero(chunk_ids == chunk_id)
        order = order[np.argsort(hashes[order])]
        starts = positions[order]
        bounds = find_run_bounds(hashes[order])
        left_bytes = preceding_bytes[starts]
        counts = np.diff(bounds)
        min_left = np.minimum.reduceat(left_bytes, bounds[:-1])
        max_left = np.maximum.reduceat(left_bytes, bounds[:-1])
        is_candidate = np.repeat(
            (counts > 1) & ((min_left == LEFT_DIVERSE) | (min_left != max_left)), counts
        )
        if is_candidate.any():
            yield starts[is_candidate], left_bytes[is_candidate]


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        texts, removed_spans = block["text"].to_pylist(), merge_span_lists(
            block["spans"]
        )
        deduplicated_texts = [
            b"".join(text[segment] for segment in between(spans))
            for text, spans in zip(texts, removed_spans)
        ]
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": pa.array(removed_spans, SPANS_TYPE),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
        yield pa.record_batch(columns)


def _mark_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pair each fragment's start with the end of its merged run, which no repeat extends past."""
    for block in iter_blocks(batches, "text"):
        fragments = []
        for spans, runs in zip(
            block["spans"].to_pylist(), merge_span_lists(block["spans"])
        ):
            starts, ends = [span["start"] for span in spans], [end for _, end in runs]
            fragments.append([(start, ends[bisect(ends, start)]) for start in starts])
        texts = block.select(["doc_id", "text"])
        yield texts.append_column("pieces", pa.array(fragments, SPANS_TYPE))


def _scan(shortest: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    slices = (
        list(slice_rows)
        for _, slice_rows in groupby(rows, itemgetter("bucket", "slice"))
    )
    memberships = chain.from_iterable(
        map(partial(_iter_repeat_memberships, shortest), slices)
    )
    while batch_rows := list(islice(memberships, 10_000)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), schema=MEMBERSHIP_SCHEMA
        )


def _iter_repeat_memberships(
    shortest: int, rows: list[dict]
) -> Iterator[tuple[dict, str | None, int]]:
    """Yield (suffix key, repeat digest, length) for maximal repeats fully contained in a slice.

    ``rows`` includes the boundary row from each adjacent slice. A prefix shared with a boundary
    row is reported by its length, with None as the digest.
    """
    slice_rows = [row for row in rows if row["is_own"]]
    boundary_suffixes = [row["suffix"] for row in rows if not row["is_own"]]
    boundary_lcps = [
        max(
            (
                common_prefix_length(row["suffix"], suffix)
                for suffix in boundary_suffixes
            ),
            default=0,
        )
        for row in slice_rows
    ]
    yield from (
        (row["name"], None, lcp)
        for row, lcp in zip(slice_rows, boundary_lcps)
        if lcp >= shortest
    )

    # Insert duplicated suffixes twice so they are still detected as repeats.
    entries = slice_rows + [row for row in slice_rows if row["copies"] > 1]
    suffix_array = EnhancedSuffixArray(
        *([row[column] for row in entries] for column in ("suffix", "left"))
    )
    for length, low, high in suffix_array.maximal_repeats(shortest):
        member_indices = [
            idx for idx in suffix_array.order[low:high] if idx < len(slice_rows)
        ]
        if length > boundary_lcps[member_indices[0]]:
            repeat_digest = hashlib.sha256(
                slice_rows[member_indices[0]]["suffix"][:length]
            ).hexdigest()
            yield from (
                (slice_rows[idx]["name"], repeat_digest, length)
                for idx in member_indices
            )
