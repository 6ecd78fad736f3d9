"""Co-locate duplicate windows in a corpus without shuffling every window.

A window's minimiser is the anchor (a shorter substring) with the smallest hash. Identical windows
share a minimiser, as do long runs of adjacent windows. Each run is shuffled to its minimiser's
bucket as one packed string, or super-k-mer (Deorowicz et al., "KMC 2", 2015). A first pass counts
only the minimisers: a run with a unique minimiser contains no duplicate window and is filtered
out, which avoids most of the shuffle for typical text.

Bucket sizes are bounded. Buckets with more than ``skew_threshold`` strings are deduplicated before
searching. Any that still exceed it are split into single windows and repartitioned by window hash.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from accessio.llm.batches import (
    Batches,
    iter_blocks,
    merge_spans,
    lengths_to_offsets,
    find_run_bounds,
    iter_grouped_blocks,
)
from accessio.operators.frames import aggregate_by_key
from accessio.runtime.scratch import materialize

# Sorting this many strings of a few hundred bytes each takes a few hundred megabytes.
BUCKET_SKEW_THRESHOLD = 40_000
# Number of windows hashed at a time, regardless of text length.
SCAN_CHUNK_SIZE = 2**16
RUN_FIELDS = ("bucket", "start", "length")
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# Takes packed strings and returns the string index, start and length of each span found.
SearchFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig(ABC):
    """Defines windows of ``size`` units (e.g. bytes or words) with anchors of ``anchor`` units."""

    size: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.size:
            raise ValueError(f"no anchor of {self.anchor} fits a window of {self.size}")

    @abstractmethod
    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one integer per unit, and each text's start offset plus the final end offset."""

    @abstractmethod
    def anchor_hashes(self, units: np.ndarray) -> np.ndarray:
        """Hash every sequence of ``anchor`` consecutive units."""

    @abstractmethod
    def pack(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        """Pack the units of each (start, end) span into a separate string."""


def search_buckets(
    texts: DataFrame,
    windows: WindowConfig,
    search: SearchFn,
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Run ``search`` per bucket and return each span's ``doc_id``, ``start`` and ``length``.

    Any window duplicated in the corpus is guaranteed to be duplicated in the input to ``search``.
    """
    schema = "doc_id long, bucket long, start int, length int"
    runs = materialize(texts.mapInArrow(partial(_list_runs, windows), schema))
    shared_buckets = materialize(runs.groupBy("bucket").count().filter("count > 1"))
    search_strings = partial(_apply_search, search)

    def pack_buckets(buckets: DataFrame) -> DataFrame:
        runs_by_doc = runs.join(buckets.select("bucket"), "bucket").groupBy("doc_id")
        runs_by_doc = runs_by_doc.agg(collect_list(struct(*RUN_FIELDS)).alias("runs"))
        texts_with_runs = texts.join(runs_by_doc, "doc_id").withColumnRenamed(
            "doc_id", "owner"
        )
        return _pack_runs(
            windows, texts_with_runs.withColumn("copies", lit(1).cast("long"))
        )

    def search_skewed(strings: DataFrame) -> DataFrame:
        with_counts = strings.join(
            aggregate_by_key(strings, ["bucket"], F.count("*").alias("count")), "bucket"
        )
        single_windows = _split_into_windows(windows, with_counts.filter(is_skewed))
        unskewed_spans = search_strings(with_counts.filter(~is_skewed))
        return unskewed_spans.unionByName(
            apply_to_distinct_strings(single_windows, search_strings)
        )

    is_skewed = col("count") > skew_threshold
    spans = search_strings(pack_buckets(shared_buckets.filter(~is_skewed)))
    if not (skewed := shared_buckets.filter(is_skewed)).isEmpty():
        spans = spans.unionByName(
            apply_to_distinct_strings(pack_buckets(skewed), search_skewed)
        )
    return spans.withColumnRenamed("owner", "doc_id")


def apply_to_distinct_strings(
    strings: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate the strings, apply ``func``, and join its results back to every occurrence."""
    digest = unhex(sha2("packed", 256))
    distinct = strings.groupBy("bucket", "length", "packed").agg(
        F.sum("copies").alias("copies")
    )
    spans = func(distinct.withColumns({"owner": digest, "start": lit(0)}))
    occurrences = strings.select(
        "owner", col("start").alias("shift"), digest.alias("name")
    )
    joined = occurrences.join(spans.withColumnRenamed("owner", "name"), "name")
    return joined.withColumn("start", col("shift") + col("start")).select(spans.columns)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` array column, which is null for texts with no spans."""
    by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    return texts.join(by_doc, "doc_id", "left")


def merge_span_lists(spans: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Merge each span list from ``with_spans`` into maximal (start, end) intervals."""
    merged: list[list[tuple[int, int]]] = [[] for _ in range(len(spans))]
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    for row, start, length in np.column_stack(
        merge_by_owner(rows, starts, lengths)
    ).tolist():
        merged[row].append((start, start + length))
    return merged


def merge_by_owner(
    owner_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans that have the same integer owner id."""
    starts = owner_ids.astype(np.int64) << 32 | starts
    starts, ends = merge_spans(starts, starts + lengths)
    return starts >> 32, starts & 0xFFFFFFFF, ends - starts


def between(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the gaps before, between and after the sorted spans."""
    bounds = [0, *(bound for span in spans for bound in span), None]
    return list(map(slice, bounds[::2], bounds[1::2]))


def _list_runs(windows: WindowConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        units, offsets = windows.units(block["text"])
        for chunk_start in range(0, len(units) - windows.size + 1, SCAN_CHUNK_SIZE):
            chunk = units[
                chunk_start : chunk_start + SCAN_CHUNK_SIZE + windows.size - 1
            ]
            runs = _find_runs(windows, chunk, offsets - chunk_start)
            rows, buckets, starts, ends = _merge_periodic_runs(runs, windows)
            columns = {
                "doc_id": block["doc_id"].take(rows),
                "bucket": buckets,
                "start": starts.astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
            yield pa.record_batch(columns)


def _find_runs(
    windows: WindowConfig, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each run's row, minimiser, start and end, for the texts at ``offsets`` in ``units``.

    Ties go to the leftmost anchor, so identical windows never fall in the same run.
    """
    hashes = windows.anchor_hashes(units).view(np.int64)
    keys = hashes & ~0xFFFFFFFF | np.arange(len(hashes))
    argmins = _sliding_minimum(keys, windows.size - windows.anchor + 1) & 0xFFFFFFFF
    bounds = np.union1d(find_run_bounds(argmins), offsets.clip(0, len(argmins)))
    starts = bounds[:-1]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # The texts were scanned as one sequence, so clip the runs at text boundaries.
    ends = np.minimum(bounds[1:] + windows.size - 1, offsets[rows + 1])
    runs = np.stack(
        [rows, hashes[argmins[starts]], starts - offsets[rows], ends - offsets[rows]]
    )
    return runs[:, ends - starts >= windows.size]


def _merge_periodic_runs(
    runs: np.ndarray, windows: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Merge the runs that periodic text produces at every period, in window-sized groups.

    The first run of a series is kept separate so that its minimiser still counts as repeated.
    """
    rows, buckets, starts, ends = runs
    second_runs = find_run_bounds(rows, buckets)[:-1] + 1
    bounds = np.union1d(
        find_run_bounds(rows, buckets, starts // windows.size), second_runs
    )
    return (
        rows[bounds[:-1]],
        buckets[bounds[:-1]],
        starts[bounds[:-1]],
        ends[bounds[1:] - 1],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _pack_runs(windows: WindowConfig, texts: DataFrame) -> DataFrame:
    """Explode each ``owner``'s ``text`` into one packed string per entry in ``runs``."""

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            counts = block["runs"].value_lengths().to_numpy()
            bucket, start, length = block["runs"].flatten().flatten()
            spans = np.column_stack([start, np.add(start, length)]).tolist()
            packed = [
                string
                for text, offset, count in zip(
                    block["text"].to_pylist(), lengths_to_offsets(counts), counts
                )
                for string in windows.pack(text, spans[offset : offset + count])
            ]
            owners = block.select(["owner", "copies"]).take(
                np.repeat(range(len(block)), counts)
            )
            columns = [
                *owners.columns,
                bucket,
                start,
                length,
                pa.array(packed, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*owners.schema.names, *RUN_FIELDS, "packed"]
            )

    schema = "copies long, bucket long, start int, length int, packed binary"
    texts = texts.select("owner", "copies", "text", "runs")
    return texts.mapInArrow(pack_partition, f"owner {_get_owner_type(texts)}, {schema}")


def _split_into_windows(windows: WindowConfig, strings: DataFrame) -> DataFrame:
    runs = transform(
        sequence(lit(0), col("length") - windows.size),
        lambda start: struct(
            "bucket", start.alias("start"), lit(windows.size).alias("length")
        ),
    )
    single_windows = _pack_runs(
        windows, strings.withColumns({"text": col("packed"), "runs": runs})
    )
    return single_windows.withColumn("bucket", xxhash64("packed"))


def _apply_search(search: SearchFn, strings: DataFrame) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_grouped_blocks(batches, ["bucket"], "packed"):
            # Pass strings with multiple copies twice so the search still sees them as duplicates.
            duplicates = block["packed"].filter(block["copies"].to_numpy() > 1)
            rows, starts, lengths = search(
                pa.concat_arrays([block["packed"], duplicates])
            )
            rows, starts, lengths = (
                array[rows < len(block)] for array in (rows, starts, lengths)
            )
            spans = {
                "owner": block["owner"].take(rows),
                "start": (block["start"].to_numpy()[rows] + starts).astype(np.int32),
                "length": lengths.astype(np.int32),
            }
            yield pa.record_batch(spans)

    partitioned = strings.select("bucket", "owner", "start", "copies", "packed")
    partitioned = partitioned.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"owner {_get_owner_type(strings)}, start int, length int"
    return partitioned.mapInArrow(search_partition, schema)


def _get_owner_type(df: DataFrame) -> str:
    return df.schema["owner"].dataType.simpleString()
