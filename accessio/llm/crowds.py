"""Two exact optimizations that avoid pairwise comparisons in large groups of candidate texts.

A trie node becomes oversized when its texts either share a passage or are near-duplicates. Texts
of the first kind have too many unique shingles to be similar to any other text in the node. Those
of the second kind lie close to one centroid. Jaccard distance is a metric, so all texts within half
the allowed distance of that centroid are similar to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from accessio.llm.batches import (
    Batches,
    iter_blocks,
    find_run_bounds,
    iter_grouped_blocks,
)
from accessio.llm.hashing import rolling_hashes
from accessio.llm.overlaps import iter_shingle_sets
from accessio.llm.words import Words
from accessio.operators.frames import distinct_keys
from accessio.runtime.scratch import materialize

# Number of sampled texts whose consensus is a group's centroid. Any centroid gives correct results.
CENTROID_SAMPLE_SIZE = 9


def find_isolated_texts(
    texts_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each ``text_id`` whose fraction of shingles in other texts is below ``threshold``."""

    def extract_distinct_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            words = Words(block["text"])
            rows, window_starts = words.windows(shingle_size)
            hashes = rolling_hashes(words.hashes(), shingle_size)[window_starts].view(
                np.int64
            )
            order = np.lexsort([hashes, rows])
            distinct_indices = order[find_run_bounds(rows[order], hashes[order])[:-1]]
            rows = rows[distinct_indices]
            names = ["text_id", "total", "shingle"]
            columns = [
                block["text_id"].take(rows),
                np.bincount(rows)[rows],
                hashes[distinct_indices],
            ]
            yield pa.record_batch(columns, names)

    shared_count = col("total") - col("count")
    return (
        texts_df.mapInArrow(
            extract_distinct_shingles, "text_id long, total long, shingle long"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("text_id", "total")),
        )
        .filter("holders = 1")
        .groupBy("text_id", "total")
        .count()
        .filter(
            shared_count * threshold.denominator < col("total") * threshold.numerator
        )
        .select("text_id")
    )


def find_cluster_cores(
    assignments_df: DataFrame,
    texts_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each ``text_id`` near its ``hub``'s centroid, with that hub as its ``core``.

    Any two texts in the same core have a similarity of at least ``threshold``. Each task processes
    one ``block`` at a time.
    """

    def filter_near_centroid(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_grouped_blocks(batches, ["block"], "text"):
            is_sample, core_threshold = (
                batch["is_voter"].to_numpy(zero_copy_only=False),
                (1 + threshold) / 2,
            )
            groups = iter_shingle_sets(
                batch["text"], shingle_size, find_run_bounds(batch["block"].to_numpy())
            )
            is_near = [
                shingle_sets.near_consensus(is_sample[group_slice], core_threshold)
                for group_slice, shingle_sets in groups
            ]
            yield batch.select(["text_id", "core"]).filter(
                np.concatenate(is_near) & ~is_sample
            )

    sample_rank = row_number().over(
        Window.partitionBy("hub").orderBy(xxhash64("text_id"))
    )
    sample_df = assignments_df.select(
        "hub", "text_id", sample_rank.alias("drawn")
    ).filter(col("drawn") <= CENTROID_SAMPLE_SIZE)
    sample_df = sample_df.join(distinct_keys(assignments_df, ["hub", "block"]), "hub")
    columns = ["text_id", "block", col("hub").alias("core")]
    blocks_df = assignments_df.select(*columns, lit(False).alias("is_voter"))
    blocks_df = texts_df.join(
        blocks_df.union(sample_df.select(*columns, lit(True))), "text_id"
    )
    blocks_df = blocks_df.repartition("block").sortWithinPartitions("block")
    return materialize(
        blocks_df.mapInArrow(filter_near_centroid, "text_id long, core long")
    )
