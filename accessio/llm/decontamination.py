"""Detect benchmark contamination by finding documents that contain benchmark items.

A short item in a long document has a Jaccard similarity near zero, so fixed-length MinHash
signatures cannot find it. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by
size, and each partition's signature length is derived from its upper bound. A signature holds a
set's k smallest shingle hashes (a bottom-k sketch).

An item's k exceeds the number of shingles a match may be missing, so a matching document contains
part of its signature. A document's k grows with its size, so its signature covers the hash range of
every item signature and includes all the hashes they share. Candidate pairs with enough common
hashes are verified exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from accessio.llm import shingles
from accessio.llm.corpus import broadcast_if_small, prepare_texts
from accessio.runtime.scratch import materialize

# The upper bounds of the size partitions grow by this factor.
PARTITION_RATIO = 1.2


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-9,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose containment is at least ``threshold``.

    Each pair includes ``n_shared``, ``n_shingles`` and their ratio ``containment``, the fraction of
    the item's shingles found in the document. There are no false positives, and a pair is missed
    with probability at most ``miss_probability``.

    An item with fewer than ``shingle_size`` words must appear in full. Items with no words or no
    id never match, nor do null or empty documents. If several texts share an item id, all are
    searched and the best match is returned. Empty input gives empty output. See ``corpus`` for how
    document ids and extra columns are handled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie between 0 and 1")
    texts_df = prepare_texts(docs)
    items_df = _compute_item_signatures(benchmark_df, shingle_size, threshold)
    # One row per shingle width: the items' hash count and their largest hash, scaled to [0, 1].
    max_hash_fraction = F.max(array_max("signature") / 2.0**64 + 0.5)
    width_stats = (
        items_df.groupBy("width")
        .agg(F.sum(F.size("signature")), max_hash_fraction)
        .collect()
    )
    words_df = texts_df.select("doc_id", shingles.extract_words("text").alias("words"))
    signatures = [
        _document_signature(width, hash_fraction, miss_probability)
        for width, _, hash_fraction in width_stats
    ]
    empty_array = array().cast("array<long>")
    hashes_df = words_df.select(
        "doc_id", explode(concat(*signatures, empty_array)).alias("hash")
    )

    index_df = items_df.select("passage", "needed", explode("signature").alias("hash"))
    index_df = broadcast_if_small(index_df, sum(count for _, count, _ in width_stats))
    hits_df = (
        hashes_df.join(index_df, "hash").groupBy("doc_id", "passage", "needed").count()
    )
    candidates_df = materialize(
        hits_df.filter("count >= needed").select("doc_id", "passage")
    )

    verified_df = shingles.verify_containment(
        texts_df, candidates_df, items_df, threshold
    )
    best_match = F.max(struct("containment", "n_shared", "n_shingles")).alias("best")
    best_matches_df = verified_df.groupBy("doc_id", col("passage.item_id")).agg(
        best_match
    )
    return best_matches_df.select("doc_id", "item_id", "best.*")


def _compute_item_signatures(
    benchmark_df: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Compute each distinct item's shingles, ``signature`` and hash hits ``needed`` for a match."""
    item_words = shingles.extract_words("text").alias("words")
    items_df = (
        benchmark_df.select("item_id", item_words)
        .filter("item_id IS NOT NULL")
        .distinct()
    )
    items_df = items_df.withColumn(
        "width", least(F.size("words"), lit(shingle_size))
    ).filter("width > 0")
    starts = shingles.shingle_starts(col("words"), col("width"))
    hashes = transform(
        starts, lambda start: shingles.shingle_hash(col("words"), start, shingle_size)
    )
    items_df = items_df.select(
        struct("item_id", xxhash64("words").alias("version")).alias("passage"),
        "width",
        shingles.shingle_set(col("words"), col("width")).alias("shingles"),
        hashes.alias("hashes"),
    )

    def max_missing_shingles(shingle_count: Column) -> Column:
        return shingle_count - shingles.min_count_for_fraction(shingle_count, threshold)

    shingle_count = F.size("shingles")
    signature = _bottom_k_hashes(
        col("hashes"), max_missing_shingles(_partition_upper_bound(shingle_count)) + 1
    )
    signatures_df = items_df.withColumn("signature", signature).drop("hashes")
    return materialize(
        signatures_df.withColumn(
            "needed", F.size("signature") - max_missing_shingles(shingle_count)
        )
    )


def _document_signature(
    width: int, hash_fraction: float, miss_probability: float
) -> Column:
    """Build a bottom-k signature sized to cover the lowest ``hash_fraction`` of the hash range.

    The number of hashes in that interval is binomial, and Hoeffding's inequality bounds how far it
    exceeds its mean.
    """
    upper_bound = _partition_upper_bound(F.size("words"))
    length = (
        upper_bound * hash_fraction
        + sqrt(upper_bound * (-math.log(miss_probability) / 2))
        + 1
    )
    return _bottom_k_hashes(
        shingles.shingle_hashes(col("words"), width), ceil(length).cast("int")
    )


def _partition_upper_bound(size: Column) -> Column:
    """Return the upper bound of the partition that contains sets of the given size."""
    partition = ceil(log(PARTITION_RATIO, greatest(size, lit(1))))
    return greatest(size, floor(F.pow(lit(PARTITION_RATIO), partition))).cast("int")


def _bottom_k_hashes(hashes: Column, k: Column) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)
