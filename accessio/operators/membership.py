"""A Bloom filter stored as a table, so it is built and probed with ordinary shuffles and joins.

Spark's built-in Bloom filter is a single object that must fit in one process. This one stores a
row per 64-bit word. Each key sets a few bits in one word, so a probe is a single equi-join (the
blocked Bloom filter of Putze, Sanders and Singler, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Together these give a false positive rate of about 1% at about 2.5 bytes per key on disk.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5

WORDS_PER_FILE = 2_000_000
# A filter with this many keys takes tens of megabytes on each executor.
MAX_BROADCAST_KEYS = 10_000_000


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter over unique keys: each used ``word``, its ``bits`` and the total ``words``."""
    num_words = max(1, math.ceil(df.count() / KEYS_PER_WORD))
    return (
        df.groupBy(_word_index(key, num_words).alias("word"))
        .agg(
            bit_or(_bit_mask(key)).alias("bits"),
            lit(num_words).cast("bigint").alias("words"),
        )
        .repartitionByRange(math.ceil(num_words / WORDS_PER_FILE), "word")
        .sortWithinPartitions("word")
    )


def mark_bloom_matches(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is false only for keys definitely not in the filter."""
    first_row = bloom_filter.first()
    probes = df.withColumn(
        "_word", _word_index(key, first_row["words"] if first_row else 1)
    )
    joined = probes.join(
        bloom_filter.select("word", "bits").toDF("_word", "_bits"), "_word", "left"
    )
    all_bits_set = col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    return joined.select(*df.columns, all_bits_set.alias(flag_column))


def bloom_prefilter(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``lookup_keys``, without shuffling ``df``.

    Returns ``df`` unfiltered if there are too many keys to broadcast their Bloom filter.
    """
    if (num_keys := lookup_keys.count()) > MAX_BROADCAST_KEYS:
        return df
    return _probe_bloom_filter(df, lookup_keys, num_keys, "left_semi")


def apply_to_matches(
    df: DataFrame, lookup_keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``transform(df)`` for a transform that only affects rows matching ``lookup_keys``.

    Rows rejected by the Bloom filter bypass the transform and its shuffles.
    """
    if (num_keys := lookup_keys.count()) > MAX_BROADCAST_KEYS:
        return transform(df)
    candidate_df, unmatched_df = (
        _probe_bloom_filter(df, lookup_keys, num_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return transform(candidate_df).unionByName(unmatched_df)


def _probe_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, num_keys: int, how: str
) -> DataFrame:
    # Cast first, because equal values of different types have different hashes.
    lookup_keys = lookup_keys.select(
        *(col(c).cast(df.schema[c].dataType) for c in lookup_keys.columns)
    )
    num_words = num_keys // KEYS_PER_WORD + 1
    key_hash = xxhash64(*lookup_keys.columns).alias("_hash")
    word_index = _word_index("_hash", num_words)
    mask = _bit_mask("_hash")
    bloom_filter = (
        lookup_keys.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain, how)
        .drop("_hash")
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using six-bit chunks of a second hash as bit positions."""
    second_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(second_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
