"""Find strings at edit distance 1 without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    least,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from accessio.operators.frames import (
    distinct_keys,
    aggregate_by_key,
    repartition_small_input,
    stack,
)
from accessio.runtime.scratch import materialize

TYPO_KEY = ("typo_at", "typo_rest")


def with_typo_keys(df: DataFrame, column: str, swaps: bool = False) -> DataFrame:
    """Explode each row into one row per blocking key, stored in the ``TYPO_KEY`` columns.

    A key is a position and a variant of the string: either the string with that character deleted,
    or the unchanged string. Two different strings share a key if and only if they differ by one
    insertion, deletion or substitution. With ``swaps``, adjacent transpositions also match; those
    keys have negative positions. Variants are hashed so that key size does not depend on string
    length.

    Strings that share no key with a different string may be omitted.
    """
    text, position = col(column), col("_at")
    keys = [
        (position, text),
        (position, when(position <= length(text), _delete_char(text, position))),
    ]
    if swaps:
        transposed = overlay(
            text, reverse(text.substr(position, lit(2))), position, lit(2)
        )
        keys.append((-position, when(position < length(text), least(text, transposed))))
    return (
        repartition_small_input(materialize(_filter_typo_candidates(df, column)))
        .withColumn("_at", _char_positions(text))
        .select(*df.columns, stack(dict(zip(TYPO_KEY, key)) for key in keys))
        .filter(isnotnull("typo_rest"))
        .withColumn("typo_rest", unhex(sha2("typo_rest", 256)))
    )


def _char_positions(text: Column) -> Column:
    """Explode into the character positions from 1 through ``length + 1``."""
    return explode(sequence(lit(1), length(text) + 1))


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, lit(1))


def _filter_typo_candidates(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose string may match a different one after at most one deletion from each.

    This prefilter shuffles only hashes, and few strings pass it.
    """
    text = col(column)
    variant_hashes = (
        repartition_small_input(df.select(column))
        .withColumn("_text", xxhash64(text))
        .withColumn("_at", _char_positions(text))
        .select("_text", xxhash64(_delete_char(text, col("_at"))).alias("_rest"))
    )
    variant_flags = aggregate_by_key(
        variant_hashes, ["_rest"], (F.min("_text") != F.max("_text")).alias("_shared")
    )
    candidates = distinct_keys(
        variant_hashes.join(variant_flags.filter("_shared"), "_rest", "left_semi"),
        ["_text"],
    )
    return df.join(candidates, xxhash64(text) == col("_text"), "left_semi")
