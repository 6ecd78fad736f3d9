"""Word shingling and exact containment checks, using only built-in DataFrame functions.

Words are lowercased runs of letters and digits, so a passage matches regardless of line wrapping,
punctuation or capitalization.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from accessio.llm.corpus import broadcast_if_small


def extract_words(text_column: str) -> Column:
    return regexp_extract_all(lower(text_column), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def shingle_starts(words: Column, width: int | Column, stride: int = 1) -> Column:
    """Return the zero-based start positions of ``width``-word shingles, ``stride`` words apart."""
    last_start = size(words) - width
    starts = sequence(lit(0), last_start, lit(stride))
    return when(last_start >= 0, starts).otherwise(array().cast("array<int>"))


def shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash ``width`` words from ``start``, or all remaining words if there are fewer."""
    return xxhash64(*(get(words, start + index) for index in range(width)))


def shingle_hashes(words: Column, width: int) -> Column:
    return transform(
        shingle_starts(words, width), lambda start: shingle_hash(words, start, width)
    )


def shingle_set(words: Column, width: int | Column) -> Column:
    """Return the distinct shingles as strings."""
    starts = shingle_starts(words, width)
    return array_distinct(
        transform(starts, lambda start: _shingle_text(words, start, width))
    )


def min_count_for_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``, using decimals to avoid floating-point rounding errors."""
    return ceil(count * lit(Decimal(str(fraction)))).cast("int")


def verify_containment(
    texts: DataFrame, candidates: DataFrame, passages: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates whose text has at least ``threshold`` of the passage's distinct shingles.

    ``candidates`` holds (``doc_id``, ``passage``) pairs, and ``passages`` holds the ``width`` and
    ``shingles`` of each ``passage``; both should be materialized. Shingles are compared as strings.
    The result adds ``n_shared``, ``n_shingles`` and ``containment`` to each pair.
    """
    shingle_count = size("shingles")
    total_shingles, widths = passages.agg(
        F.sum(shingle_count), collect_set("width")
    ).first()
    passage_shingles = passages.select(
        "passage",
        shingle_count.cast("long").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    words, width = col("words"), col("width")
    doc_shingles = (
        texts.join(candidate_ids, "doc_id", "semi")
        .select(
            "doc_id", "text", explode(lit(widths).cast("array<int>")).alias("width")
        )
        .select("doc_id", "width", extract_words("text").alias("words"))
        .select("*", explode(shingle_starts(words, width)).alias("start"))
        .select("doc_id", _shingle_text(words, col("start"), width).alias("shingle"))
        .join(
            broadcast_if_small(passage_shingles.select("shingle"), total_shingles or 0),
            "shingle",
            "semi",
        )
        .distinct()
    )
    candidate_shingles = candidates.join(
        broadcast_if_small(passage_shingles, total_shingles or 0), "passage"
    )
    return (
        candidate_shingles.join(doc_shingles, ["doc_id", "shingle"])
        .groupBy("doc_id", "passage", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter(col("n_shared") >= min_count_for_fraction(col("n_shingles"), threshold))
        .withColumn("containment", col("n_shared") / col("n_shingles"))
    )


def _shingle_text(words: Column, start: Column, width: int | Column) -> Column:
    return array_join(F.slice(words, start + 1, width), " ")
