"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts non-negative values in buckets whose bounds grow geometrically, so any quantile is
accurate to within ``RELATIVE_ERROR`` (Masson, Rim and Lee, "DDSketch", 2019). Merging sums the bucket
counts. It is lossless and order-independent, so the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Sketch the non-null values per key, as rows of ``bucket`` (null for zero) and ``count``."""
    bucket = ceil(log(value_column) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_column).isNotNull()).groupBy(*key, bucket).count()


def merge(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple runs into one sketch per ``key``."""
    return sketches.groupBy(*key, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, key: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value ``count`` per key, plus one quantile column for each named probability.

    Each estimate is the smallest bucket value whose cumulative fraction reaches that probability.
    """
    key_window = Window.partitionBy(*key)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(key_window.orderBy(asc_nulls_first("bucket"))),
            "total": F.sum("count").over(key_window),
        }
    )
    bucket_value = coalesce(
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return ranked.groupBy(*key).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(col("rank") >= probability * col("total"), bucket_value)).alias(
                name
            )
            for name, probability in probabilities.items()
        ),
    )
