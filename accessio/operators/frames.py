"""Helpers for reshaping DataFrames and estimating their size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

# An input below this size per core is often a single row group, which only one task can read.
SMALL_SCAN_BYTES_PER_CORE = 4 * 2**20


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def flag_new(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union existing and new rows, with ``is_new`` marking those from ``new_df``."""
    return existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def hide_partitioning(df: DataFrame, key: Sequence[str], count_col: str) -> DataFrame:
    """Hide the partitioning of ``df`` from Spark. ``count_col`` must be positive and is dropped.

    Adaptive query execution splits a skewed join key across tasks only if both inputs come directly
    from a shuffle and no downstream step relies on the join's partitioning. Wrapping the key in an
    always-true condition ensures this, at the cost of an extra shuffle.
    """
    always_true = col(count_col) > 0
    return df.withColumns({name: when(always_true, col(name)) for name in key}).drop(
        count_col
    )


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to potentially skewed data."""
    aggregated_df = df.groupBy(*key).agg(count("*").alias("_rows"), *aggregates)
    return hide_partitioning(aggregated_df, key, "_rows")


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``key``, for joining to potentially skewed data."""
    return aggregate_by_key(df, key)


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that expands each input row into ``rows`` of columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def label_positions(metrics_df: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Replace ``position`` with the labels at that index. Missing positions get null metrics."""
    size = max(map(len, labels.values()))
    positions = metrics_df.sparkSession.range(size, numPartitions=1).toDF("position")
    index = col("position").cast("int")
    labels_df = positions.withColumns(
        {name: lit(list(labels[name]))[index] for name in labels}
    )
    return labels_df.join(metrics_df, "position", "left").drop("position")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= broadcast_limit(df)


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, negative if disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_large_parquet(df: DataFrame) -> bool:
    """Return whether ``df`` is too large to broadcast and reads Parquet, allowing column pruning."""
    if fits_broadcast(df):
        return False
    files = df.inputFiles()
    return bool(files) and all(file.endswith(".parquet") for file in files)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores for costly per-row work; large ones already are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * SMALL_SCAN_BYTES_PER_CORE
    return df.repartition(cores) if is_small else df
