"""Running sums, minimums and maximums per key, with support for skewed keys.

A window function sends all rows of a key to one task. If there is a hot key, the rows are instead
range-partitioned into partitions of similar size. The window runs within each partition, and its
result is combined with the aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from accessio.runtime.scratch import materialize

# A key with more rows than this is a hot key and triggers skew handling.
CROWDED_ROWS = 20_000


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the preceding rows, or 0 if there are none."""

    value: Column
    fold = staticmethod(F.sum)

    @staticmethod
    def join(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))


@dataclass(frozen=True)
class RunningMin:
    """The minimum non-null ``value`` over the preceding rows."""

    value: Column
    fold = staticmethod(F.min)
    join = staticmethod(least)


@dataclass(frozen=True)
class RunningMax:
    """The maximum non-null ``value`` over the preceding rows."""

    value: Column
    fold = staticmethod(F.max)
    join = staticmethod(greatest)


RunningAggregate = RunningSum | RunningMin | RunningMax
OrderBy = Sequence[Column | str]


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    return not rows.groupBy(*key).count().filter(col("count") > CROWDED_ROWS).isEmpty()


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: OrderBy,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the preceding rows with the same key, excluding the current row.

    ``order_by`` must be unique within a key. Null is treated like any other key.
    """
    if has_hot_key(rows, key):
        return with_skewed_running_aggregates(rows, key, order_by, **aggregates)
    window = _preceding_window(key, order_by)
    return rows.withColumns(
        {
            name: agg.join(lit(None), agg.fold(agg.value).over(window))
            for name, agg in aggregates.items()
        }
    )


def with_skewed_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: OrderBy,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute ``with_running_aggregates`` for input that is known to have a hot key."""
    # Partition bounds come from sampling, so materialize to keep them stable across task retries.
    partitioned = materialize(
        rows.repartitionByRange(*key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_group", struct(*key))
    group_columns = ["_slice", "_group"]

    # Only a partition's first and last keys can span partitions: at most two rows per partition.
    boundary_keys = partitioned.groupBy("_slice").agg(
        explode(array_distinct(array(F.min("_group"), F.max("_group")))).alias("_group")
    )
    partial_aggs = (
        partitioned.join(broadcast(boundary_keys), group_columns)
        .groupBy(*group_columns)
        .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
    )
    preceding_partitions = _preceding_window(["_group"], ["_slice"])
    prefix_exprs = (
        agg.fold(name).over(preceding_partitions).alias(name)
        for name, agg in aggregates.items()
    )
    prefix_aggs = partial_aggs.select(
        *group_columns, struct(*prefix_exprs).alias("_carried")
    )

    preceding_rows = _preceding_window(group_columns, order_by)
    running_columns = {
        name: agg.join(col("_carried")[name], agg.fold(agg.value).over(preceding_rows))
        for name, agg in aggregates.items()
    }
    joined = partitioned.join(broadcast(prefix_aggs), group_columns, "left")
    return joined.withColumns(running_columns).select(*rows.columns, *aggregates)


def _preceding_window(key: Sequence[str], order_by: OrderBy) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
