"""Assign consecutive ids in sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from accessio.runtime.scratch import materialize

MAX_ID = 2**63 - 1


def get_max_value(df: DataFrame, column: str, default: int | None = None) -> int | None:
    """Return the maximum of an integer column, or ``default`` if it has no non-null values."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else value


def assign_surrogate_keys(
    df: DataFrame, id_column: str, order_by: Sequence[str], last_id: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``last_id + 1``, in ascending ``order_by`` order.

    A distributed sort range-partitions the rows. Each partition numbers its own rows, offset by
    the row counts of the preceding partitions. Partition bounds come from sampling, so the numbered
    rows are materialized first to keep ids stable across task retries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition. Within a partition, _place values are consecutive.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = last_id + 1 - first_position
        last_id += row_count
    if last_id > MAX_ID:
        raise OverflowError(f"{id_column} has run out of values")
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.withColumn(id_column, col("_place") + offset).drop(
        "_slice", "_place"
    )
