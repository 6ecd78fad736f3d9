"""Data profiling: table sizes, column statistics and frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)

from accessio.functions.logic import all_not_null, quoted
from accessio.model.spec import Model, Table
from accessio.operators.frames import (
    label_positions,
    repartition_small_input,
    stack,
    union_all,
)
from accessio.operators.integrity import TableReader

# A HyperLogLog sketch has 2 ** SKETCH_BITS buckets, for a standard error of about 0.6%.
SKETCH_BITS = 15
# A frequent-items sketch tracking n values has a count error of at most this factor * rows / n.
SKETCH_ERROR_FACTOR = 3.5


def table_sizes(model: Model, read: TableReader) -> DataFrame:
    """Return each table's current column names, row count and the range of its first column."""

    def summarize_table(table: Table) -> DataFrame:
        df = read(table)
        return df.agg(
            lit(table.name),
            lit(",".join(df.columns)),
            count("*"),
            F.min(df.columns[0]),
            F.max(df.columns[0]),
        ).toDF("table_name", "column_names", "rows", "lowest_id", "highest_id")

    return union_all(map(summarize_table, model.tables))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics per ``column_name``.

    Reports row, null and distinct counts, and the frequency of the most common value (including
    null). String columns also get an empty-string count and their maximum and mean length.
    """
    string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
    unpivoted = repartition_small_input(df).selectExpr(
        f"posexplode(array({string_casts})) AS (position, value)"
    )
    value_counts = unpivoted.groupBy("position", "value").count()
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(isnull("value"), col("count"))).alias("null_rows"),
        count("value").alias("distinct_values"),
        F.sum(when(col("value") == "", col("count"))).alias("empty_rows"),
        F.max(length("value")).alias("max_length"),
        (F.sum(length("value") * col("count")) / F.sum("count")).alias("mean_length"),
        F.max("count").alias("commonest_rows"),
    )
    is_string = col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    string_metrics = ("empty_rows", "max_length", "mean_length")
    return (
        label_positions(column_stats, column_name=df.columns)
        .fillna(0, ["total_rows", "null_rows", "distinct_values", "empty_rows"])
        .withColumns({name: when(is_string, col(name)) for name in string_metrics})
    )


def distinct_sketch(columns: Sequence[str]) -> Column:
    """Build a mergeable HyperLogLog sketch over ``columns``, skipping rows where any is null."""
    return hll_sketch_agg(when(all_not_null(columns), xxhash64(*columns)), SKETCH_BITS)


def estimate_distinct(
    df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> list[int]:
    """Estimate the distinct count of each column group in a single scan."""
    columns = {name for group in column_groups for name in group}
    hashed = df.withColumns({c: when(isnotnull(c), xxhash64(c)) for c in columns})
    estimates = [hll_sketch_estimate(distinct_sketch(group)) for group in column_groups]
    return list(hashed.agg(*estimates).first()) if column_groups else []


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each ``column_name`` and non-null ``key_value`` in at least ``min_fraction`` of rows.

    A single scan builds a fixed-size sketch per column. ``estimated_rows`` is off by at most 10%
    of the row count threshold, so values up to 20% below the threshold may also be returned.
    """
    max_error = min_fraction / 10
    cutoff = min_fraction - max_error
    top_k = math.ceil(1 / (cutoff - max_error))
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    sketches = stack(
        {
            "column_name": name,
            "top": expr(
                f"approx_top_k(string({quoted(name)}), {top_k}, {max_items_tracked})"
            ),
        }
        for name in columns
    )
    return (
        df.agg(count("*").alias("rows"), sketches)
        .select(
            "rows", "column_name", inline("top").alias("key_value", "estimated_rows")
        )
        .filter(
            isnotnull("key_value") & (col("estimated_rows") >= col("rows") * cutoff)
        )
        .drop("rows")
    )
