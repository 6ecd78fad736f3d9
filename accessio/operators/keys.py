"""Joins and lookups against stored keys. Null keys never match.

These joins use no hints, because every stored table grows with the collection. Spark broadcasts a
table only while it is under the session's threshold, and otherwise shuffles and splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    isnotnull,
    lit,
    log1p,
    raise_error,
    signum,
    struct,
    to_json,
    when,
)

from accessio.functions.logic import all_of, any_of
from accessio.operators.frames import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    is_large_parquet,
    aggregate_by_key,
)
from accessio.operators.membership import bloom_prefilter
from accessio.runtime.scratch import materialize

# Prefiltering pays off once a table's keys are this many times the size of the lookup keys.
NARROWING_RATIO = 8
# Maximum number of id ranges pushed down to a scan for data skipping.
ID_RANGES = 16


def lookup_rows(rows: DataFrame, **column_values: object) -> DataFrame:
    """Return the rows with the given column values. The filter is pushed down to the scan."""
    return rows.filter(
        all_of(col(name) == lit(value) for name, value in column_values.items())
    )


def filter_by_id_ranges(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``lookup_keys`` on all its columns.

    For a large table, a few ranges covering the lookup ids are pushed down to the scan, which
    skips the files, row groups and pages outside them.
    """
    if fits_broadcast(df.select(*lookup_keys.columns)):
        return df
    id_columns = [
        name for name, data_type in lookup_keys.dtypes if data_type in ("int", "bigint")
    ]
    range_filters = (
        any_of(
            col(name).between(*bounds)
            for bounds in _compute_id_ranges(lookup_keys, name)
        )
        for name in id_columns
    )
    return df.filter(all_of(range_filters))


def _compute_id_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to ``ID_RANGES`` ranges covering the column's values, split at the widest gaps."""
    value = col(column).cast("double")
    # Logarithmic buckets grow by about 1%, so there are always fewer than 9,000 to collect.
    bucket = floor(signum(value) * log1p(F.abs(value)) * 100)
    bucket_bounds = (
        rows.filter(value.isNotNull()).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    ranges = sorted(row[1:] for row in bucket_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: ID_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def materialize_matches(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Prefilter like ``prefilter_by_keys``, but scan a large table only once for repeated reads.

    The matching rows, roughly as many as the lookup keys, are materialized.
    """
    if fits_broadcast(df):
        return df
    candidates = filter_by_id_ranges(df, lookup_keys)
    key = lookup_keys.columns
    if not fits_broadcast(lookup_keys) and _exceeds_prefilter_ratio(
        df.select(*key), lookup_keys
    ):
        candidates = bloom_prefilter(candidates, lookup_keys)
    return materialize(candidates.join(lookup_keys.distinct(), key, "left_semi"))


def prefilter_by_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``lookup_keys`` on all its columns.

    An outer or anti join cannot broadcast its preserved side, so checking a small batch against a
    huge table would shuffle that table. Prefiltering with a semi join reduces this to a scan. The
    table is returned unfiltered if it is small or the batch is too large to broadcast.
    """
    if not is_worth_narrowing(df.select(*lookup_keys.columns), lookup_keys):
        return df
    return df.join(lookup_keys.distinct(), lookup_keys.columns, "left_semi").select(
        *df.columns
    )


def is_worth_narrowing(keys: DataFrame, lookup_keys: DataFrame) -> bool:
    return (
        not fits_broadcast(keys)
        and fits_broadcast(lookup_keys)
        and _exceeds_prefilter_ratio(keys, lookup_keys)
    )


def should_prefilter(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a key-only prefilter pass is cheap compared with shuffling the full rows."""
    broadcast_enabled = broadcast_limit(rows) >= 0
    return (
        broadcast_enabled
        and is_large_parquet(rows)
        and _exceeds_prefilter_ratio(rows, rows.select(*key))
    )


def _exceeds_prefilter_ratio(keys: DataFrame, lookup_keys: DataFrame) -> bool:
    return estimated_bytes(keys) >= NARROWING_RATIO * estimated_bytes(lookup_keys)


def filter_new_keys(
    rows: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key, which may be composite, is not in ``target``."""
    return rows.join(target.select(*key), list(key), "left_anti").select(rows["*"])


def filter_new_rows_null_safe(
    rows: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti join like ``filter_new_keys``, but compare ``columns`` with null-safe equality."""
    row_struct = struct(*columns)
    existing_df = prefilter_by_keys(
        target.select(row_struct.alias("_seen")), rows.select(row_struct.alias("_seen"))
    )
    return rows.join(existing_df, row_struct == col("_seen"), "left_anti")


def load_if_empty(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``rows`` if ``target`` is empty, otherwise an empty DataFrame."""
    return rows if target.isEmpty() else rows.limit(0)


def mark_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key is in ``keys``, which must be unique."""
    marked = rows.join(keys.select(*on, lit(True).alias(flag_column)), list(on), "left")
    return marked.select(rows["*"], isnotnull(flag_column).alias(flag_column))


def count_matches(
    rows: DataFrame, target: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a column ``name`` counting the ``target`` rows that match each row's join key."""
    joined = rows.join(
        aggregate_by_key(target, on, count("*").alias(name)), list(on), "left"
    )
    return joined.select(rows["*"], coalesce(name, lit(0)).alias(name))


def resolve_key(
    rows: DataFrame, parent: DataFrame, on: Sequence[str], id_column: str
) -> DataFrame:
    """Add the id of each parent row with the same natural key, dropping unmatched rows."""
    return rows.join(parent.select(*on, id_column), list(on)).select(
        rows["*"], id_column
    )


def resolve_unique(
    rows: DataFrame, parent: DataFrame, on: Sequence[str], value: str, matches: str
) -> DataFrame:
    """Add the number of ``matches`` in ``parent`` and, if the match is unique, its ``value``."""
    lookup_df = aggregate_by_key(
        parent,
        on,
        when(count("*") == 1, F.min(value)).alias(value),
        count("*").alias(matches),
    )
    joined = rows.join(lookup_df, list(on), "left")
    return joined.select(rows["*"], value, coalesce(matches, lit(0)).alias(matches))


def scalar_lookup(
    rows: DataFrame, parent: DataFrame, on: Sequence[str], value: str
) -> DataFrame:
    """Add ``value`` from the matching parent row, or null. Multiple matches fail the query."""
    message = concat(lit(f"several rows offer a {value} for "), to_json(struct(*on)))
    checked_value = when(col("_matches") > 1, raise_error(message)).otherwise(
        col(value)
    )
    resolved = resolve_unique(rows, parent, on, value, "_matches")
    return resolved.select(rows["*"], checked_value.alias(value))


def repoint(rows: DataFrame, column: str, successors: DataFrame) -> DataFrame:
    """Remap ``column`` using the (old value, new value) pairs in ``successors``."""
    joined = rows.join(successors.toDF(column, "_successor"), column, "left")
    return joined.withColumn(column, coalesce("_successor", column)).select(
        *rows.columns
    )
