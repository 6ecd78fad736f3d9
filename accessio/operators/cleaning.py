"""Drop incomplete records, deduplicate, and cast string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    struct,
    when,
)

from accessio.functions.conversions import to_day, to_id
from accessio.functions.logic import all_not_null, nulls_last_key
from accessio.model.spec import Model
from accessio.operators.integrity import check_unique, find_duplicate_key_rows
from accessio.operators.keys import should_prefilter
from accessio.operators.membership import apply_to_matches
from accessio.operators.running import (
    RunningMin,
    RunningSum,
    has_hot_key,
    with_skewed_running_aggregates,
)
from accessio.runtime.scratch import materialize

CAST_ERRORS_COL = "unconverted"
PARSE_ERRORS_TYPE = "array<struct<column_name:string,raw_value:string>>"


def project_entity(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select one entity's columns from wide rows; ``mapping`` maps output to source names."""
    return rows.select(*mapping.values()).toDF(*mapping)


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct combinations of ``columns``. Nulls compare equal; keys may still repeat."""
    return rows.select(*columns).distinct()


def drop_incomplete(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``required`` column. Empty strings count as present."""
    return rows.filter(all_not_null(required))


def dedupe_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Columns given by name sort ascending, nulls last.

    Spark also applies the rank limit before the shuffle, so each input partition emits at most one
    row per key, even for a heavily duplicated placeholder id.
    """
    order = (
        asc_nulls_last(col) if isinstance(col, str) else col for col in order_by or key
    )
    window = Window.partitionBy(*key).orderBy(*order)
    return (
        rows.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def number_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    only_repeated: bool = False,
) -> DataFrame:
    """Add a 1-based ``copy_no`` per key and a ``differs`` flag for rows that differ from copy 1.

    Copy 1 is the row that ``dedupe_by_key`` keeps. With ``only_repeated``, rows with a null or
    unique key are excluded.
    """
    order = [asc_nulls_last(name) for name in order_by]
    is_skewed = has_hot_key(rows, key)
    rows = find_duplicate_key_rows(rows, key) if only_repeated else rows
    if not is_skewed:
        window = Window.partitionBy(*key).orderBy(*order)
        copy_no = row_number().over(window).cast("bigint")
        return rows.withColumns(
            {"copy_no": copy_no, "differs": rank().over(window) > 1}
        )

    # Materialize a tie-breaker so that even exact duplicates can be split across tasks.
    indexed_df = materialize(rows.withColumn("_tie", monotonically_increasing_id()))
    sort_key = nulls_last_key(order_by)
    numbered_df = with_skewed_running_aggregates(
        indexed_df,
        key,
        [*order, "_tie"],
        _before=RunningSum(lit(1)),
        _first=RunningMin(sort_key),
    )
    return numbered_df.select(
        *rows.columns,
        (F.col("_before") + 1).alias("copy_no"),
        coalesce(F.col("_first") != sort_key, lit(False)).alias("differs"),
    )


def clean(
    staging_df: DataFrame,
    model: Model,
    columns: Sequence[str] | None = None,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the complete record that sorts first per key, globally or ``within`` each batch.

    Incomplete rows are dropped before deduplication so they never displace a complete row.

    Selecting a subset of ``columns`` reduces shuffle size: columns after the last requested one
    only break ties between rows with identical output, so they are pruned. For a large table of
    wide records, the shuffle is mostly limited to rows with duplicate keys.
    """
    record = model.record
    columns = columns or record.columns
    prefix_cols = record.columns[: max(map(record.columns.index, columns)) + 1]
    order = [name for name in prefix_cols if name not in record.key]
    key = [*record.key, *within]
    complete_df = drop_incomplete(staging_df, model.required).select(
        *dict.fromkeys([*prefix_cols, *key])
    )
    dedupe = partial(dedupe_by_key, key=key, order_by=order)
    if not should_prefilter(complete_df, key):
        return dedupe(complete_df).select(*columns, *within)
    duplicate_keys = materialize(check_unique(complete_df, key).select(*key))
    return apply_to_matches(complete_df, duplicate_keys, dedupe).select(
        *columns, *within
    )


def coerce_ids(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given integer types, recording failures in ``unconverted``."""
    return coerce(
        rows, {name: to_id(name, data_type) for name, data_type in types.items()}
    )


def coerce_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ISO string columns as dates, recording failures in ``unconverted``."""
    return coerce(rows, {name: to_day(name) for name in columns})


def coerce(rows: DataFrame, casts: Mapping[str, Column]) -> DataFrame:
    """Replace columns with their expressions in ``casts``.

    When a cast nulls a value, its ``column_name`` and ``raw_value`` are added to ``unconverted``.
    """
    no_failures = array().cast(PARSE_ERRORS_TYPE)
    converted = {name: F.col("_converted")[name] for name in casts}
    failures = [
        F.col(CAST_ERRORS_COL) if CAST_ERRORS_COL in rows.columns else no_failures
    ]
    for name, value in converted.items():
        failure = struct(lit(name).alias("column_name"), F.col(name).alias("raw_value"))
        cast_failed = isnotnull(name) & value.isNull()
        failures.append(when(cast_failed, array(failure)).otherwise(no_failures))
    return (
        rows.withColumn(
            "_converted", struct(*(casts[name].alias(name) for name in casts))
        )
        .withColumns({**converted, CAST_ERRORS_COL: concat(*failures)})
        .drop("_converted")
    )
