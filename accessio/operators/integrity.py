"""Constraint checks that Parquet does not enforce. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)

from accessio.functions.logic import any_of, first_matching_label, all_not_null
from accessio.functions.text import any_exceeds_length, text_length
from accessio.model.spec import ForeignKey, Table
from accessio.operators.frames import (
    distinct_keys,
    fits_broadcast,
    hide_partitioning,
    aggregate_by_key,
    stack,
    union_all,
)
from accessio.operators.keys import (
    should_prefilter,
    mark_matches,
    prefilter_by_keys,
    filter_new_keys,
)
from accessio.operators.membership import bloom_prefilter
from accessio.runtime.scratch import materialize

TableReader = Callable[[Table], DataFrame]


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column in ``column_name``."""
    null_checks = stack(
        {"column_name": name, "_null": isnull(name)} for name in columns
    )
    return (
        df.filter(~all_not_null(columns))
        .select("*", null_checks)
        .filter("_null")
        .drop("_null")
    )


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return one row per overlong value, with ``column_name``, ``max_length``, ``actual_length``."""
    length_checks = stack(
        {"column_name": name, "max_length": limit, "actual_length": text_length(name)}
        for name, limit in limits.items()
    )
    invalid_df = df.filter(any_exceeds_length(limits))
    return invalid_df.select("*", length_checks).filter("actual_length > max_length")


def check_unique(
    df: DataFrame, key: Sequence[str], target: DataFrame | None = None
) -> DataFrame:
    """Return the keys of ``df`` duplicated across ``df`` and ``target``, counted in ``copies``."""
    incoming_keys = df.select(*key)
    keys = incoming_keys.withColumn("_offered", lit(True))
    if target is not None:
        keys = union_all(
            [keys, prefilter_by_keys(target.select(*key), incoming_keys)],
            fill_missing=True,
        )
    aggregates = count("*").alias("copies"), F.max("_offered").alias("_offered")
    key_counts = keys.groupBy(*key).agg(*aggregates)
    return key_counts.filter("_offered AND copies > 1").drop("_offered")


def find_duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. For wide tables, few other rows are shuffled."""
    duplicate_keys = aggregate_by_key(df, key, count("*").alias("_copies")).filter(
        "_copies > 1"
    )
    if should_prefilter(df, key):
        duplicate_keys = materialize(duplicate_keys)
        df = (
            df
            if fits_broadcast(duplicate_keys)
            else bloom_prefilter(df, duplicate_keys.select(*key))
        )
    return hide_partitioning(df.join(duplicate_keys, list(key)), key, "_copies").select(
        *df.columns
    )


def check_foreign_key(child: DataFrame, fk: ForeignKey, read: TableReader) -> DataFrame:
    """Return orphaned child rows, whose non-null foreign key is not in the parent table."""
    non_null_df = child.filter(isnotnull(fk.column))
    return filter_new_keys(non_null_df, _parent_ids(child, fk, read), [fk.column])


def check_delete_restrict(
    df: DataFrame, fk: ForeignKey, child: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the parent rows that cannot be deleted, with their reference count in ``children``.

    Extra ``aggregates`` are computed over the child rows. Children are aggregated before the join,
    so even a heavily referenced parent contributes only one row.
    """
    children_by_parent = child.groupBy(col(fk.column).alias(fk.parent.id))
    return df.join(
        children_by_parent.agg(count("*").alias("children"), *aggregates), fk.parent.id
    )


def mark_orphans(
    df: DataFrame, table: Table, read: TableReader, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if any non-null foreign key has no parent row."""
    match_columns = {fk: f"_found_{fk.column}" for fk in table.foreign_keys}
    marked = df
    for fk, name in match_columns.items():
        marked = mark_matches(marked, _parent_ids(df, fk, read), [fk.column], name)
    is_orphan = any_of(
        isnotnull(fk.column) & ~col(name) for fk, name in match_columns.items()
    )
    return marked.withColumn(flag_column, is_orphan).drop(*match_columns.values())


def violations(
    df: DataFrame, table: Table, existing_df: DataFrame, read: TableReader
) -> DataFrame:
    """Return the ``rule`` and key (as ``detail``) of each violation in ``df``, given ``existing_df``.

    The rules are 'not_null', 'length', 'primary_key' and 'foreign_key'.
    """
    failed_rule = first_matching_label(
        not_null=~all_not_null(table.not_null), length=any_exceeds_length(table.limits)
    )
    violation_dfs = [
        _format_violations(df.filter(failed_rule.isNotNull()), failed_rule, table.key),
        _format_violations(
            check_unique(df, table.key, existing_df), "primary_key", table.key
        ),
        *find_foreign_key_violations(df, table, read),
    ]
    return union_all(violation_dfs)


def find_foreign_key_violations(
    df: DataFrame, table: Table, read: TableReader
) -> Iterator[DataFrame]:
    """Yield one DataFrame per foreign key, in the same format as ``violations``."""
    for fk in table.foreign_keys:
        missing_keys = check_foreign_key(df.select(fk.column).distinct(), fk, read)
        yield _format_violations(missing_keys, "foreign_key", [fk.column])


def count_violations(table: Table, read: TableReader) -> DataFrame:
    """Return ``rows_checked`` and ``bad_rows`` per ``rule``, without assuming unique parent keys."""

    def count_duplicate_rows(key: Sequence[str]) -> Column:
        if not key:
            return lit(0)
        duplicate_keys = check_unique(read(table).filter(all_not_null(key)), key)
        return coalesce(duplicate_keys.agg(F.sum("copies")).scalar(), lit(0))

    df = mark_orphans(
        read(table), table, lambda t: distinct_keys(read(t), t.key), "_orphan"
    )
    row_checks = {
        "not_null": ~all_not_null(table.not_null),
        "length": any_exceeds_length(table.limits),
        "foreign_key": col("_orphan"),
    }
    key_checks = {
        "primary_key": count_duplicate_rows(table.key),
        "natural_key": count_duplicate_rows(table.natural_key),
    }
    counts = (
        count_if(is_violated).alias(rule) for rule, is_violated in row_checks.items()
    )
    return (
        df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_checked"),
            *counts,
        )
        .withColumns(key_checks)
        .unpivot(
            ["table_name", "rows_checked"],
            [*row_checks, *key_checks],
            "rule",
            "bad_rows",
        )
        .select("table_name", "rule", "rows_checked", "bad_rows")
    )


def _format_violations(
    invalid_df: DataFrame, rule: Column | str, key: Sequence[str]
) -> DataFrame:
    return invalid_df.select(lit(rule), to_json(struct(*key))).toDF("rule", "detail")


def _parent_ids(child: DataFrame, fk: ForeignKey, read: TableReader) -> DataFrame:
    ids = read(fk.parent).select(fk.parent.id).toDF(fk.column)
    return prefilter_by_keys(ids, child.select(fk.column))
