"""Process insert, lookup and delete calls in bulk, with the same results as sequential execution.

A call is a row with a unique ``request_seq``, which orders the calls, and arguments named after the
table's columns. In a mixed log, ``op`` identifies the operation.

* An insert matches on the table's match key. Its status is 'duplicate' if a row matches, otherwise
  'null_value' or 'missing_parent' if it is invalid, otherwise 'inserted'. It never updates.
* A lookup matches on the search key. Its status is 'found' or 'not_found'.
* A delete matches on the search key. Its status is 'not_found' if no row matches, 'blocked' if a
  child row references any match, and otherwise 'deleted', with all matches removed.

This module handles batches of a single operation; ``replay`` handles mixed logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring, when

from accessio.functions.logic import first_matching_label, all_not_null
from accessio.model.spec import REQUEST_SEQ, SOURCE_SEQ, Model, Table
from accessio.operators.frames import distinct_keys, aggregate_by_key, union_all
from accessio.operators.integrity import TableReader, mark_orphans
from accessio.operators.keys import (
    count_matches,
    mark_matches,
    prefilter_by_keys,
    materialize_matches,
    filter_by_id_ranges,
)
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize
from accessio.sources.warehouse import LookupKeys, Warehouse

SEQ_COL = REQUEST_SEQ.name
OPS = ("insert", "lookup", "delete")

# Whether an insert references a parent row that is missing at the time of the call.
ORPHANED_COL = "_orphaned"
# Sequence number of the call that inserts this call's key, which may be earlier or later.
INSERT_SEQ_COL = "_inserter"


def read_calls(
    read: TableReader, table: Table, *ops: str, truncate: bool = True
) -> DataFrame:
    """Read the logged calls for the given operations (all by default) and bind their arguments."""
    calls = read(table.call_log).filter(col("op").isin(*(ops or OPS)))
    return bind_arguments(calls, table, truncate)


def bind_arguments(calls: DataFrame, table: Table, truncate: bool = True) -> DataFrame:
    """Coerce arguments to the table schema: cast dates and optionally truncate overlong strings."""
    coerced_columns = {}
    for field in table.fields:
        if field.name in calls.columns and field.type == "date":
            coerced_columns[field.name] = col(field.name).cast("date")
        elif field.name in calls.columns and field.max_length and truncate:
            coerced_columns[field.name] = substring(field.name, 1, field.max_length)
    return calls.withColumns(coerced_columns)


def is_op(op: str) -> Column:
    return col("op") == op


def has_status(status: str) -> Column:
    return col("status") == status


def answer_lookups(calls: DataFrame, table: Table, read: TableReader) -> DataFrame:
    """Return the stored rows that match each call, with the call's ``request_seq``."""
    lookups = calls.select(SEQ_COL, *table.search_key)
    stored_df = filter_by_id_ranges(read(table), lookups.drop(SEQ_COL))
    return lookups.join(stored_df, table.search_key).select(SEQ_COL, *table.columns)


def apply_inserts(warehouse: Warehouse, table: Table, calls: DataFrame) -> DataFrame:
    """Append the rows from successful inserts and return every call with its ``status``.

    Generated ids, if any, increase with ``request_seq`` and are also returned. An overlong string
    in an otherwise successful call fails the whole write; see ``bind_arguments``.
    """
    key = table.match_key
    calls = calls.select(SEQ_COL, *table.supplied)
    prefetched_keys = prefetch_call_keys(calls, table, warehouse.read, key)
    checked_calls = mark_orphans(calls, table, prefetched_keys.get, ORPHANED_COL)
    checked_calls = count_stored_matches(
        checked_calls, table, prefetched_keys[table], key, "_stored"
    )
    checked_calls = with_first_insert_seq(
        checked_calls, table, key, free=col("_stored") == 0
    )
    status = insert_status(table, is_taken=(col("_stored") > 0) | inserted_before())
    outcomes = materialize(checked_calls.select(*calls.columns, status.alias("status")))

    with warehouse.transaction() as txn:
        outcomes = with_new_ids(txn, table, outcomes)
        inserted_df = inserted_rows(outcomes.filter(has_status("inserted")), table)
        txn.append(table, inserted_df, near=prefetched_keys)
    return outcomes


def prefetch_call_keys(
    calls: DataFrame,
    table: Table,
    read: TableReader,
    key: list[str],
    with_parents: bool = True,
) -> LookupKeys:
    """Fetch the stored keys that calls reference by ``key`` or foreign key, in one scan per table."""

    def fetch_keys(lookup_table: Table) -> DataFrame:
        foreign_keys = (fk for fk in table.foreign_keys if fk.parent == lookup_table)
        referenced_ids = [
            calls.select(fk.column).toDF(lookup_table.id) for fk in foreign_keys
        ]
        stored_keys = read(lookup_table).select(*lookup_table.key_columns)
        return materialize_matches(
            stored_keys, union_all(referenced_ids or [calls.select(*key)])
        )

    return map_parallel(
        calls.sparkSession,
        {table, *table.parents} if with_parents else {table},
        fetch_keys,
    )


def apply_deletes(
    warehouse: Warehouse, model: Model, table: Table, calls: DataFrame
) -> DataFrame:
    """Delete each call's matching rows unless any is still referenced. Deletes do not cascade.

    Returns every call with its ``status``, the number of rows it ``matched`` and the number of
    ``children`` that reference them.
    """
    key = table.search_key
    first_calls = calls.groupBy(*key).agg(F.min(SEQ_COL).alias("_first"))
    targets = materialize(
        first_calls.join(
            count_matches_and_children(model, table, warehouse.read, calls), key
        )
    )
    warehouse.delete(table, targets.filter("children = 0").select(*key))

    is_blocked = col("children") > 0
    is_first = col(SEQ_COL) == col("_first")
    return calls.join(targets, key, "left").select(
        SEQ_COL,
        *key,
        first_matching_label(
            blocked=is_blocked, deleted=is_first, not_found=lit(True)
        ).alias("status"),
        when(is_blocked | is_first, col("matched")).otherwise(0).alias("matched"),
        coalesce("children", lit(0)).alias("children"),
    )


def count_matches_and_children(
    model: Model, table: Table, read: TableReader, calls: DataFrame
) -> DataFrame:
    """Count the ``matched`` rows and their ``children`` for each stored search key in the calls."""
    key = table.search_key
    targets = read(table).select(*dict.fromkeys([table.id, *key]))
    targets = filter_by_id_ranges(targets, calls.select(*key))
    child_counts = targets = materialize(
        targets.join(distinct_keys(calls, key), key, "left_semi")
    )
    total_children = lit(0).cast("bigint")
    for child, fk in model.children(table):
        count_column = f"_{child.name}_{fk.column}"
        references = read(child).select(fk.column).toDF(table.id)
        references = prefilter_by_keys(references, targets.select(table.id))
        child_counts = count_matches(child_counts, references, table.key, count_column)
        total_children += col(count_column)
    return child_counts.groupBy(*key).agg(
        count("*").alias("matched"), F.sum(total_children).alias("children")
    )


def count_stored_matches(
    calls: DataFrame,
    table: Table,
    stored_df: DataFrame,
    key: list[str],
    count_column: str,
) -> DataFrame:
    """Count like ``count_matches``, but skip the aggregation when ``key`` is the primary key."""
    if key != list(table.key):
        return count_matches(calls, stored_df, key, count_column)
    return mark_matches(calls, stored_df, key, count_column).withColumn(
        count_column, col(count_column).cast("bigint")
    )


def with_first_insert_seq(
    calls: DataFrame, table: Table, key: list[str], free: Column
) -> DataFrame:
    """Add ``INSERT_SEQ_COL``, identifying the first valid call per ``key`` that satisfies ``free``."""
    valid_calls = calls.filter(
        free & all_not_null(table.mandatory) & ~col(ORPHANED_COL)
    )
    return calls.join(
        aggregate_by_key(valid_calls, key, F.min(SEQ_COL).alias(INSERT_SEQ_COL)),
        key,
        "left",
    )


def inserted_before() -> Column:
    return coalesce(col(INSERT_SEQ_COL) < col(SEQ_COL), lit(False))


def insert_status(table: Table, is_taken: Column) -> Column:
    return first_matching_label(
        duplicate=is_taken,
        null_value=~all_not_null(table.mandatory),
        missing_parent=col(ORPHANED_COL),
        inserted=lit(True),
    )


def with_new_ids(warehouse: Warehouse, table: Table, outcomes: DataFrame) -> DataFrame:
    """Assign ids to successful inserts. Ids are not reused, even if a later call deletes the row."""
    if not table.generates_ids:
        return outcomes
    is_inserted = has_status("inserted")
    inserts_with_ids = warehouse.issue_ids(
        table, outcomes.filter(is_inserted), [SEQ_COL]
    )
    return union_all(
        [inserts_with_ids, outcomes.filter(~is_inserted)], fill_missing=True
    )


def inserted_rows(calls: DataFrame, table: Table) -> DataFrame:
    """Convert successful inserts to table rows, adding ``SOURCE_SEQ`` if the table tracks it."""
    lineage_columns = (
        [col(SEQ_COL).alias(SOURCE_SEQ.name)] if SOURCE_SEQ in table.origin else []
    )
    return calls.select(*table.columns, *lineage_columns)
