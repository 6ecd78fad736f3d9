"""Replay a log of insert, lookup and delete calls on one table; ``calls`` defines the outcomes.

An unblocked delete removes every row with its search key, so these deletes split a key's calls into
independent epochs. A call sees only the inserts from its own epoch, and stored rows are visible
only in epoch 0. Within an epoch, the first valid insert for each match key succeeds. The log can
therefore be evaluated with a running count and a few joins instead of sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from accessio.functions.logic import first_matching_label, all_not_null
from accessio.model.spec import SOURCE_SEQ, Model, Table
from accessio.operators.cleaning import dedupe_by_key
from accessio.operators.frames import distinct_keys
from accessio.operators.integrity import mark_orphans
from accessio.operators.keys import mark_matches, filter_new_keys
from accessio.operators.running import RunningSum, with_running_aggregates
from accessio.plans.calls import (
    INSERT_SEQ_COL,
    ORPHANED_COL,
    SEQ_COL,
    count_stored_matches,
    has_status,
    insert_status,
    inserted_before,
    inserted_rows,
    is_op,
    prefetch_call_keys,
    count_matches_and_children,
    with_first_insert_seq,
    with_new_ids,
)
from accessio.runtime.scratch import materialize
from accessio.sources.warehouse import LookupKeys, Warehouse

# Whether a delete matches a row that is still referenced at that point in the log.
BLOCKED_COL = "_blocked"
EPOCH_COL = "_era"


def replay(
    warehouse: Warehouse, model: Model, table: Table, calls: DataFrame
) -> DataFrame:
    """Apply a call log to one table, leaving all other tables unchanged; see ``apply_log``."""
    flagged_calls = calls.withColumn(BLOCKED_COL, lit(False))
    if model.children(table):
        referenced = count_matches_and_children(
            model, table, warehouse.read, calls
        ).filter("children > 0")
        key = table.search_key
        flagged_calls = materialize(
            mark_matches(calls, distinct_keys(referenced, key), key, BLOCKED_COL)
        )
    lookup_keys = prefetch_call_keys(calls, table, warehouse.read, table.search_key)
    flagged_calls = mark_orphans(
        with_epochs(flagged_calls, table), table, lookup_keys.get, ORPHANED_COL
    )
    return apply_log(warehouse, table, calls, flagged_calls, lookup_keys)


def with_epochs(calls: DataFrame, table: Table) -> DataFrame:
    """Add ``EPOCH_COL`` and drop arguments that do not affect outcomes. Requires ``BLOCKED_COL``."""
    fk_cols = (fk.column for fk in table.foreign_keys)
    required_cols = {*table.match_key, *table.search_key, *table.mandatory, *fk_cols}
    calls = calls.drop(*set(table.supplied) - required_cols)
    delete_flag = (is_op("delete") & ~col(BLOCKED_COL)).cast("int")
    return with_running_aggregates(
        calls, table.search_key, [SEQ_COL], **{EPOCH_COL: RunningSum(delete_flag)}
    )


def apply_log(
    warehouse: Warehouse,
    table: Table,
    calls: DataFrame,
    flagged_calls: DataFrame,
    lookup_keys: LookupKeys,
    validate: bool = True,
) -> DataFrame:
    """Compute the outcome of each call in a log and write the table's final state.

    Args:
        calls: The log with all its argument columns.
        flagged_calls: The same calls with ``EPOCH_COL``, ``BLOCKED_COL`` and ``ORPHANED_COL``.
        lookup_keys: The result of ``prefetch_call_keys`` for the calls' search keys. Parent keys
            are needed only for validation.
        validate: Whether to validate the write now. Disable it while parents are being rewritten.

    Returns:
        Each call's ``request_seq``, ``op``, keys and ``status``; its ``matched`` row count;
        ``source_seq``, the call that inserted the row with its match key; and the generated id,
        if it inserted into a table that generates ids.
    """
    outcomes = materialize(_compute_outcomes(flagged_calls, table, lookup_keys[table]))
    with warehouse.transaction() as txn:
        outcomes = with_new_ids(txn, table, outcomes)
        deleted_epochs = outcomes.filter(has_status("deleted")).select(
            *table.search_key, EPOCH_COL
        )
        live_inserts = filter_new_keys(
            outcomes.filter(has_status("inserted")),
            deleted_epochs,
            deleted_epochs.columns,
        )
        generated_cols = [table.id] if table.generates_ids else []
        txn.merge(
            table,
            remove=deleted_epochs.filter(col(EPOCH_COL) == 0).drop(EPOCH_COL),
            add=inserted_rows(
                calls.join(live_inserts.select(SEQ_COL, *generated_cols), SEQ_COL),
                table,
            ),
            validate=validate,
            near=lookup_keys,
        )
    return outcomes.drop(EPOCH_COL)


def apply_net_effect(warehouse: Warehouse, table: Table, calls: DataFrame) -> None:
    """Apply a call log's net changes to a table without computing per-call outcomes.

    For each key, only the last delete and the first valid insert after it matter. This assumes
    the table has no child tables and no generated ids.
    """
    key = table.match_key
    deletes = calls.filter(is_op("delete"))
    last_deletes = materialize(
        deletes.groupBy(*key).agg(F.max(SEQ_COL).alias("_deleted"))
    )
    inserts = calls.filter(is_op("insert") & all_not_null(table.mandatory))
    lookup_keys = prefetch_call_keys(inserts, table, warehouse.read, key)
    valid_inserts = mark_orphans(inserts, table, lookup_keys.get, ORPHANED_COL).filter(
        ~col(ORPHANED_COL)
    )
    live_inserts = valid_inserts.join(last_deletes, key, "left").filter(
        isnull("_deleted") | (col("_deleted") < col(SEQ_COL))
    )
    remaining_keys = filter_new_keys(lookup_keys[table], last_deletes, key)
    new_inserts = filter_new_keys(
        dedupe_by_key(live_inserts, key, [SEQ_COL]), remaining_keys, key
    )
    warehouse.merge(
        table,
        last_deletes.select(*key),
        inserted_rows(new_inserts, table),
        near=lookup_keys,
    )


def _compute_outcomes(calls: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    match_key = table.match_key
    search_key = table.search_key

    def visible_stored_count(count_col: str) -> Column:
        return when(col(EPOCH_COL) == 0, col(count_col)).otherwise(0)

    calls = materialize(
        count_stored_matches(calls, table, stored, match_key, "_stored")
    )
    can_insert = is_op("insert") & (visible_stored_count("_stored") == 0)
    calls = with_first_insert_seq(calls, table, [*match_key, EPOCH_COL], can_insert)
    match_count = visible_stored_count("_stored") + inserted_before().cast("bigint")
    if search_key != match_key:
        insert_flag = (col(SEQ_COL) == col(INSERT_SEQ_COL)).cast("int")
        calls = with_running_aggregates(
            calls, [*search_key, EPOCH_COL], [SEQ_COL], _added=RunningSum(insert_flag)
        )
        calls = count_stored_matches(calls, table, stored, search_key, "_searched")
        search_count = visible_stored_count("_searched") + col("_added")
        match_count = when(is_op("insert"), match_count).otherwise(search_count)

    search_status = first_matching_label(
        not_found=match_count == 0,
        found=is_op("lookup"),
        blocked=col(BLOCKED_COL),
        deleted=lit(True),
    )
    status = when(is_op("insert"), insert_status(table, match_count > 0)).otherwise(
        search_status
    )
    return calls.select(
        SEQ_COL,
        "op",
        *dict.fromkeys([*match_key, *search_key]),
        status.alias("status"),
        match_count.alias("matched"),
        when(inserted_before(), col(INSERT_SEQ_COL)).alias(SOURCE_SEQ.name),
        EPOCH_COL,
    )
