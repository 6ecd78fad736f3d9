"""Validate cleaned records to determine which ones a load must reject before writing.

A record is rejected with the first reason that applies, named after the affected table:

* ``null_<row>``: it has a null in a not-null column.
* ``overlong``: it has text that exceeds a column's length limit.
* ``ambiguous_<row>``: its natural key for a generated-id table matches multiple stored rows.
* ``unknown_<row>``: it references a row missing from a table that the load does not populate.
* ``<row>_conflict``: among the records in its batch that pass the checks above, an id that is not
  yet stored appears with multiple sets of attributes.

Each of the last three checks reduces to a set of keys. Conflict detection compares attribute sets
by fingerprint to avoid shuffling long strings. If two fingerprints for the same id ever collide,
the primary key check on write rejects that id's two rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from accessio.functions.logic import fingerprint, first_matching_label, all_not_null
from accessio.functions.text import any_exceeds_length
from accessio.model.spec import BATCH_NO, REASON, Model, Table
from accessio.operators.cleaning import distinct_rows
from accessio.operators.frames import fits_broadcast, aggregate_by_key, union_all
from accessio.operators.integrity import TableReader, check_unique
from accessio.operators.keys import mark_matches, filter_new_keys
from accessio.operators.labels import propagate_labels
from accessio.plans.records import record_columns, record_key, expand_to_record_key
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize

BATCH_COL = BATCH_NO.name
RECORD_NO_COL = "_record_no"

KeysByTable = dict[Table, DataFrame]


class KeyRule(NamedTuple):
    """A rule that rejects either the records matching the distinct ``keys`` or all the others."""

    reason: str
    keys: DataFrame
    refuses_matches: bool = True


def get_batch_columns(records: DataFrame) -> list[str]:
    """Return ``[BATCH_COL]`` if present, or an empty list if the records form a single batch."""
    return [BATCH_COL] if BATCH_COL in records.columns else []


def get_dimension_tables(model: Model) -> list[Table]:
    """Return the tables where multiple records can describe the same row and so conflict."""
    return [
        table
        for table in model.tables
        if table.attributes and set(record_key(table)) != set(model.record.key)
    ]


def materialize_for_validation(
    records: DataFrame, model: Model, *extra_cols: str
) -> DataFrame:
    """Materialize records with ``extra_cols`` and the helper columns ``validate_records`` needs."""
    null_checks = {
        f"null_{table.noun}": ~all_not_null(model.not_null(table))
        for table in model.tables
    }
    validation_cols = {
        REASON.name: first_matching_label(
            **null_checks, overlong=any_exceeds_length(model.limits)
        )
    }
    validation_cols[RECORD_NO_COL] = monotonically_increasing_id()
    for table in get_dimension_tables(model):
        validation_cols[_version(table)] = fingerprint(
            record_columns(table, table.attributes)
        )
    records = records.select(
        *model.record.columns, *get_batch_columns(records), *extra_cols
    )
    return materialize(records.withColumns(validation_cols))


def validate_records(
    materialized: DataFrame,
    model: Model,
    read: TableReader,
    all_or_nothing: bool = False,
    identity: list[str] | None = None,
) -> DataFrame:
    """Set each record's rejection ``reason``, or leave it null if the record is valid.

    Expects the output of ``materialize_for_validation``. Rows added by an earlier batch count as
    stored for later batches. With ``all_or_nothing``, a batch with any rejected record adds
    nothing. The result can be read repeatedly without a shuffle. ``identity`` lists the columns
    that uniquely identify a record and defaults to the record key and batch.
    """
    spark = materialized.sparkSession
    batch_cols = get_batch_columns(materialized)

    def materialize_keys(
        get_keys: Callable[[Table], DataFrame], tables: Iterable[Table]
    ) -> KeysByTable:
        # Key sets are usually small, but Spark only knows their size once they are materialized.
        return map_parallel(spark, tables, lambda table: materialize(get_keys(table)))

    duplicates = materialize_keys(
        partial(_find_duplicate_keys, read),
        (t for t in model.lineage if t.generates_ids),
    )
    rules = [
        KeyRule(f"ambiguous_{table.noun}", keys) for table, keys in duplicates.items()
    ]
    rules += _build_foreign_key_rules(model, read)
    valid_records = reduce(
        _filter_by_rule, rules, materialized.filter(isnull(REASON.name))
    )
    conflicts = materialize_keys(
        partial(_find_conflicting_ids, valid_records, read), get_dimension_tables(model)
    )
    if batch_cols:
        rejected = (
            filter_rejected(reduce(_mark_rule_violations, rules, materialized))
            if all_or_nothing
            else None
        )
        conflicts = _resolve_conflicts(conflicts, valid_records, rejected)
    rules += (
        KeyRule(f"{table.noun}_conflict", ids) for table, ids in conflicts.items()
    )
    records = materialized.drop(*map(_version, get_dimension_tables(model)))
    return _with_rejection_reasons(
        records, identity or [*model.record.key, *batch_cols], rules
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(isnotnull(REASON.name))


def _with_rejection_reasons(
    records: DataFrame, identity: list[str], rules: list[KeyRule]
) -> DataFrame:
    """Apply the rules using the cheapest strategy, given that the result is read for every table."""
    validated = reduce(_mark_rule_violations, rules, records)
    numbered_rejections = materialize(
        filter_rejected(validated).select(*identity, REASON.name, RECORD_NO_COL)
    )
    rejections = numbered_rejections.drop(RECORD_NO_COL)
    with_reasons = records.drop(REASON.name, RECORD_NO_COL).join(
        rejections, identity, "left"
    )
    if fits_broadcast(rejections):
        return with_reasons
    if all(fits_broadcast(rule.keys) for rule in rules):
        return validated.drop(RECORD_NO_COL)
    reasons = [rule.reason for rule in rules]
    if (
        labelled := propagate_labels(
            records, numbered_rejections, RECORD_NO_COL, REASON.name, reasons
        )
    ) is not None:
        return labelled.drop(RECORD_NO_COL)
    # This join shuffles full records, so materialize it to avoid repeating it for every table.
    return materialize(with_reasons)


def _version(table: Table) -> str:
    return f"_{table.name}_version"


def _filter_by_rule(records: DataFrame, rule: KeyRule) -> DataFrame:
    join_type = "left_anti" if rule.refuses_matches else "left_semi"
    return records.join(rule.keys, rule.keys.columns, join_type)


def _mark_rule_violations(records: DataFrame, rule: KeyRule) -> DataFrame:
    """Set the rule's reason on records that violate it, preserving any existing reason."""
    reason = when(col("_found") == rule.refuses_matches, rule.reason)
    marked = mark_matches(records, rule.keys, rule.keys.columns, "_found")
    return marked.withColumn(REASON.name, coalesce(REASON.name, reason)).drop("_found")


def _stored_keys(table: Table, read: TableReader) -> DataFrame:
    return expand_to_record_key(read(table), table, read).select(*record_key(table))


def _find_duplicate_keys(read: TableReader, table: Table) -> DataFrame:
    duplicates = expand_to_record_key(
        check_unique(read(table), table.match_key), table, read
    )
    return distinct_rows(duplicates, record_key(table))


def _build_foreign_key_rules(model: Model, read: TableReader) -> Iterable[KeyRule]:
    for table in model.tables:
        for fk in table.foreign_keys:
            if (parent := fk.parent) not in model.tables:
                keys = _stored_keys(parent, read).toDF(
                    *record_columns(table, [fk.column])
                )
                keys = materialize(keys.distinct()) if parent.generates_ids else keys
                yield KeyRule(f"unknown_{parent.noun}", keys, refuses_matches=False)


def _find_conflicting_ids(
    sound: DataFrame, read: TableReader, table: Table
) -> DataFrame:
    """Return the new ids that have multiple versions within a batch, along with that batch."""
    key = record_key(table)
    version_col = _version(table)
    has_conflict = (F.min(version_col) != F.max(version_col)).alias("_several")
    ids = aggregate_by_key(sound, [*key, *get_batch_columns(sound)], has_conflict)
    return filter_new_keys(
        ids.filter("_several").drop("_several"), _stored_keys(table, read), key
    )


def _resolve_conflicts(
    disputes: KeysByTable, sound: DataFrame, rejected: DataFrame | None
) -> KeysByTable:
    """Return the conflicts that remain when batches are loaded in ascending order.

    A conflict is superseded if an earlier batch stores the id. This unblocks records, which may
    store further ids. The iteration count depends on the longest such chain, not the batch count.

    If ``rejected`` is given, a batch stores nothing while it has a conflict or a rejected record.
    """
    spark = sound.sparkSession
    rejected_batches = (
        None if rejected is None else materialize(distinct_rows(rejected, [BATCH_COL]))
    )

    def get_loadable_records(disputes: KeysByTable) -> DataFrame:
        blocked_keys = list(disputes.values())
        if rejected_batches is not None:
            blocked_batches = union_all(
                ids.select(BATCH_COL) for ids in (rejected_batches, *blocked_keys)
            )
            blocked_keys = [materialize(blocked_batches.distinct())]
        return reduce(
            lambda df, keys: filter_new_keys(df, keys, keys.columns),
            blocked_keys,
            sound,
        )

    while True:
        marked = map_parallel(
            spark,
            disputes,
            partial(
                _mark_superseded_conflicts, disputes, get_loadable_records(disputes)
            ),
        )
        disputes = {
            t: ids.filter("NOT _lapsed").drop("_lapsed") for t, ids in marked.items()
        }
        if all(ids.filter("_lapsed").isEmpty() for ids in marked.values()):
            return disputes


def _mark_superseded_conflicts(
    disputes: KeysByTable, storing: DataFrame, table: Table
) -> DataFrame:
    ids, key = disputes[table], record_key(table)
    first_batches = aggregate_by_key(storing, key, F.min(BATCH_COL).alias("_since"))
    is_superseded = coalesce(col("_since") < col(BATCH_COL), lit(False)).alias(
        "_lapsed"
    )
    return materialize(
        ids.join(first_batches, key, "left").select(*ids.columns, is_superseded)
    )
