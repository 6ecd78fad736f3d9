"""Resolve attribute conflicts by majority vote so that one bad value does not reject many records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from accessio.model.spec import REASON, Model, Table
from accessio.operators.frames import fits_broadcast, aggregate_by_key
from accessio.operators.integrity import TableReader
from accessio.operators.keys import filter_new_keys
from accessio.operators.membership import apply_to_matches
from accessio.plans.records import (
    record_columns,
    record_key,
    expand_to_record_key,
    prefetch_stored_keys,
)
from accessio.plans.screening import (
    get_dimension_tables,
    materialize_for_validation,
    validate_records,
)
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize


def resolve_by_majority(
    records: DataFrame, model: Model, read: TableReader
) -> DataFrame:
    """Replace conflicting attributes of a new id with those shared by over half of its records.

    Only records that a load would reject for such a conflict are counted or updated, so valid
    records are never modified. Ids without a strict majority remain in conflict.
    """
    staged = materialize_for_validation(records, model)
    stored_keys = prefetch_stored_keys(staged, model, read)
    validated = validate_records(staged, model, stored_keys.get)
    has_conflict = col(REASON.name).endswith("_conflict")

    def find_majorities(table: Table) -> DataFrame:
        stored = expand_to_record_key(stored_keys[table], table, stored_keys.get)
        return _find_majority_values(
            filter_new_keys(validated.filter(has_conflict), stored, record_key(table)),
            table,
        )

    def apply_majority(
        table: Table, majorities: DataFrame, rows: DataFrame
    ) -> DataFrame:
        is_resolvable = has_conflict & isnotnull("_winner")
        corrections = {
            name: when(is_resolvable, col("_winner")[name]).otherwise(col(name))
            for name in record_columns(table, table.attributes)
        }
        joined = rows.join(majorities, record_key(table), "left")
        return joined.withColumns(corrections).drop("_winner")

    corrected = validated
    for table, majorities in map_parallel(
        staged.sparkSession, get_dimension_tables(model), find_majorities
    ).items():
        transform = partial(apply_majority, table, majorities)
        if fits_broadcast(majorities):
            corrected = transform(corrected)
        else:
            corrected = apply_to_matches(
                corrected, majorities.drop("_winner"), transform
            )
    return corrected.select(*records.columns)


def _find_majority_values(conflicts: DataFrame, table: Table) -> DataFrame:
    """Return the majority attributes as ``_winner`` for each conflicting id with a strict majority."""
    key = record_key(table)
    attributes = record_columns(table, table.attributes)
    value_counts = conflicts.groupBy(*key, *attributes).agg(count("*").alias("_votes"))
    totals = aggregate_by_key(value_counts, key, F.sum("_votes").alias("_all"))
    majorities = value_counts.join(totals, key).filter(
        "_votes < _all AND 2 * _votes > _all"
    )
    return materialize(majorities.select(*key, struct(*attributes).alias("_winner")))
