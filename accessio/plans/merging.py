"""Merge duplicate stored rows, keeping the row with the lowest id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from accessio.model.spec import Model, Table
from accessio.operators.frames import aggregate_by_key
from accessio.operators.keys import filter_new_keys, repoint
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize
from accessio.sources.warehouse import Warehouse


def find_duplicates(rows: DataFrame, table: Table) -> DataFrame:
    """Map each duplicate row's id to its ``survivor``, the lowest id with the same natural key."""
    survivors = aggregate_by_key(
        rows, table.natural_key, F.min(table.id).alias("survivor")
    )
    matched = rows.join(survivors, list(table.natural_key)).select(table.id, "survivor")
    return materialize(matched.filter(col(table.id) != col("survivor")))


def merge_duplicates(
    warehouse: Warehouse, model: Model, duplicates: Mapping[Table, DataFrame]
) -> None:
    """Atomically delete the rows from ``find_duplicates`` and remap foreign keys to the survivors."""
    affected_tables = [
        table for table in model.tables if {table, *table.parents} & set(duplicates)
    ]
    with warehouse.transaction() as txn:
        map_parallel(
            warehouse.spark,
            affected_tables,
            lambda table: _rewrite_table(txn, table, duplicates),
        )
        txn.check_references(*affected_tables)


def _rewrite_table(
    warehouse: Warehouse, table: Table, duplicates: Mapping[Table, DataFrame]
) -> None:
    rows = warehouse.read(table.with_origin())
    duplicate_ids = duplicates.get(table, rows.limit(0)).select(table.id)
    if foreign_keys := [fk for fk in table.foreign_keys if fk.parent in duplicates]:
        fk_values = struct(*(fk.column for fk in foreign_keys))
        rows = rows.withColumn("_before", fk_values)
        for fk in foreign_keys:
            rows = repoint(rows, fk.column, duplicates[fk.parent])
        updated = rows.filter(col("_before") != fk_values).drop("_before")
        updated = materialize(filter_new_keys(updated, duplicate_ids, table.key))
        warehouse.merge(
            table,
            duplicate_ids.union(updated.select(table.id)),
            updated,
            validate=False,
        )
    else:
        warehouse.delete(table, duplicate_ids)
