"""Reprocess quarantined records after they or the stored tables have been repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from accessio.functions.logic import all_not_null
from accessio.model.spec import REASON, Model, Table
from accessio.operators.cleaning import dedupe_by_key
from accessio.operators.keys import mark_matches, filter_new_keys
from accessio.plans.loading import fill_tables
from accessio.plans.records import record_columns, prefetch_stored_keys
from accessio.plans.screening import (
    BATCH_COL,
    materialize_for_validation,
    validate_records,
)
from accessio.runtime.scratch import materialize, new_folder, scratch_scope
from accessio.sources.warehouse import Warehouse

# Rows with an unknown batch are validated together, before all other batches.
NO_BATCH = -(2**31)
COPY_ID_COL = "_copy_id"


def release_quarantined(
    warehouse: Warehouse, model: Model, quarantine: Table, batch_col: str = BATCH_COL
) -> DataFrame:
    """Revalidate the rows in ``quarantine`` as a multi-batch load, grouped by ``batch_col``.

    For each record key not yet stored, the first valid row is loaded, ordered by batch and then by
    column values. All other rows stay quarantined with an updated reason, which is 'incomplete' if
    a required value is missing and 'duplicate' if the row is valid. All changes are committed
    atomically. Inserted rows record their batch only if ``batch_col`` is ``batch_no``.

    Returns every original row with a ``status``: 'released', or the reason it stays quarantined.
    """
    spark = warehouse.spark
    main_table = model.tables[-1]
    key = list(model.record.key)
    quarantined = warehouse.read(quarantine.with_origin())
    report_dir = new_folder(spark, "retried")
    metadata_cols = [
        name for name in quarantined.columns if name not in model.record.columns
    ]
    candidates = quarantined.withColumns(
        {
            "_notes": struct(*metadata_cols),
            COPY_ID_COL: monotonically_increasing_id(),
            BATCH_COL: coalesce(batch_col, lit(NO_BATCH)),
        }
    )
    with scratch_scope(spark), warehouse.transaction() as txn:
        staged = materialize_for_validation(candidates, model, "_notes", COPY_ID_COL)
        reason = when(all_not_null(model.required), col(REASON.name)).otherwise(
            "incomplete"
        )
        staged = staged.withColumn(REASON.name, reason)
        stored_keys = prefetch_stored_keys(staged, model, txn.read)
        validated = validate_records(
            staged, model, stored_keys.get, identity=[COPY_ID_COL]
        )
        accepted = validated.filter(isnull(REASON.name))

        order_by = [
            BATCH_COL,
            *record_columns(main_table, main_table.supplied),
            *model.record.columns,
            "_notes",
        ]
        released = dedupe_by_key(
            filter_new_keys(accepted, stored_keys[main_table].toDF(*key), key),
            key,
            order_by,
        )
        status = coalesce(
            REASON.name, when(col("_first"), "released").otherwise("duplicate")
        )
        flagged = mark_matches(
            validated,
            materialize(released.select(COPY_ID_COL)),
            [COPY_ID_COL],
            "_first",
        )
        report = flagged.select(
            *model.record.columns, "_notes.*", status.alias("status")
        )
        report = materialize(report, report_dir)

        has_batch_no = (col(BATCH_COL) != NO_BATCH) & lit(batch_col == BATCH_COL)
        fill_tables(
            txn, model, accepted, stored_keys, origin=when(has_batch_no, col(BATCH_COL))
        )
        remaining = report.filter("status != 'released'").drop(REASON.name)
        txn.replace(quarantine, remaining.withColumnRenamed("status", REASON.name))
    return report
