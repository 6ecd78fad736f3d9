"""Roll back the rows added by one batch while preserving those that later batches need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from accessio.model.spec import BATCH_NO, Model, Table
from accessio.operators.cleaning import clean
from accessio.operators.frames import aggregate_by_key
from accessio.operators.keys import filter_new_keys
from accessio.plans.loading import set_aside
from accessio.plans.records import record_key, expand_to_record_key, table_rows
from accessio.plans.screening import BATCH_COL
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import kept_briefly, materialize
from accessio.sources.warehouse import Warehouse

RETRACTED_BATCHES = Table("retracted_deliveries", (BATCH_NO,))


def retract_batch(
    warehouse: Warehouse, model: Model, staging: DataFrame, batch_no: int
) -> dict[Table, DataFrame]:
    """Roll back one batch in ``staging``, all of which must have been loaded by batch.

    Each row the batch added is deleted, unless an accepted record in a later batch references it.
    In that case the row is reassigned to the earliest such batch: a parent row keeps its values,
    and a row of the model's last table takes its values from that record. Quarantined records are
    not revalidated and generated ids are not released. The operation is atomic across tables and
    idempotent.

    Returns, per table, the record key of each row the batch had added and ``next_batch``, the
    batch it is reassigned to, if any.
    """
    spark = warehouse.spark
    main_table = model.tables[-1]
    warehouse.create(RETRACTED_BATCHES, model.record.quarantine)
    active_records = filter_new_keys(
        staging, warehouse.read(RETRACTED_BATCHES), [BATCH_COL]
    )
    later_records = clean(
        active_records.filter(col(BATCH_COL) > batch_no), model, within=[BATCH_COL]
    )
    rejected = warehouse.read(model.record.quarantine.with_origin())
    accepted = filter_new_keys(later_records, rejected, [*model.record.key, BATCH_COL])

    with kept_briefly(accepted) as accepted, warehouse.transaction() as txn:

        def retract_from_table(table: Table) -> DataFrame:
            key = record_key(table)
            batch_rows = warehouse.read(table.with_origin()).filter(
                col(BATCH_COL) == batch_no
            )
            keyed = batch_rows.select(*table.match_key, struct("*").alias("row"))
            expanded = expand_to_record_key(keyed, table, warehouse.read)
            next_batches = aggregate_by_key(
                accepted, key, F.min(BATCH_COL).alias(BATCH_COL)
            )
            assignments = materialize(expanded.join(next_batches, key, "left"))
            if table == main_table:
                records = accepted.join(assignments, [*key, BATCH_COL], "left_semi")
                retained = table_rows(records, table, warehouse.read, BATCH_COL)
            else:
                reassigned_row = (
                    col("row").withField(BATCH_COL, col(BATCH_COL)).alias("row")
                )
                retained = (
                    assignments.filter(isnotnull(BATCH_COL))
                    .select(reassigned_row)
                    .select("row.*")
                )
            txn.merge(table, batch_rows.select(*table.key), retained)
            return assignments.select(*key, col(BATCH_COL).alias("next_batch"))

        outcomes: dict[Table, DataFrame] = {}
        for level in model.levels:
            outcomes |= map_parallel(spark, level, retract_from_table)
        txn.check_references(*model.tables)
        set_aside(
            txn,
            RETRACTED_BATCHES,
            spark.range(1).select(lit(batch_no).alias(BATCH_COL)),
        )
    return outcomes
