"""Seed an empty table from the first batch whose rows for that table are all valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from accessio.functions.logic import first_matching_label, all_not_null
from accessio.functions.text import any_exceeds_length
from accessio.model.spec import Table
from accessio.operators.cleaning import distinct_rows
from accessio.operators.keys import load_if_empty, mark_matches
from accessio.plans.screening import BATCH_COL
from accessio.runtime.scratch import materialize
from accessio.sources.warehouse import Warehouse


def seed_table(
    warehouse: Warehouse, records: DataFrame, deliveries: DataFrame, table: Table
) -> DataFrame:
    """Load the first valid batch if ``table`` is empty, and report on each batch in ``deliveries``.

    A batch's candidate rows are its distinct rows for the table in ``records``. The batch is valid
    if no candidate violates a not-null or length constraint and no two share an id.
    """
    candidates = distinct_rows(records, [BATCH_COL, *table.columns])
    is_invalid = ~all_not_null(table.not_null) | any_exceeds_length(table.limits)
    id_stats = materialize(
        candidates.groupBy(BATCH_COL, table.id).agg(
            count("*").alias("versions"),
            (F.max(is_invalid) | (count("*") > 1)).alias("bad"),
        )
    )
    valid_batches = (
        id_stats.groupBy(BATCH_COL).agg(F.max("bad").alias("bad")).filter("NOT bad")
    )
    seed_batch = lit(valid_batches.agg(F.min(BATCH_COL)).first()[0])

    existing = warehouse.read(table)
    warehouse.append(
        table, load_if_empty(candidates.filter(col(BATCH_COL) == seed_batch), existing)
    )
    populated_before = (col(BATCH_COL) > seed_batch) | (not existing.isEmpty())
    populated_after = coalesce(
        populated_before | (col(BATCH_COL) == seed_batch), lit(False)
    )

    status = first_matching_label(
        skipped=populated_before, failed=col("bad"), loaded=lit(True)
    )
    return _compare_batch_ids(
        deliveries, id_stats, table, warehouse.read(table), populated_after
    ).select(
        BATCH_COL,
        lit(table.name).alias("table_name"),
        status.alias("status"),
        "rows_offered",
        "rows_after",
        "ids_missed",
    )


def _compare_batch_ids(
    deliveries: DataFrame,
    id_stats: DataFrame,
    table: Table,
    stored: DataFrame,
    is_populated: Column,
) -> DataFrame:
    """Compare each batch's ids with the table, treating it as empty unless ``is_populated``."""
    is_missing = isnotnull(table.id) & ~(is_populated & col("stored"))
    batch_stats = (
        mark_matches(id_stats, stored, table.key, "stored")
        .groupBy(BATCH_COL)
        .agg(
            F.max("bad").alias("bad"),
            F.sum("versions").alias("rows_offered"),
            count_if(is_missing).alias("ids_missed"),
        )
    )
    row_count = when(is_populated, stored.count()).cast("bigint")
    return (
        deliveries.join(batch_stats, BATCH_COL, "left")
        .withColumn("rows_after", row_count)
        .fillna(0)
    )
