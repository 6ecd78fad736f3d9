"""Streaming jobs that monitor deliveries for late records and key conflicts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    unix_micros,
    unix_seconds,
)

from accessio.functions.logic import all_not_null
from accessio.model.spec import BATCH_NO, Field, Table
from accessio.model.specimens import COLLECTION, SITE, STAGING, TAXON
from accessio.operators.cleaning import drop_incomplete
from accessio.operators.frames import flag_new, union_all
from accessio.operators.keys import materialize_matches, filter_new_rows_null_safe
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.sources.warehouse import Warehouse
from accessio.streaming.deliveries import backfill_deliveries
from accessio.streaming.follower import Follower

LATENESS_THRESHOLD = timedelta(days=7)

LATE_RECORDS = Table("late_records", STAGING.fields)
DAILY_QUALITY = Table(
    "daily_quality",
    (
        Field("entry_day", "date"),
        Field("on_time_rows", "bigint"),
        Field("incomplete_rows", "bigint"),
        Field("late_rows", "bigint"),
        Field("latest_entry", "timestamp"),
    ),
)
CONFLICT_ALERTS = Table(
    "conflict_alerts",
    (
        Field("entity"),
        Field("entity_id", "bigint"),
        Field("first_batch", "int"),
        Field("conflict_batch", "int"),
    ),
)
# Every distinct attribute set seen so far, with the delivery in which it first appeared.
KNOWN_VERSIONS = {
    table: Table(
        f"{table.name}_versions", (*table.fields, BATCH_NO), searched_by=table.key
    )
    for table in (TAXON, SITE)
}


def _filter_timestamped_rows(arrived: DataFrame) -> DataFrame:
    return arrived.filter(isnotnull("entered_at"))


def _update_daily_quality(warehouse: Warehouse, entered: DataFrame) -> None:
    previous_totals_df = warehouse.read(DAILY_QUALITY)
    is_late = _is_late(previous_totals_df)
    utc_day = date_from_unix_date(
        floor(unix_seconds("entered_at") / 86_400).cast("int")
    )
    metric_flags = {
        "on_time_rows": ~is_late,
        "incomplete_rows": ~is_late & ~all_not_null(COLLECTION.required),
        "late_rows": is_late,
    }
    increments_df = entered.select(
        utc_day.alias("entry_day"),
        *(flag.cast("bigint").alias(name) for name, flag in metric_flags.items()),
        col("entered_at").alias("latest_entry"),
    )
    totals_df = (
        increments_df.unionByName(previous_totals_df)
        .groupBy("entry_day")
        .agg(*map(F.sum, metric_flags), F.max("latest_entry"))
        .toDF(*increments_df.columns)
    )
    run_parallel(
        warehouse.spark,
        partial(warehouse.replace, DAILY_QUALITY, totals_df),
        partial(warehouse.append, LATE_RECORDS, entered.filter(is_late)),
    )


def _is_late(previous_totals_df: DataFrame) -> Column:
    """Flag rows more than ``LATENESS_THRESHOLD`` older than the latest entry in prior deliveries.

    A Spark watermark would drop these rows, but they must be counted and retained.
    """
    latest_micros = previous_totals_df.agg(F.max(unix_micros("latest_entry"))).first()[
        0
    ]
    if latest_micros is None:
        return lit(False)
    return unix_micros("entered_at") < latest_micros - LATENESS_THRESHOLD // timedelta(
        microseconds=1
    )


QUALITY_MONITOR = Follower(
    "daily_quality",
    STAGING,
    "batch_no",
    _filter_timestamped_rows,
    _update_daily_quality,
    creates=(DAILY_QUALITY, LATE_RECORDS),
    stepwise=True,
)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restarts: int = 1,
) -> DataFrame:
    """Count on-time, incomplete and late rows per UTC entry date, and store the late rows."""
    warehouse = backfill_deliveries(
        QUALITY_MONITOR, spark, data_dir, warehouse_dir, restarts
    )
    return warehouse.read(DAILY_QUALITY).drop("latest_entry")


def _select_dimension_attributes(arrived: DataFrame) -> DataFrame:
    complete_df = drop_incomplete(arrived, COLLECTION.required)
    return complete_df.select(*TAXON.columns, *SITE.columns, "batch_no")


def _append_conflict_alerts(warehouse: Warehouse, records: DataFrame) -> None:
    conflicts_by_table = map_parallel(
        warehouse.spark,
        KNOWN_VERSIONS,
        partial(_record_versions_and_find_conflicts, warehouse, records),
    )
    warehouse.append(CONFLICT_ALERTS, union_all(conflicts_by_table.values()))


def _record_versions_and_find_conflicts(
    warehouse: Warehouse, records: DataFrame, table: Table
) -> DataFrame:
    """Store one delivery's new attribute sets and return alerts for newly conflicting ids."""
    versions_table = KNOWN_VERSIONS[table]
    incoming_df = (
        drop_incomplete(records, table.key).select(*versions_table.columns).distinct()
    )
    existing_df = materialize_matches(
        warehouse.read(versions_table), records.select(table.id)
    )
    new_df = warehouse.append(
        versions_table,
        filter_new_rows_null_safe(incoming_df, existing_df, table.columns),
    )
    return (
        flag_new(existing_df, new_df)
        .groupBy(*_entity_columns(table))
        .agg(
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("conflict_batch"),
            ((count("*") > 1) & (count_if(~col("is_new")) <= 1)).alias("begins"),
        )
        .filter("begins")
        .drop("begins")
    )


def _entity_columns(table: Table) -> list[Column]:
    return [lit(table.name).alias("entity"), col(table.id).alias("entity_id")]


CONFLICT_MONITOR = Follower(
    "key_conflicts",
    STAGING,
    "batch_no",
    _select_dimension_attributes,
    _append_conflict_alerts,
    creates=(CONFLICT_ALERTS, *KNOWN_VERSIONS.values()),
    stepwise=True,
)


def stream_key_conflicts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restarts: int = 1,
) -> DataFrame:
    """Emit one alert when a taxon or site id first appears with a second distinct attribute set.

    Returns the alerts, each with the id's final number of ``versions``.
    """
    warehouse = backfill_deliveries(
        CONFLICT_MONITOR, spark, data_dir, warehouse_dir, restarts
    )
    version_counts_df = union_all(
        warehouse.read(versions_table)
        .groupBy(*_entity_columns(table))
        .agg(count("*").alias("versions"))
        for table, versions_table in KNOWN_VERSIONS.items()
    )
    return warehouse.read(CONFLICT_ALERTS).join(
        version_counts_df, ["entity", "entity_id"]
    )
