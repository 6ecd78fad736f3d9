"""Streaming jobs that load and clean delivered records as they arrive.

Each ``Follower`` can run against a live inbox. The corresponding ``stream_*`` job replays an
existing staging table through it and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accessio.model.spec import BATCH_NO, Table
from accessio.model.specimens import COLLECTION, RECORD, SPECIMEN, STAGING
from accessio.operators.cleaning import dedupe_by_key, drop_incomplete
from accessio.operators.frames import union_all
from accessio.operators.keys import filter_new_keys, materialize_matches
from accessio.plans.loading import clean_and_load
from accessio.plans.records import denormalize
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import Warehouse
from accessio.streaming.follower import Follower

NEW_RECORDS = Table("new_records", (*RECORD.fields, BATCH_NO), searched_by=RECORD.key)


def backfill_deliveries(
    follower: Follower,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    restarts: int,
    seed_tables: tuple[Table, ...] = (),
) -> Warehouse:
    """Replay the staging table in ``data_dir`` into a warehouse seeded with its ``seed_tables``."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, seed_tables, warehouse_dir)
    return follower.backfill(source.read(STAGING), col("batch_no"), warehouse, restarts)


def _select_complete_records(arrived: DataFrame) -> DataFrame:
    return drop_incomplete(arrived, COLLECTION.required).select(*NEW_RECORDS.columns)


def _load_records(warehouse: Warehouse, records: DataFrame) -> None:
    clean_and_load(warehouse, COLLECTION, records, by_delivery=True)


LOADER = Follower(
    "load",
    STAGING,
    "batch_no",
    _select_complete_records,
    _load_records,
    COLLECTION.tables,
)


def stream_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restarts: int = 1,
) -> DataFrame:
    """Incrementally load the five collection tables; return each specimen and its ``batch_no``.

    Deliveries are streamed one at a time, and the query is restarted up to ``restarts`` times.
    """
    warehouse = backfill_deliveries(LOADER, spark, data_dir, warehouse_dir, restarts)
    specimens_df = warehouse.read(SPECIMEN.with_origin())
    return denormalize(COLLECTION, warehouse.read, specimens_df).select(
        *RECORD.columns, "batch_no"
    )


def _append_new_records(warehouse: Warehouse, records: DataFrame) -> None:
    deduped_df = dedupe_by_key(records, RECORD.key, ["batch_no", *RECORD.attributes])
    incoming_ids_df = materialize(records.select(RECORD.id))
    existing_id_dfs = (
        warehouse.read(table).select(RECORD.id) for table in (SPECIMEN, NEW_RECORDS)
    )
    seen_ids_df = materialize_matches(union_all(existing_id_dfs), incoming_ids_df)
    warehouse.append(NEW_RECORDS, filter_new_keys(deduped_df, seen_ids_df, RECORD.key))


CLEANER = Follower(
    "clean",
    STAGING,
    "batch_no",
    _select_complete_records,
    _append_new_records,
    (NEW_RECORDS,),
)


def stream_clean_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restarts: int = 1,
) -> DataFrame:
    """Deduplicate the stream, keeping the first complete record of each specimen not yet stored.

    The output table serves as the deduplication state. It never expires, so duplicates are
    dropped no matter how late they arrive.
    """
    warehouse = backfill_deliveries(
        CLEANER, spark, data_dir, warehouse_dir, restarts, (SPECIMEN,)
    )
    return warehouse.read(NEW_RECORDS)
