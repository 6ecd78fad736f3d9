"""Jobs that revise loaded data: versioned corrections and batch retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from accessio.functions.logic import first_matching_label
from accessio.model.spec import Field, Table
from accessio.model.specimens import (
    COLLECTION,
    GATHERING,
    RECORD,
    SPECIMEN,
    STAGING,
    VISIT_KEY,
)
from accessio.operators.cleaning import clean
from accessio.operators.frames import union_all
from accessio.operators.integrity import TableReader
from accessio.operators.keys import filter_new_keys
from accessio.operators.numbering import get_max_value
from accessio.plans.loading import clean_and_load, normalize
from accessio.plans.records import expand_to_record_key, table_rows
from accessio.plans.retraction import retract_batch
from accessio.runtime.parallel import run_parallel
from accessio.runtime.scratch import materialize, scratch_scope
from accessio.sources.inputs import open_tables, open_warehouse, create_working_copy
from accessio.sources.warehouse import Warehouse

# Specimen columns that a correction can change.
VERSIONED_COLUMNS = ("specimen_description", "specimen_cost", "taxon_id", *VISIT_KEY)
# SCD Type 2 history of corrected specimens, including their current versions.
HISTORY_TABLE = Table(
    "specimen_history",
    (
        Field("specimen_id", "bigint"),
        Field("version_no", "int"),
        *(field for field in RECORD.fields if field.name in VERSIONED_COLUMNS),
        Field("from_batch", "int"),
        Field("to_batch", "int"),
    ),
    key=("specimen_id", "version_no"),
)


def correct_specimens(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply staged corrections to existing specimens, keeping earlier versions as history.

    Records for existing specimens are cleaned and validated per batch, and any new parent rows
    are inserted. A record that differs from the current version creates a new version. Tables and
    history are committed in one transaction, and later runs resume after the last applied batch.

    Returns every version of every specimen, with its ``from_batch`` and ``to_batch``.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    with scratch_scope(spark), warehouse.transaction() as txn:
        txn.create(HISTORY_TABLE)
        staged = _claim_unapplied_deliveries(txn, "corrections", source.read(STAGING))
        corrections = staged.join(txn.read(SPECIMEN), SPECIMEN.id, "left_semi")
        records = materialize(clean(corrections, COLLECTION, within=["batch_no"]))
        rejected = normalize(txn, COLLECTION, records).refused
        accepted = filter_new_keys(records, rejected, [SPECIMEN.id, "batch_no"])
        versions = materialize(_get_changed_specimen_versions(accepted, txn.read))

        lineage = txn.read(SPECIMEN.with_origin()).drop(*SPECIMEN.attributes)
        latest = table_rows(versions.filter(isnull("to_batch")), SPECIMEN, txn.read)
        latest = latest.join(lineage, SPECIMEN.id)
        run_parallel(
            spark,
            lambda: txn.merge(SPECIMEN, versions.select(SPECIMEN.id), latest),
            lambda: txn.merge(
                HISTORY_TABLE, versions.select(*HISTORY_TABLE.key), versions
            ),
        )
    return _versions(warehouse.read(SPECIMEN), warehouse.read)


def retract_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_no: int = 2,
) -> DataFrame:
    """Load all pending batches, then roll back ``batch_no``; see ``retract_loaded_delivery``."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    with scratch_scope(spark), warehouse.transaction() as txn:
        backlog = _claim_unapplied_deliveries(txn, "backlog", source.read(STAGING))
        clean_and_load(txn, COLLECTION, backlog, by_delivery=True)
    return retract_loaded_delivery(spark, data_dir, warehouse.root, batch_no)


def retract_loaded_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str, batch_no: int
) -> DataFrame:
    """Roll back the rows inserted by one batch, keeping those that later batches depend on.

    The staging table must contain exactly the batches that were loaded. Returns each row the batch
    inserted, with its ``outcome``: 'removed', or else 'kept' or 'replaced' for ``next_batch``.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    rows_by_table = retract_batch(
        warehouse, COLLECTION, open_tables(spark, data_dir).read(STAGING), batch_no
    )
    specimen_details = warehouse.read(SPECIMEN).select(
        SPECIMEN.id, "specimen_description", "specimen_cost"
    )
    rows_by_table[SPECIMEN] = rows_by_table[SPECIMEN].join(
        specimen_details, SPECIMEN.id, "left"
    )
    labeled_dfs = (
        df.withColumn("table_name", lit(table.name))
        for table, df in rows_by_table.items()
    )
    outcome = first_matching_label(
        removed=isnull("next_batch"),
        replaced=col("table_name") == SPECIMEN.name,
        kept=lit(True),
    )
    return union_all(labeled_dfs, fill_missing=True).select(
        *("table_name", "specimen_id", "taxon_id", "site_id", "gathering_responsible"),
        *(
            "gathering_date",
            outcome.alias("outcome"),
            "next_batch",
            *specimen_details.columns[1:],
        ),
    )


def _claim_unapplied_deliveries(
    warehouse: Warehouse, job: str, staging: DataFrame
) -> DataFrame:
    """Return the staged batches above the high-water mark for ``job``, and advance the mark."""
    if (last_applied_batch := warehouse.progress(job)) is not None:
        staging = staging.filter(col("batch_no") > last_applied_batch)
    warehouse.record_progress(
        job, get_max_value(staging, "batch_no", last_applied_batch)
    )
    return staging


def _versions(specimens: DataFrame, read: TableReader) -> DataFrame:
    """Return the specimens' ``HISTORY_TABLE`` rows, plus a version 1 for any never corrected."""
    visits = expand_to_record_key(read(GATHERING), GATHERING, read)
    uncorrected = filter_new_keys(specimens, read(HISTORY_TABLE), SPECIMEN.key).join(
        visits, GATHERING.id
    )
    initial_versions = uncorrected.select(
        SPECIMEN.id, lit(1).alias("version_no"), *VERSIONED_COLUMNS
    )
    history = read(HISTORY_TABLE).join(specimens, SPECIMEN.id, "left_semi")
    return union_all([history, initial_versions], fill_missing=True)


def _get_changed_specimen_versions(accepted: DataFrame, read: TableReader) -> DataFrame:
    """Return the current and new versions of each specimen changed by the accepted records."""
    incoming = accepted.select(
        SPECIMEN.id, *VERSIONED_COLUMNS, col("batch_no").alias("from_batch")
    )
    matched_specimens = read(SPECIMEN).join(incoming, SPECIMEN.id, "left_semi")
    current = _versions(materialize(matched_specimens), read).filter(isnull("to_batch"))
    # Each specimen has at most one row per batch at this point.
    version_window = Window.partitionBy(SPECIMEN.id).orderBy(
        asc_nulls_first("from_batch")
    )
    versioned_values = struct(*VERSIONED_COLUMNS)
    version_metadata = {
        "version_no": first("version_no").over(version_window)
        + row_number().over(version_window)
        - 1,
        "to_batch": lead("from_batch").over(version_window),
        "is_new": isnull("version_no"),
    }
    return (
        union_all([current, incoming], fill_missing=True)
        .withColumn(
            "is_same",
            versioned_values.eqNullSafe(lag(versioned_values).over(version_window)),
        )
        .filter("NOT is_same")
        .withColumns(version_metadata)
        .filter("is_new OR to_batch IS NOT NULL")
        .select(*HISTORY_TABLE.columns)
    )
