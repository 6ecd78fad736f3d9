"""End-to-end load jobs that normalize a wide staging table into a model's tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from accessio.functions.logic import all_not_null
from accessio.jobs.staging import clean_staging
from accessio.model.order_lines import LINE_ITEM, ORDER_BOOK, ORDERS, PART, SUPPLIER
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RECORD,
    REPAIRED_QUARANTINE,
    SITE,
    SPECIMEN,
    STAGING,
    TAXON,
    VISIT_KEY,
)
from accessio.operators.cleaning import clean
from accessio.operators.frames import flag_new, union_all
from accessio.operators.integrity import TableReader
from accessio.operators.keys import count_matches
from accessio.operators.profiling import table_sizes
from accessio.operators.sizing import task_sizing_scope
from accessio.plans.consensus import resolve_by_majority
from accessio.plans.loading import LoadResult, clean_and_load, normalize, rebuild
from accessio.plans.quarantine import release_quarantined
from accessio.plans.records import (
    denormalize,
    expand_to_record_key,
    prefetch_stored_keys,
)
from accessio.plans.screening import (
    filter_rejected,
    materialize_for_validation,
    validate_records,
)
from accessio.plans.spellings import make_merged_reader, unify_spellings
from accessio.runtime.scratch import materialize, new_folder, scratch_scope
from accessio.sources.inputs import open_tables, open_warehouse, create_working_copy
from accessio.sources.staging_files import scan_staging
from accessio.sources.warehouse import Warehouse

ADDED_COUNT_COLUMNS = {
    TAXON: "taxa_added",
    COLLECTOR: "collectors_added",
    SITE: "sites_added",
    GATHERING: "gatherings_added",
    SPECIMEN: "specimens_added",
}


def load_first(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial load: clean staging and normalize it into five new tables.

    Returns each specimen with its surrogate keys, denormalized from the five tables.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    clean_and_load(warehouse, COLLECTION, open_tables(spark, data_dir).read(STAGING))
    catalogue = denormalize(COLLECTION, warehouse.read)
    return catalogue.select(*RECORD.columns, COLLECTOR.id, GATHERING.id)


def load_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean staging and insert the new records; return the full catalogue with ``is_new``."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    before = warehouse.read(SPECIMEN)
    result = clean_and_load(warehouse, COLLECTION, source.read(STAGING))
    return _build_updated_catalogue(warehouse, before, result)


def load_ignoring_case(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incrementally, ignoring case and trailing spaces when matching collector names.

    This mirrors a database with a case-insensitive collation. A record matches the stored gathering
    for its date and site under any variant of the name, and is quarantined as ambiguous if several
    match. Returns the full catalogue with ``is_new``.
    """

    def canonicalize_names(
        records: DataFrame, read: TableReader
    ) -> tuple[DataFrame, TableReader]:
        return unify_spellings(records, COLLECTOR, read(COLLECTOR)), make_merged_reader(
            read, COLLECTOR
        )

    return _load_with_corrections(spark, data_dir, warehouse_dir, canonicalize_names)


def load_by_majority(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incrementally, resolving conflicting attributes of new taxa and sites by majority vote.

    In a standard load, one mistyped coordinate quarantines every record of a new site. Here that
    only happens for ids with no majority. Returns the full catalogue with ``is_new``.
    """

    def resolve_conflicts(
        records: DataFrame, read: TableReader
    ) -> tuple[DataFrame, TableReader]:
        return resolve_by_majority(records, COLLECTION, read), read

    return _load_with_corrections(spark, data_dir, warehouse_dir, resolve_conflicts)


def load_clean_records(
    spark: SparkSession,
    records_dir: str,
    warehouse_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Normalize files of already cleaned records, such as the output of ``clean_staging``.

    Returns each table's row count before and after the load, and its maximum id.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.create(*COLLECTION.tables)
    before = table_sizes(COLLECTION, warehouse.read)
    normalize(
        warehouse, COLLECTION, scan_staging(spark, records_dir, file_format, RECORD)
    )
    return _join_sizes_by_stage(
        before=before, after=table_sizes(COLLECTION, warehouse.read)
    ).selectExpr(
        "table_name",
        "before.rows AS rows_before",
        "after.rows - before.rows AS rows_added",
        "after.rows AS rows_after",
        "after.highest_id",
    )


def normalize_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the clean records and load them twice to show that the load is idempotent.

    Returns the ``load_clean_records`` report for each ``run_no``.
    """
    root = create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse_dir
    ).root
    with scratch_scope(spark):
        records_dir = new_folder(spark, "clean")
        clean_staging(spark, data_dir, records_dir)
        return union_all(
            load_clean_records(spark, records_dir, root).select(
                lit(run_no).alias("run_no"), "*"
            )
            for run_no in (1, 2)
        )


def finish_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load, using only its committed data to determine what remains.

    Returns the gathering and specimen counts per date, collector name and site.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    clean_and_load(warehouse, COLLECTION, source.read(STAGING))
    read = warehouse.read
    gatherings = count_matches(
        read(GATHERING), read(SPECIMEN), GATHERING.key, "specimens"
    )
    return (
        expand_to_record_key(gatherings, GATHERING, read)
        .groupBy(*VISIT_KEY)
        .agg(count("*").alias("gatherings"), F.sum("specimens").alias("specimens"))
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a backlog of batches, with rows inserted by earlier batches visible to later ones.

    Returns the inserted specimens, each with the ``batch_no`` that inserted it.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    result = clean_and_load(
        warehouse, COLLECTION, source.read(STAGING), by_delivery=True
    )
    added = denormalize(COLLECTION, warehouse.read, result.added[SPECIMEN])
    return added.select(*RECORD.columns, "batch_no")


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a backlog of batches, rejecting an entire batch if any of its records is invalid.

    Returns each batch's status, clean and bad row counts, and number of rows inserted per table.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    staging = source.read(STAGING)
    result = clean_and_load(
        warehouse, COLLECTION, staging, by_delivery=True, all_or_nothing=True
    )

    complete_id = when(all_not_null(COLLECTION.required), col(RECORD.id))
    batches = staging.groupBy("batch_no").agg(
        count_distinct(complete_id).alias("clean_rows")
    )
    metric_dfs = {"bad_rows": result.refused}
    metric_dfs |= {
        name: result.added[table] for table, name in ADDED_COUNT_COLUMNS.items()
    }
    metric_rows = union_all(
        df.select("batch_no", lit(name).alias("counts_as"))
        for name, df in metric_dfs.items()
    )
    counts = (count_if(col("counts_as") == name).alias(name) for name in metric_dfs)
    status = when(col("bad_rows") > 0, "refused").otherwise("loaded")
    return (
        batches.join(metric_rows.groupBy("batch_no").agg(*counts), "batch_no", "left")
        .select("batch_no", status.alias("status"), "clean_rows", *metric_dfs)
        .fillna(0)
    )


def rebuild_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the five tables, then reload them from staging with ids restarting at 1.

    Returns each table's columns, row count at each stage and id range.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    before = table_sizes(COLLECTION, warehouse.read)
    # The second rebuild runs on the recreated tables to show that the step is idempotent.
    rebuild(warehouse, COLLECTION)
    rebuild(warehouse, COLLECTION)
    rebuilt = table_sizes(COLLECTION, warehouse.read)
    clean_and_load(warehouse, COLLECTION, source.read(STAGING))
    loaded = table_sizes(COLLECTION, warehouse.read)
    return _join_sizes_by_stage(before=before, rebuilt=rebuilt, loaded=loaded).select(
        "table_name",
        "loaded.column_names",
        col("before.rows").alias("rows_before"),
        col("rebuilt.rows").alias("rows_rebuilt"),
        col("loaded.rows").alias("rows_loaded"),
        "loaded.lowest_id",
        "loaded.highest_id",
    )


def quarantine_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run a load, writing only the clean records it would reject, with the reasons."""
    read = open_tables(spark, data_dir).read
    output_dir = output_dir or new_folder(spark, "quarantine")
    with scratch_scope(spark):
        records = materialize_for_validation(
            clean(read(STAGING), COLLECTION), COLLECTION
        )
        validated = validate_records(
            records, COLLECTION, prefetch_stored_keys(records, COLLECTION, read).get
        )
        rejected = materialize(filter_rejected(validated), output_dir)
    return rejected.select(RECORD.id, TAXON.id, SITE.id, "reason")


def retry_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Reprocess quarantined records, e.g. after merging parents or inserting a conflicting id.

    Returns every row, including duplicates, with its ``first_reason`` and ``status``: 'released'
    or the reason it remains quarantined. See ``accessio.plans.quarantine`` for the rules.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    report = release_quarantined(warehouse, COLLECTION, RECORD.quarantine)
    return report.select(RECORD.id, col("reason").alias("first_reason"), "status")


def release_repaired_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the records in the ``quarantine`` table that pass validation after curators' fixes.

    Returns every row, including duplicates, with its ``status``: 'released' or the reason it
    remains quarantined.
    """
    tables = [*COLLECTION.tables, REPAIRED_QUARANTINE]
    warehouse = create_working_copy(open_tables(spark, data_dir), tables, warehouse_dir)
    report = release_quarantined(
        warehouse, COLLECTION, REPAIRED_QUARANTINE, "delivery_no"
    )
    return report.select("quarantine_id", RECORD.id, "delivery_no", "status")


def load_order_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the same load on the order model, normalizing line items into offers and order lines."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, (ORDERS, PART, SUPPLIER), warehouse_dir)
    line_items = source.read(LINE_ITEM)
    clean_and_load(warehouse, ORDER_BOOK, line_items)
    with task_sizing_scope(line_items):
        return materialize(denormalize(ORDER_BOOK, warehouse.read))


def _load_with_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    correct: Callable[[DataFrame, TableReader], tuple[DataFrame, TableReader]],
) -> DataFrame:
    """Like ``load_incremental``, but apply ``correct`` to the clean records and table reader."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    before = warehouse.read(SPECIMEN)
    staging = source.read(STAGING)
    with scratch_scope(spark), task_sizing_scope(staging):
        cleaned = materialize(clean(staging, COLLECTION))
        corrected, read_stored = correct(cleaned, warehouse.read)
        result = normalize(
            warehouse, COLLECTION, corrected, delivered=cleaned, stored=read_stored
        )
    return _build_updated_catalogue(warehouse, before, result)


def _build_updated_catalogue(
    warehouse: Warehouse, before: DataFrame, result: LoadResult
) -> DataFrame:
    catalogue = denormalize(
        COLLECTION, warehouse.read, flag_new(before, result.added[SPECIMEN])
    )
    return catalogue.select(*RECORD.columns, GATHERING.id, "is_new")


def _join_sizes_by_stage(**stages: DataFrame) -> DataFrame:
    """Return one row per ``table_name``, with each stage's ``table_sizes`` row as a struct."""
    stage_dfs = (
        df.select("table_name", struct("*").alias(name)) for name, df in stages.items()
    )
    by_table = union_all(stage_dfs, fill_missing=True).groupBy("table_name")
    return by_table.agg(*(F.max(stage).alias(stage) for stage in stages))
