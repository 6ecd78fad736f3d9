"""Table maintenance jobs. Each preserves referential integrity even if interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accessio.functions.text import caseless
from accessio.model.spec import Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RANKS,
    SITE,
    SPECIMEN,
    TAXON,
)
from accessio.operators.frames import aggregate_by_key, union_all
from accessio.operators.hierarchy import fill_ancestors
from accessio.operators.integrity import TableReader
from accessio.operators.keys import (
    count_matches,
    mark_matches,
    filter_new_keys,
    repoint,
)
from accessio.operators.profiling import table_sizes
from accessio.plans.calls import SEQ_COL, read_calls
from accessio.plans.merging import merge_duplicates, find_duplicates
from accessio.plans.places import COORDINATE_HEMISPHERES, repaired_sites
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables, open_warehouse, create_working_copy


def withdraw_gatherings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the gatherings matched by delete requests, cascading to their specimens.

    Returns each deleted row with the first request that matched it or its gathering.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [GATHERING, SPECIMEN], warehouse_dir)
    requests = read_calls(source.read, GATHERING, "delete")
    first_requests = aggregate_by_key(
        requests, GATHERING.search_key, F.min(SEQ_COL).alias(SEQ_COL)
    )
    matched = warehouse.read(GATHERING).join(first_requests, GATHERING.search_key)
    gatherings = materialize(matched.select(GATHERING.id, SEQ_COL))

    deleted = {
        SPECIMEN: warehouse.read(SPECIMEN).join(gatherings, GATHERING.id),
        GATHERING: gatherings,
    }
    with warehouse.transaction() as txn:
        map_parallel(
            spark, deleted, lambda table: txn.delete(table, gatherings.drop(SEQ_COL))
        )
    return union_all(
        _to_report_rows(table, rows, SEQ_COL) for table, rows in deleted.items()
    )


def purge_unused_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the gatherings, taxa, sites and collectors that no specimen uses, child tables first.

    Returns each deleted row, with ``freed`` set if this purge deleted its last referencing row.
    """
    warehouse = create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse_dir
    )
    snapshot = {table: warehouse.read(table) for table in COLLECTION.tables}

    def purge_table(table: Table) -> DataFrame:
        ids = warehouse.read(table).select(table.id)
        unused = materialize(
            filter_new_keys(ids, _get_referenced_ids(table, warehouse.read), table.key)
        )
        warehouse.delete(table, unused)
        flagged = mark_matches(
            unused, _get_referenced_ids(table, snapshot.get), table.key, "freed"
        )
        return _to_report_rows(table, flagged, "freed")

    deleted = []
    for level in reversed(COLLECTION.levels):
        deleted += map_parallel(
            spark, filter(COLLECTION.children, level), purge_table
        ).values()
    return union_all(deleted)


def merge_repeated_parents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate collectors, ignoring case and trailing spaces, then deduplicate gatherings.

    The lowest id survives, and foreign keys are remapped to it. Returns each original gathering
    with its surviving gathering id, surviving collector id and specimen count after the merge.
    """
    warehouse = create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse_dir
    )
    normalized = warehouse.read(COLLECTOR).withColumn("name", caseless("name"))
    collector_map = find_duplicates(normalized, COLLECTOR)
    gatherings = repoint(warehouse.read(GATHERING), COLLECTOR.id, collector_map)
    gathering_map = find_duplicates(gatherings, GATHERING)
    merge_duplicates(
        warehouse, COLLECTION, {COLLECTOR: collector_map, GATHERING: gathering_map}
    )

    survivors = gatherings.select(
        GATHERING.id,
        col(GATHERING.id).alias("kept_gathering_id"),
        col(COLLECTOR.id).alias("kept_responsible_id"),
    )
    survivors = repoint(survivors, "kept_gathering_id", gathering_map)
    return count_matches(
        survivors, warehouse.read(SPECIMEN), GATHERING.key, "specimens_after"
    )


def repair_site_coordinates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert decimal-comma and degrees-minutes-seconds coordinates to decimal degrees for maps.

    A site is updated only if the result is a valid location. Returns the updated sites with their
    old and new coordinates.
    """
    warehouse = create_working_copy(open_tables(spark, data_dir), [SITE], warehouse_dir)
    repaired = materialize(repaired_sites(warehouse.read(SITE.with_origin())))
    old_columns = [f"old_{name}" for name in COORDINATE_HEMISPHERES]
    warehouse.merge(
        SITE, remove=repaired.select(SITE.id), add=repaired.drop(*old_columns)
    )
    return repaired.select(SITE.id, *old_columns, *COORDINATE_HEMISPHERES)


def restore_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a backup of the five tables to a warehouse, parents first; return the table sizes.

    All constraints are checked, and any violation leaves every table unchanged. Rows keep their
    lineage, and ids already assigned in the backup are never reused.
    """
    backup = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)

    def restore_table(table: Table) -> None:
        txn.append(table, backup.read(table.with_origin()))
        if table.generates_ids:
            txn.reserve_ids(table, backup.recorded_last_id(table) or 0)

    with warehouse.transaction() as txn:
        txn.create(*COLLECTION.tables)
        for level in COLLECTION.levels:
            map_parallel(spark, level, restore_table)
    return table_sizes(COLLECTION, warehouse.read)


def compact_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact each table into evenly sized files sorted by key; return the table sizes.

    Frequent small loads produce many small files. Sorting also enables data skipping on lookups.
    """
    warehouse = create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse_dir
    )

    def compact_table(table: Table) -> None:
        sorted_df = warehouse.read(table.with_origin()).orderBy(
            *table.searched_by, *table.key
        )
        warehouse.replace(table, sorted_df, validate=False)

    map_parallel(spark, COLLECTION.tables, compact_table)
    return table_sizes(COLLECTION, warehouse.read)


def list_superseded_files(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the stale files left by rewrites and interrupted jobs, without deleting them.

    They are safe to delete once no job is running on the warehouse and no copy references them.
    """
    return open_warehouse(spark, warehouse_dir).superseded_files()


def fill_missing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ranks above genus where a name's parent is unambiguous; count fills per row."""
    return fill_ancestors(
        open_tables(spark, data_dir).read(TAXON), RANKS[:-1], "filled_ranks"
    )


def _to_report_rows(table: Table, rows: DataFrame, detail_col: str) -> DataFrame:
    return rows.select(
        lit(table.name).alias("table_name"), col(table.id).alias("row_id"), detail_col
    )


def _get_referenced_ids(table: Table, read: TableReader) -> DataFrame:
    child_fks = COLLECTION.children(table)
    referenced_ids = (
        read(child).select(fk.column).toDF(table.id) for child, fk in child_fks
    )
    return union_all(referenced_ids).distinct()
