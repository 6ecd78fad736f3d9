"""Jobs that refresh a single table from staging, validating only that table's columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, struct

from accessio.functions.logic import first_matching_label
from accessio.functions.text import any_exceeds_length
from accessio.model.spec import Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    SITE,
    SPECIMEN,
    STAGING,
    TAXON,
    VISIT_KEY,
)
from accessio.operators.cleaning import (
    clean,
    dedupe_by_key,
    distinct_rows,
    drop_incomplete,
)
from accessio.operators.frames import flag_new, aggregate_by_key, union_all
from accessio.operators.integrity import TableReader
from accessio.operators.keys import mark_matches, filter_new_keys
from accessio.plans.loading import add_rows, clean_and_load, set_aside
from accessio.plans.records import table_rows
from accessio.plans.seeding import seed_table
from accessio.plans.spellings import preferred_spellings
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.runtime.scratch import kept_briefly, materialize, scratch_scope
from accessio.sources.inputs import open_tables, open_warehouse, create_working_copy
from accessio.sources.warehouse import Warehouse


def load_taxa(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new, valid, non-conflicting staged taxa; return all taxa with an ``is_new`` flag."""
    return _refresh_natural_key_table(spark, data_dir, warehouse_dir, TAXON)


def load_sites(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new, valid, non-conflicting staged sites; return all sites with an ``is_new`` flag."""
    return _refresh_natural_key_table(spark, data_dir, warehouse_dir, SITE)


def load_collectors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert staged collector names that have no exact match, assigning sequential ids."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [COLLECTOR], warehouse_dir)
    new_names = filter_new_keys(
        _get_staged_collector_names(source.read), warehouse.read(COLLECTOR), ["name"]
    )
    return add_rows(warehouse, COLLECTOR, new_names).select("name", COLLECTOR.id)


def load_collectors_ignoring_case(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load collectors, ignoring case and trailing spaces; map each spelling to its collector.

    Each spelling maps to the matching existing collector with the lowest id. Unmatched variants
    of a name become one new collector, named after the spelling that sorts first.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [COLLECTOR], warehouse_dir)
    existing = warehouse.read(COLLECTOR)
    spellings = materialize(
        preferred_spellings(
            _get_staged_collector_names(source.read), COLLECTOR, existing
        )
    )
    unmatched = spellings.filter(isnull(COLLECTOR.id)).drop(COLLECTOR.id)
    inserted = add_rows(
        warehouse, COLLECTOR, unmatched.filter("spelling = name").select("name")
    )
    return flag_new(
        spellings.filter(isnotnull(COLLECTOR.id)), unmatched.join(inserted, "name")
    )


def load_gatherings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new gatherings for existing collectors and sites, and return them with their ids.

    A duplicated collector name produces one gathering per collector id. Gatherings with a null
    or unknown site are quarantined.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [COLLECTOR, SITE, GATHERING], warehouse_dir)
    visits = clean(source.read(STAGING), COLLECTION, VISIT_KEY).distinct()
    incoming = table_rows(visits, GATHERING, warehouse.read)
    new_gatherings = filter_new_keys(
        incoming, warehouse.read(GATHERING), GATHERING.natural_key
    )
    reject_reason = first_matching_label(
        null_site=isnull(SITE.id), unknown_site=~col("known")
    )
    with_site_flag = mark_matches(
        new_gatherings, warehouse.read(SITE), SITE.key, "known"
    )
    labeled_rows = with_site_flag.withColumn("reason", reject_reason).drop("known")
    return _append_or_quarantine(warehouse, GATHERING, labeled_rows)


def load_specimens(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert and return new specimens that reference existing taxa and gatherings.

    Records whose taxon, collector or gathering is missing or ambiguous are quarantined.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    result = clean_and_load(
        warehouse, COLLECTION.filling(SPECIMEN), source.read(STAGING)
    )
    return result.added[SPECIMEN]


def load_if_empty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the taxon and site tables from the first valid batch and skip all later batches.

    Returns the status ('failed', 'loaded' or 'skipped') per batch and table, and the number of
    the batch's ids that this load-once policy leaves missing from the table.
    """
    staging = open_tables(spark, data_dir).read(STAGING)
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.create(TAXON, SITE)
    batches = distinct_rows(staging, ["batch_no"])
    cleaned = clean(
        staging, COLLECTION, [*TAXON.columns, *SITE.columns], within=["batch_no"]
    )
    with kept_briefly(cleaned) as records:
        seed = partial(seed_table, warehouse, records, batches)
        return union_all(map_parallel(spark, (TAXON, SITE), seed).values())


def upsert_sites(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert sites, using the most frequent valid version in each site's latest batch.

    Returns every site with its ``outcome``: 'inserted', 'updated' or 'unchanged'.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [SITE], warehouse_dir)
    version_counts = (
        drop_incomplete(source.read(STAGING), SITE.columns)
        .filter(~any_exceeds_length(SITE.limits))
        .groupBy(*SITE.columns, "batch_no")
        .count()
    )
    dedupe_order = [desc("batch_no"), desc("count"), *SITE.attributes]
    existing = warehouse.read(SITE).select(
        SITE.id, struct(*SITE.attributes).alias("stored")
    )
    outcome = first_matching_label(
        inserted=isnull("stored"), updated=col("stored") != struct(*SITE.attributes)
    )
    changes = materialize(
        dedupe_by_key(version_counts, SITE.key, dedupe_order)
        .join(existing, SITE.id, "left")
        .select(*SITE.columns, "batch_no", outcome.alias("outcome"))
        .filter(isnotnull("outcome"))
    )
    warehouse.merge(SITE, remove=changes.select(SITE.id), add=changes.drop("outcome"))
    merged = warehouse.read(SITE).join(
        changes.select(SITE.id, "outcome"), SITE.id, "left"
    )
    return merged.fillna({"outcome": "unchanged"})


def _get_staged_collector_names(read: TableReader) -> DataFrame:
    """Return the distinct collector names in cleaned staging that are within the length limit."""
    names = clean(read(STAGING), COLLECTION, [COLLECTOR.sources["name"]]).toDF("name")
    return names.filter(~any_exceeds_length(COLLECTOR.limits)).distinct()


def _refresh_natural_key_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    """Refresh a table whose ids and attributes both come from the staged records."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [table], warehouse_dir)
    existing = warehouse.read(table)
    reject_reason = first_matching_label(
        null_id=isnull(table.id), overlong=any_exceeds_length(table.limits)
    )
    with kept_briefly(
        clean(source.read(STAGING), COLLECTION, table.columns).distinct()
    ) as incoming:
        invalid_rows = incoming.filter(reject_reason.isNotNull()).withColumn(
            "reason", reject_reason
        )
        valid_rows = incoming.filter(reject_reason.isNull())
        labeled_ids = aggregate_by_key(
            valid_rows,
            table.key,
            first_matching_label(conflict=count("*") > 1).alias("reason"),
        )
        labeled_rows = valid_rows.join(
            materialize(filter_new_keys(labeled_ids, existing, table.key)), table.id
        )
        inserted = _append_or_quarantine(
            warehouse, table, labeled_rows.unionByName(invalid_rows)
        )
    return flag_new(existing, inserted)


def _append_or_quarantine(
    warehouse: Warehouse, table: Table, labeled_rows: DataFrame
) -> DataFrame:
    """Append and return the rows with a null ``reason``; quarantine the rest."""
    is_rejected = isnotnull("reason")
    with scratch_scope(warehouse.spark):
        labeled_rows = materialize(labeled_rows)
        inserted, _ = run_parallel(
            warehouse.spark,
            partial(
                add_rows,
                warehouse,
                table,
                labeled_rows.filter(~is_rejected).drop("reason"),
            ),
            partial(
                set_aside, warehouse, table.quarantine, labeled_rows.filter(is_rejected)
            ),
        )
    return inserted
