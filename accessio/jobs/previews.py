"""Read-only previews of individual load steps, for tracing a record through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, size

from accessio.model.spec import ForeignKey, Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    IMPORT_LINES,
    RECORD,
    SITE,
    SPECIMEN,
    STAGING,
    TAXON,
    VISIT_KEY,
)
from accessio.operators import cleaning, integrity, keys
from accessio.operators.frames import (
    aggregate_by_key,
    repartition_small_input,
    union_all,
)
from accessio.operators.numbering import assign_surrogate_keys
from accessio.plans.records import record_key, expand_to_record_key
from accessio.sources.csv_import import split_lines
from accessio.sources.inputs import open_tables


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table as imported."""
    return open_tables(spark, data_dir).read(STAGING)


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five tables with a ``table_name`` column, filling missing columns with null."""
    read = open_tables(spark, data_dir).read
    tables = (
        read(t).select(lit(t.name).alias("table_name"), "*") for t in COLLECTION.tables
    )
    return union_all(tables, fill_missing=True)


def converted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three ids of each well-formed CSV line to bigint and count the cast failures."""
    id_types = dict.fromkeys((SPECIMEN.id, TAXON.id, SITE.id), "bigint")
    converted = cleaning.coerce_ids(_read_well_formed_lines(spark, data_dir), id_types)
    return converted.select(
        "line_id", *id_types, size(cleaning.CAST_ERRORS_COL).alias("failures")
    )


def converted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each well-formed CSV line and flag parse failures."""
    converted = cleaning.coerce_dates(
        _read_well_formed_lines(spark, data_dir), ["gathering_date"]
    )
    failed = size(cleaning.CAST_ERRORS_COL) > 0
    return converted.select("line_id", "gathering_date", failed.alias("failed"))


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with every required column populated, including duplicates."""
    return cleaning.drop_incomplete(staged_rows(spark, data_dir), COLLECTION.required)


def staged_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's specimen id and collector, using the collector table's naming."""
    mapping = {SPECIMEN.id: SPECIMEN.id, "name": COLLECTOR.sources["name"]}
    return cleaning.project_entity(staged_rows(spark, data_dir), mapping)


def offered_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct taxon rows in the clean records.

    An id with conflicting attributes appears more than once.
    """
    return cleaning.distinct_rows(
        _read_clean_records(spark, data_dir, *TAXON.columns), TAXON.columns
    )


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete record for each specimen, i.e. the source's current version."""
    newest_first = [desc("batch_no"), desc("entered_at"), *RECORD.attributes]
    return cleaning.dedupe_by_key(
        complete_records(spark, data_dir), RECORD.key, newest_first
    )


def numbered_gatherings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored gatherings, partitioned by date, collector and site and ordered by id."""
    gatherings = open_tables(spark, data_dir).read(GATHERING)
    numbered = cleaning.number_duplicates(
        gatherings, GATHERING.natural_key, GATHERING.key
    )
    return numbered.drop("differs")


def next_collector_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to all new collector names in staging, starting after the last id."""
    tables = open_tables(spark, data_dir)
    names = (
        staged_collectors(spark, data_dir)
        .select("name")
        .filter(isnotnull("name"))
        .distinct()
    )
    new_names = keys.filter_new_keys(names, tables.read(COLLECTOR), ["name"])
    return assign_surrogate_keys(
        new_names, COLLECTOR.id, ["name"], tables.last_id(COLLECTOR)
    )


def matched_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean records that match a stored collector, with the lowest matching id."""
    return _resolve_stored_ids(spark, data_dir, COLLECTOR)


def matched_gatherings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean records that match a stored gathering, with the lowest matching id."""
    return _resolve_stored_ids(spark, data_dir, GATHERING)


def stored_values(
    spark: SparkSession, data_dir: str, ambiguous: str = "skip"
) -> DataFrame:
    """Look up the stored taxon name and collector id for each clean record.

    Records that match multiple collectors are skipped, since a load would quarantine them. If
    ``ambiguous`` is "fail", the query fails instead.
    """
    read = open_tables(spark, data_dir).read
    taxon_names = read(TAXON).select(
        TAXON.id, col("scientific_name").alias("stored_name")
    )
    collectors = expand_to_record_key(read(COLLECTOR), COLLECTOR, read)
    join_key = ["gathering_responsible"]
    records = _read_clean_records(
        spark, data_dir, RECORD.id, TAXON.id, "scientific_name", *join_key
    )
    if ambiguous != "fail":
        records = keys.filter_new_keys(
            records, integrity.check_unique(collectors, join_key), join_key
        )
    records = keys.scalar_lookup(records, taxon_names, TAXON.key, "stored_name")
    return keys.scalar_lookup(records, collectors, join_key, COLLECTOR.id)


def unstored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean records whose specimen is not in the catalogue."""
    stored = open_tables(spark, data_dir).read(SPECIMEN)
    return keys.filter_new_keys(
        _read_clean_records(spark, data_dir), stored, SPECIMEN.key
    )


def unstored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with no stored gathering, with their clean record count as ``records``."""
    read = open_tables(spark, data_dir).read
    records = _read_clean_records(spark, data_dir, *VISIT_KEY)
    visits = records.groupBy(*VISIT_KEY).agg(count("*").alias("records"))
    return keys.filter_new_keys(
        visits, expand_to_record_key(read(GATHERING), GATHERING, read), VISIT_KEY
    )


def taken_specimen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged specimen ids duplicated in staging or the catalogue, counted in ``copies``."""
    staged = cleaning.drop_incomplete(staged_rows(spark, data_dir), SPECIMEN.key)
    return integrity.check_unique(
        staged, SPECIMEN.key, open_tables(spark, data_dir).read(SPECIMEN)
    )


def records_at_unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that reference a site missing from the site table."""
    staged = staged_rows(spark, data_dir).select(RECORD.id, "batch_no", SITE.id)
    read = open_tables(spark, data_dir).read
    return integrity.check_foreign_key(staged, ForeignKey(SITE.id, SITE), read)


def _read_clean_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.clean(staged_rows(spark, data_dir), COLLECTION, columns)


def _resolve_stored_ids(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    read = open_tables(spark, data_dir).read
    key = record_key(table)
    min_ids = aggregate_by_key(
        expand_to_record_key(read(table), table, read),
        key,
        F.min(table.id).alias(table.id),
    )
    return keys.resolve_key(
        _read_clean_records(spark, data_dir, RECORD.id, *key), min_ids, key, table.id
    )


def _read_well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = repartition_small_input(open_tables(spark, data_dir).read(IMPORT_LINES))
    return split_lines(lines, RECORD).filter("well_formed")
