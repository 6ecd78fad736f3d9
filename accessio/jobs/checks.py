"""Constraint and data quality checks for incoming and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from accessio.functions.geo import arc_to_chord_metres, chord_to_arc_km
from accessio.functions.logic import first_matching_label
from accessio.model.spec import ForeignKey, Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RANKS,
    RECORD,
    SITE,
    SPECIMEN,
    STAGING,
    TAXON,
)
from accessio.operators import integrity
from accessio.operators.cleaning import drop_incomplete
from accessio.operators.distances import diameters_beyond, nearest_distances
from accessio.operators.frames import distinct_keys, aggregate_by_key, union_all
from accessio.operators.hierarchy import find_conflicting_parents
from accessio.operators.keys import count_matches
from accessio.operators.proximity import AXES
from accessio.plans.calls import SEQ_COL, read_calls
from accessio.plans.places import site_degrees, site_positions
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged values that exceed the maximum length of their target column."""
    staging_df = open_tables(spark, data_dir).read(STAGING)
    return integrity.check_lengths(staging_df, COLLECTION.limits).select(
        RECORD.id, "batch_no", "column_name", "max_length", "actual_length"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List NOT NULL violations in staged rows and insert requests."""
    read = open_tables(spark, data_dir).read

    def find_nulls(
        source: Table, df: DataFrame, row_ref_col: str, columns: list[str]
    ) -> DataFrame:
        return integrity.check_not_null(df, columns).select(
            lit(source.name).alias("source_table"),
            col(row_ref_col).alias("row_ref"),
            "column_name",
        )

    not_null_columns = {
        name for table in COLLECTION.tables for name in COLLECTION.not_null(table)
    }
    violation_dfs = [
        find_nulls(STAGING, read(STAGING), RECORD.id, sorted(not_null_columns))
    ]
    for table in (SPECIMEN, TAXON, GATHERING):
        requests_df = read_calls(read, table, "insert")
        violation_dfs.append(
            find_nulls(table.call_log, requests_df, SEQ_COL, table.mandatory)
        )
    return union_all(violation_dfs)


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taxon and site IDs with conflicting attributes across staged and stored rows."""
    read = open_tables(spark, data_dir).read
    complete_df = drop_incomplete(read(STAGING), COLLECTION.required)

    def find_conflicts(table: Table) -> DataFrame:
        staged_df = complete_df.select(*table.columns, lit(False).alias("stored"))
        return (
            staged_df.unionByName(read(table).withColumn("stored", lit(True)))
            .filter(isnotnull(table.id))
            .groupBy(*table.columns)
            .agg(
                count_if(~col("stored")).alias("rows"), F.max("stored").alias("stored")
            )
            .groupBy(lit(table.name).alias("entity"), col(table.id).alias("entity_id"))
            .agg(
                F.sum("rows").alias("staged_rows"),
                count_if(col("rows") > 0).alias("staged_versions"),
                F.max("stored").alias("is_stored"),
                count("*").alias("all_versions"),
            )
            .filter("all_versions > 1")
        )

    return find_conflicts(TAXON).unionByName(find_conflicts(SITE))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values in pending insert requests that have no matching parent row."""
    read = open_tables(spark, data_dir).read
    columns = ("parent_table", "missing_id", "calls", "first_request_seq")
    violation_dfs = []
    for table in (SPECIMEN, GATHERING):
        requests_df = read_calls(read, table, "insert")
        for fk in table.foreign_keys:
            referenced_keys_df = requests_df.groupBy(fk.column).agg(
                count("*"), F.min(SEQ_COL)
            )
            missing_df = integrity.check_foreign_key(referenced_keys_df, fk, read)
            violation_dfs.append(
                missing_df.select(lit(fk.parent.name), "*").toDF(*columns)
            )
    return union_all(violation_dfs)


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taxa and gatherings targeted by delete requests but still referenced by specimens."""
    read = open_tables(spark, data_dir).read

    def find_blocked_deletes(fk: ForeignKey) -> DataFrame:
        table = fk.parent
        requests_df = read_calls(read, table, "delete")
        join_key = table.search_key
        targets_df = read(table).join(
            aggregate_by_key(requests_df, join_key, count("*").alias("calls")), join_key
        )
        first_specimen_id = F.min(SPECIMEN.id).alias("first_specimen_id")
        return integrity.check_delete_restrict(
            targets_df, fk, read(SPECIMEN), first_specimen_id
        ).select(
            lit(table.name).alias("parent_table"),
            col(table.id).alias("parent_id"),
            "calls",
            col("children").alias("specimens"),
            "first_specimen_id",
        )

    return union_all(map(find_blocked_deletes, SPECIMEN.foreign_keys))


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint type in each stored table.

    No constraint is assumed to hold, so this can also validate a restore. 'natural_key' counts
    duplicate collectors and gatherings, which violate no constraint but make loads ambiguous.
    """
    read = open_tables(spark, data_dir).read
    return union_all(
        integrity.count_violations(table, read) for table in COLLECTION.tables
    )


def check_site_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's coordinates as degrees and report their validation status."""
    return site_degrees(open_tables(spark, data_dir).read(SITE))


def check_collector_travel(
    spark: SparkSession, data_dir: str, max_km: float = 250.0
) -> DataFrame:
    """List dates on which a collector's sites are too far apart to visit in one day.

    These suggest an incorrect date, site or name. ``extent_km`` is the maximum great-circle
    distance between any two ``sites`` with valid coordinates. It is compared with ``max_km``
    before being rounded to the nearest metre.
    """
    read = open_tables(spark, data_dir).read
    group_key = [COLLECTOR.id, "gathering_date"]
    visits_df = distinct_keys(read(GATHERING), GATHERING.natural_key)
    points_df = materialize(visits_df.join(site_positions(read(SITE)), SITE.id))
    implausible_df = diameters_beyond(
        points_df, group_key, arc_to_chord_metres(1000 * max_km)
    )
    extent_km = F.round(chord_to_arc_km(col("distance")), 3).alias("extent_km")
    return count_matches(implausible_df, points_df, group_key, "sites").select(
        *group_key, "sites", extent_km
    )


def check_range_outliers(
    spark: SparkSession, data_dir: str, max_km: float = 100.0
) -> DataFrame:
    """Flag geographic outliers per taxon to detect mislocated or misidentified specimens.

    Returns one row per taxon and site with valid coordinates, with its ``specimens`` count, the
    great-circle distance to the taxon's nearest other site, and a ``status``: 'only_site',
    'outlier' or 'in_range'. Distances under one centimetre are reported as zero.
    """
    read = open_tables(spark, data_dir).read
    specimens_df = read(SPECIMEN).join(read(GATHERING), GATHERING.id)
    occurrences_df = aggregate_by_key(
        specimens_df, [TAXON.id, SITE.id], count("*").alias("specimens")
    )
    occurrences_df = materialize(
        occurrences_df.join(site_positions(read(SITE)), SITE.id)
    )
    nearest_km = chord_to_arc_km(col("distance"))
    status = first_matching_label(
        only_site=nearest_km.isNull(), outlier=nearest_km > max_km, in_range=lit(True)
    )
    return occurrences_df.join(
        nearest_distances(occurrences_df, TAXON.key), [TAXON.id, *AXES], "left"
    ).select(
        TAXON.id,
        SITE.id,
        "specimens",
        when(nearest_km < 0.00001, 0.0).otherwise(nearest_km).alias("nearest_km"),
        status.alias("status"),
    )


def check_taxonomy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taxonomic names with multiple parents, excluding species names, which may be reused."""
    conflicts_df = find_conflicting_parents(
        open_tables(spark, data_dir).read(TAXON), RANKS[:-1]
    )
    return conflicts_df.toDF("rank_column", "name", "parent_name", "taxa", "parents")
