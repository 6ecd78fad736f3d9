"""Jobs that profile staging data before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from accessio.model.specimens import COLLECTION, RECORD, SITE, SPECIMEN, STAGING, TAXON
from accessio.operators.cleaning import distinct_rows, drop_incomplete
from accessio.operators.dependencies import DependencyGroup, measure_dependencies
from accessio.operators.frames import stack
from accessio.operators.integrity import find_duplicate_key_rows
from accessio.operators.membership import mark_bloom_matches, build_bloom_filter
from accessio.operators.profiling import (
    distinct_sketch,
    find_frequent_values,
    profile_columns,
)
from accessio.plans.records import record_key
from accessio.plans.table_split import propose_split
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables

NATURAL_IDS = (SPECIMEN.id, TAXON.id, SITE.id)


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct and empty-string counts and the max length of each record column."""
    return profile_columns(_read_staged_records(spark, data_dir)).drop(
        "mean_length", "commonest_rows"
    )


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's functional dependency on each natural id, to check the table split."""
    records = _read_staged_records(spark, data_dir)
    # Most specimen ids are unique, so they cannot violate a functional dependency.
    duplicates = materialize(find_duplicate_key_rows(records, RECORD.key))
    specimen_group, *parent_groups = (
        DependencyGroup([key], RECORD.columns, repeats=False, gathered=True)
        for key in NATURAL_IDS
    )
    specimen_stats = measure_dependencies(duplicates, [specimen_group])
    parent_stats = measure_dependencies(records, parent_groups)

    key_counts = records.agg(*(count_distinct(key).alias(key) for key in NATURAL_IDS))
    return (
        specimen_stats.unionByName(parent_stats)
        .join(
            key_counts.unpivot([], list(NATURAL_IDS), "key_column", "key_values"),
            "key_column",
        )
        .select(
            "key_column",
            "dependent_column",
            "key_values",
            "broken_keys",
            "minority_rows",
        )
    )


def propose_table_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer tables and keys from the staged rows alone; see ``accessio.plans.table_split``."""
    return propose_split(_read_staged_records(spark, data_dir))


def approx_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct staged keys, per batch and overall ('all'), in one scan."""
    complete_records = drop_incomplete(
        open_tables(spark, data_dir).read(STAGING), COLLECTION.required
    )
    sketches = stack(
        {"table_name": table.name, "keys": distinct_sketch(record_key(table))}
        for table in COLLECTION.tables
    )
    rollup_labels = array(col("batch_no").cast("string"), lit("all"))
    return (
        complete_records.groupBy("batch_no")
        .agg(sketches)
        .withColumn("delivery", explode(rollup_labels))
        .groupBy("delivery", "table_name")
        .agg(hll_sketch_estimate(hll_union_agg("keys")).alias("estimated_keys"))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find ids and collector names, such as placeholders, in at least ``share`` of staged rows."""
    staging = open_tables(spark, data_dir).read(STAGING)
    return find_frequent_values(staging, [*NATURAL_IDS, "gathering_responsible"], share)


def approx_stored_id_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the existing specimen ids and check the staged ids against it.

    False positives are possible, but an id whose ``maybe_stored`` is false is definitely new.
    """
    read = open_tables(spark, data_dir).read
    bloom_filter = materialize(
        build_bloom_filter(read(SPECIMEN), SPECIMEN.id), output_dir
    )
    staged_ids = distinct_rows(
        drop_incomplete(read(STAGING), SPECIMEN.key), SPECIMEN.key
    )
    return mark_bloom_matches(staged_ids, SPECIMEN.id, bloom_filter, "maybe_stored")


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(STAGING).select(*RECORD.columns)
