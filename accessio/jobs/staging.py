"""Jobs that clean the staging table and report the effects of cleaning for curator review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from accessio.functions.logic import first_matching_label, all_not_null
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RECORD,
    STAGING,
    VISIT_KEY,
)
from accessio.operators.cleaning import (
    clean,
    distinct_rows,
    drop_incomplete,
    number_duplicates,
)
from accessio.operators.keys import filter_new_keys, resolve_unique
from accessio.operators.numbering import assign_surrogate_keys
from accessio.plans.records import denormalize, expand_to_record_key
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables


def clean_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete staging records, deduplicate by specimen id and write the result.

    Among complete duplicates, the first when sorted by the record's columns is kept, so the result
    does not depend on input order.
    """
    return materialize(
        clean(open_tables(spark, data_dir).read(STAGING), COLLECTION), output_dir
    )


def number_specimen_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the complete records of each duplicated specimen id; cleaning keeps copy 1."""
    staging_df = open_tables(spark, data_dir).read(STAGING).select(*RECORD.columns)
    complete_df = drop_incomplete(staging_df, COLLECTION.required)
    return number_duplicates(
        complete_df, RECORD.key, RECORD.attributes, only_repeated=True
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows, exact duplicates, conflicting duplicates and kept rows per batch.

    ``seen_before`` counts the kept ids that also have a complete record in an earlier batch.
    """
    staging_df = open_tables(spark, data_dir).read(STAGING)
    totals_df = staging_df.groupBy("batch_no").agg(
        count("*").alias("total_rows"),
        count_if(~all_not_null(COLLECTION.required)).alias("incomplete_rows"),
    )
    id_counts_df = (
        drop_incomplete(staging_df, COLLECTION.required)
        .groupBy("batch_no", *RECORD.columns)
        .count()
        .groupBy("batch_no", RECORD.id)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        # After aggregation, each id has at most one row per batch.
        .withColumn(
            "first_batch", F.min("batch_no").over(Window.partitionBy(RECORD.id))
        )
    )
    duplicate_counts_df = id_counts_df.groupBy("batch_no").agg(
        F.sum(col("copies") - col("versions")).alias("identical_repeats"),
        F.sum(col("versions") - 1).alias("conflicting_repeats"),
        count("*").alias("kept_rows"),
        count_if(col("first_batch") < col("batch_no")).alias("seen_before"),
    )
    return totals_df.join(duplicate_counts_df, "batch_no", "left").fillna(0)


def reconcile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned staging records with the catalogue to find corrections a load would skip."""
    tables = open_tables(spark, data_dir)

    def nest_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(RECORD.id, struct(*RECORD.attributes).alias(alias))

    staged_df = nest_attributes(clean(tables.read(STAGING), COLLECTION), "staged")
    stored_df = nest_attributes(denormalize(COLLECTION, tables.read), "stored")
    diff_exprs = (
        when(~col(f"staged.{name}").eqNullSafe(col(f"stored.{name}")), name)
        for name in RECORD.attributes
    )
    status = first_matching_label(
        staged_only=isnull("stored"),
        stored_only=isnull("staged"),
        same=col("differing") == "",
        changed=lit(True),
    )
    return (
        staged_df.join(stored_df, RECORD.id, "full")
        .withColumn("differing", concat_ws(",", *diff_exprs))
        .select(
            RECORD.id,
            status.alias("status"),
            when(status == "changed", col("differing")).alias("changed_columns"),
        )
    )


def assign_gathering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next surrogate keys to new visits, ordered by date, collector name and site."""
    tables = open_tables(spark, data_dir)
    visits_df = distinct_rows(
        drop_incomplete(tables.read(STAGING), VISIT_KEY), VISIT_KEY
    )
    stored_df = expand_to_record_key(tables.read(GATHERING), GATHERING, tables.read)
    new_visits_df = filter_new_keys(visits_df, stored_df, VISIT_KEY)
    return assign_surrogate_keys(
        new_visits_df, GATHERING.id, VISIT_KEY, tables.last_id(GATHERING)
    )


def resolve_gathering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each clean record's collector and gathering ids; flag unknown or ambiguous keys."""
    tables = open_tables(spark, data_dir)
    records_df = clean(tables.read(STAGING), COLLECTION, [RECORD.id, *VISIT_KEY])
    collectors_df = expand_to_record_key(tables.read(COLLECTOR), COLLECTOR, tables.read)
    records_df = resolve_unique(
        records_df, collectors_df, ["gathering_responsible"], COLLECTOR.id, "collectors"
    )
    records_df = resolve_unique(
        records_df,
        tables.read(GATHERING),
        GATHERING.natural_key,
        GATHERING.id,
        "gatherings",
    )
    status = first_matching_label(
        unknown_collector=col("collectors") == 0,
        ambiguous_collector=col("collectors") > 1,
        unknown_gathering=col("gatherings") == 0,
        ambiguous_gathering=col("gatherings") > 1,
        resolved=lit(True),
    )
    return records_df.select(
        RECORD.id, status.alias("status"), COLLECTOR.id, GATHERING.id
    )
