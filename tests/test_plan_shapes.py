"""Check physical plans for scalability problems that small test inputs would not expose."""

import re

import pytest
from pyspark.sql.functions import expr

from accessio.jobs import checks, profiling, reports, staging
from accessio.model.specimens import COLLECTION, SPECIMEN, STAGING
from accessio.operators import keys
from accessio.operators.cleaning import clean
from accessio.operators.integrity import find_duplicate_key_rows
from accessio.sources.inputs import open_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def read(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return open_tables(spark, sample_dir).read


def test_clean_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    read,
):
    _, before_shuffle = get_executed_plan(clean(read(STAGING), COLLECTION)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert all(f"IsNotNull({name})" in before_shuffle for name in COLLECTION.required)


def test_clean_prunes_optional_columns_after_requested_columns(read):
    assert "genus_name" not in get_executed_plan(
        clean(read(STAGING), COLLECTION, ["specimen_cost"])
    )


def test_lookup_predicate_is_pushed_down(read):
    assert "EqualTo(specimen_id,7)" in get_executed_plan(
        keys.lookup_rows(read(SPECIMEN), specimen_id=7)
    )


@pytest.mark.parametrize(
    "job",
    [
        staging.cleaning_audit,
        staging.reconcile_staging,
        staging.resolve_gathering_keys,
        checks.check_key_conflicts,
        checks.check_foreign_keys,
        checks.check_delete_restrict,
        checks.audit_stored_tables,
        profiling.check_dependencies,
        reports.taxonomy_rollup,
        reports.site_diversity,
        reports.top_taxa_per_site,
        reports.taxon_ranges,
        reports.collection_growth,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_broadcast_cross_join_or_python_udf(
    spark, sample_dir, as_if_large, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda df: keys.count_matches(df, df, ["key"], "matches"),
        lambda df: find_duplicate_key_rows(df, ["key"]).groupBy("key", "id").count(),
    ],
    ids=["joining an aggregate", "grouping after a join"],
)
def test_skew_join_optimization_applies_without_being_forced(
    spark, as_if_large, configure, step
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = expr("if(id % 3 = 0, id, -1)")
    result_df = step(spark.range(30_000, numPartitions=8).withColumn("key", skewed_key))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)
