"""Reports on the stored collection.

Each report pre-aggregates specimens to a few rows per key before joining or ranking, so a site,
taxon or gathering with a large share of the collection does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    isnotnull,
    lag,
    lit,
    log,
    percentile_approx,
    row_number,
    when,
    year,
)

from accessio.functions.conversions import plain_number
from accessio.model.specimens import COLLECTOR, GATHERING, RANKS, SITE, SPECIMEN, TAXON
from accessio.operators.cooccurrence import find_cooccurring_pairs
from accessio.operators.integrity import TableReader
from accessio.operators.keys import count_matches
from accessio.plans.places import located_sites
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up specimen counts, taxon counts and exact sums of parseable costs by taxonomic rank.

    ``depth`` is the number of ranks that a row is grouped by, which distinguishes a subtotal from
    a group whose name is null.
    """
    read = open_tables(spark, data_dir).read
    per_taxon = (
        read(SPECIMEN)
        .select(TAXON.id, plain_number("specimen_cost", "decimal(28,6)").alias("cost"))
        .groupBy(TAXON.id)
        .agg(F.count("*"), F.count("cost"), F.sum("cost"))
        .toDF(TAXON.id, "all", "priced", "cost")
    )
    totals = (
        per_taxon.join(read(TAXON), TAXON.id)
        .rollup(*RANKS)
        .agg(
            (len(RANKS) - bit_count(grouping_id())).alias("depth"),
            F.sum("all").alias("specimens"),
            F.count("*").alias("taxa"),
            F.sum("priced").alias("priced"),
            F.sum("cost").alias("total_cost"),
        )
    )
    return totals.select("depth", *RANKS, "specimens", "taxa", "priced", "total_cost")


def site_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gathering, specimen, taxon and singleton counts and Shannon diversity per site."""
    read = open_tables(spark, data_dir).read
    count = col("specimens")
    total = F.sum("specimens")
    shannon = log(total) - F.sum(count * log(count)) / total
    diversity = (
        _aggregate_taxa_by_site(read)
        .groupBy(SITE.id)
        .agg(
            total.alias("specimens"),
            F.count("*").alias("taxa"),
            count_if(count == 1).alias("singletons"),
            when(F.count("*") == 1, 0.0).otherwise(shannon).alias("shannon"),
        )
    )
    sites = count_matches(
        read(SITE).select(SITE.id), read(GATHERING), SITE.key, "gatherings"
    )
    return sites.join(diversity, SITE.id, "left").fillna(
        0, ["specimens", "taxa", "singletons"]
    )


def top_taxa_per_site(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each site's top ``places`` taxa by specimen count, breaking ties by lowest id."""
    read = open_tables(spark, data_dir).read
    rank_window = Window.partitionBy(SITE.id).orderBy(desc("specimens"), TAXON.id)
    return (
        _aggregate_taxa_by_site(read)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(read(TAXON), TAXON.id)
        .select(SITE.id, "place", TAXON.id, "scientific_name", "specimens")
    )


def taxon_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site counts, date range and bounding box of each collected taxon."""
    read = open_tables(spark, data_dir).read
    return (
        _aggregate_taxa_by_site(read)
        .join(located_sites(read(SITE)), SITE.id, "left")
        .groupBy(TAXON.id)
        .agg(
            F.count("*").alias("sites"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("latitude_deg").alias("located_sites"),
            F.min("latitude_deg").alias("south"),
            F.max("latitude_deg").alias("north"),
            F.min("longitude_deg").alias("west"),
            F.max("longitude_deg").alias("east"),
        )
    )


def collector_trips(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each collector's gatherings into trips and summarize each trip.

    A gap of more than ``max_gap_days`` starts a new trip.
    """
    read = open_tables(spark, data_dir).read
    specimen_counts = read(SPECIMEN).groupBy(GATHERING.id).count()
    visits = materialize(
        read(GATHERING)
        .join(specimen_counts, GATHERING.id, "left")
        .groupBy(*GATHERING.natural_key)
        .agg(F.count("*").alias("gatherings"), F.sum("count").alias("specimens"))
    )
    # Each window partition has one row per collecting day, so the date range bounds its size.
    day_key = [COLLECTOR.id, "gathering_date"]
    collector_window = Window.partitionBy(COLLECTOR.id).orderBy("gathering_date")
    gap_days = datediff("gathering_date", lag("gathering_date").over(collector_window))
    trip_days = (
        visits.select(*day_key)
        .distinct()
        .withColumn("sets_out", coalesce(gap_days > max_gap_days, lit(True)))
        .select(
            *day_key,
            count_if("sets_out").over(collector_window).cast("int").alias("trip_no"),
        )
    )
    return (
        visits.join(trip_days, day_key)
        .groupBy(COLLECTOR.id, "trip_no")
        .agg(
            F.min("gathering_date").alias("first_date"),
            F.max("gathering_date").alias("last_date"),
            F.sum("gatherings").alias("gatherings"),
            count_distinct(SITE.id).alias("sites"),
            coalesce(F.sum("specimens"), lit(0)).alias("specimens"),
        )
    )


def collection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specimens, taxa and new taxa per kingdom and year, with running totals."""
    read = open_tables(spark, data_dir).read
    year_col = "gathering_year"
    # Both windows have only one row per year in each partition.
    first_year = F.min(year_col).over(Window.partitionBy(TAXON.id))
    cumulative_window = Window.partitionBy("kingdom_name").orderBy(year_col)
    return (
        _count_specimens_by_gathering_taxon(read)
        .groupBy(TAXON.id, year("gathering_date").alias(year_col))
        .agg(F.sum("specimens").alias("specimens"))
        .withColumn("is_new", col(year_col) == first_year)
        .join(read(TAXON), TAXON.id)
        .groupBy("kingdom_name", year_col)
        .agg(
            F.sum("specimens").alias("specimens"),
            F.count("*").alias("taxa"),
            count_if("is_new").alias("new_taxa"),
        )
        .withColumn("specimens_to_date", F.sum("specimens").over(cumulative_window))
        .withColumn("taxa_to_date", F.sum("new_taxa").over(cumulative_window))
    )


def taxon_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of taxa that share at least two gatherings, with their Jaccard index."""
    pairs = find_cooccurring_pairs(
        open_tables(spark, data_dir).read(SPECIMEN), GATHERING.id, TAXON.id
    )
    return pairs.toDF("taxon_a", "taxon_b", "shared_gatherings", "jaccard")


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of parseable costs per taxonomic class."""
    read = open_tables(spark, data_dir).read
    costs = read(SPECIMEN).select(TAXON.id, plain_number("specimen_cost").alias("cost"))
    quantiles = percentile_approx("cost", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        costs.filter(isnotnull("cost"))
        .join(read(TAXON), TAXON.id)
        .groupBy("class_name")
        .agg(
            F.count("*").alias("priced"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _count_specimens_by_gathering_taxon(read: TableReader) -> DataFrame:
    """Count ``specimens`` per gathering and taxon, then join in the gathering's columns."""
    counts = (
        read(SPECIMEN)
        .groupBy(GATHERING.id, TAXON.id)
        .agg(F.count("*").alias("specimens"))
    )
    return counts.join(read(GATHERING), GATHERING.id)


def _aggregate_taxa_by_site(read: TableReader) -> DataFrame:
    return (
        _count_specimens_by_gathering_taxon(read)
        .groupBy(SITE.id, TAXON.id)
        .agg(
            F.sum("specimens").alias("specimens"),
            F.min("gathering_date").alias("first_date"),
            F.max("gathering_date").alias("last_date"),
        )
    )
