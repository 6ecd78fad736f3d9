"""Entity resolution jobs that find likely duplicate collectors and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from accessio.functions.geo import arc_to_chord_metres
from accessio.functions.text import plain_form
from accessio.model.specimens import COLLECTOR, GATHERING, SITE, STAGING
from accessio.operators.components import label_clusters, build_star_edges
from accessio.operators.frames import aggregate_by_key, union_all
from accessio.operators.proximity import AXES, link_nearby
from accessio.operators.typos import TYPO_KEY, with_typo_keys
from accessio.plans.identities import link_identities
from accessio.plans.places import site_positions
from accessio.runtime.scratch import materialize
from accessio.sources.inputs import open_tables


def cluster_collector_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored collectors whose names differ by case, accents, spacing or chains of typos."""
    collectors = open_tables(spark, data_dir).read(COLLECTOR)
    normalized = materialize(
        collectors.select(COLLECTOR.id, plain_form("name").alias("form"))
    )
    # Use the lowest collector id per normalized name as its node. Empty names are never matched.
    nodes = aggregate_by_key(
        normalized.filter("form != ''"), ["form"], F.min(COLLECTOR.id).alias("node")
    )
    edges = build_star_edges(with_typo_keys(nodes, "form"), TYPO_KEY, "node")
    members = normalized.join(nodes, "form", "left").withColumn(
        "node", coalesce("node", COLLECTOR.id)
    )
    return label_clusters(members, "node", edges, COLLECTOR.id)


def cluster_nearby_sites(
    spark: SparkSession, data_dir: str, metres: float = 100.0
) -> DataFrame:
    """Cluster geolocated sites into localities by single linkage on great-circle distance."""
    points = site_positions(open_tables(spark, data_dir).read(SITE))
    cells, edges = link_nearby(
        materialize(points.toDF("id", *AXES)), arc_to_chord_metres(metres)
    )
    return label_clusters(cells, "cell", edges, "id").toDF(
        SITE.id, "locality_id", "locality_size"
    )


def link_collector_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged and stored collector names to people, using spelling and site visits.

    See ``accessio.plans.identities`` for the rules and most output columns. This job adds
    ``is_stored`` (whether the name is stored) and ``collector_id`` (the person's lowest stored id).
    """
    read = open_tables(spark, data_dir).read
    visit_columns = ["gathering_date", SITE.id]
    staged = read(STAGING).select(
        col("gathering_responsible").alias("name"), *visit_columns
    )
    visits = (
        read(GATHERING)
        .join(read(COLLECTOR), COLLECTOR.id)
        .select("name", *visit_columns)
    )
    occurrences = union_all(
        [staged, visits, read(COLLECTOR).select("name")], fill_missing=True
    )

    stored_ids = aggregate_by_key(
        read(COLLECTOR), ["name"], F.min(COLLECTOR.id).alias("own_id")
    )
    identities = link_identities(occurrences)
    with_ids = materialize(identities.join(stored_ids, "name", "left"))
    person_ids = aggregate_by_key(
        with_ids, ["person"], F.min("own_id").alias("collector_id")
    )
    return with_ids.join(person_ids, "person").select(
        *identities.columns, isnotnull("own_id").alias("is_stored"), "collector_id"
    )
