"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-hashed node among itself and its neighbours, using
a new hash seed each time. This removes a constant fraction of the nodes regardless of topology, so
a chain of n nodes takes about log n iterations on a shrinking graph (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, min_by, xxhash64

from accessio.operators.frames import aggregate_by_key, stack
from accessio.operators.keys import repoint
from accessio.runtime.scratch import materialize, scoped


def build_star_edges(
    df: DataFrame, bucket_key: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges ``a``, ``b`` from each bucket's minimum node to the rest, avoiding all pairs."""
    hubs = aggregate_by_key(
        df, bucket_key, F.min(node_col).alias("a"), count("*").alias("_members")
    )
    joined_df = df.join(hubs.filter("_members > 1"), list(bucket_key))
    return joined_df.select("a", col(node_col).alias("b")).filter("a != b")


@scoped
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``component``, identified by a representative node."""
    links = _normalize_edges(links)
    components = links.toDF("node", "component").limit(0)
    contractions: list[DataFrame] = []
    while not links.isEmpty():
        representatives = _choose_representatives(links, seed=len(contractions))
        links = _normalize_edges(
            repoint(repoint(links, "a", representatives), "b", representatives)
        )
        contractions.append(representatives)
    for representatives in reversed(contractions):
        components = repoint(representatives, "component", components)
    return components


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, a component id shared by rows whose nodes are equal or connected."""
    return repoint(
        df.withColumn(output_col, col(node_col)),
        output_col,
        connected_components(links),
    )


def label_clusters(
    df: DataFrame, node_col: str, links: DataFrame, id_col: str
) -> DataFrame:
    """Label each id with ``cluster_id``, the minimum id in its component, and ``cluster_size``."""
    members = with_component(df, node_col, links, "_cluster").select(id_col, "_cluster")
    clusters = aggregate_by_key(
        members,
        ["_cluster"],
        F.min(id_col).alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "_cluster").drop("_cluster")


def _normalize_edges(links: DataFrame) -> DataFrame:
    edges = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(edges.filter("a != b").distinct())


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hashed neighbour (or itself), hopping twice to save iterations."""
    endpoints = [col("a"), col("b")]
    adjacency = links.select(
        stack({"node": src, "near": dst} for src in endpoints for dst in endpoints)
    )
    min_neighbour = min_by("near", xxhash64(lit(seed), "near")).alias("component")
    representatives = materialize(adjacency.groupBy("node").agg(min_neighbour))
    return repoint(representatives, "component", representatives)
