"""Jaccard similarity self-join on word n-gram sets, with clustering of the matched documents.

Identical texts are deduplicated first, and an ``lsh_forest`` finds candidates among the distinct
texts. Candidates are partitioned into size-bounded blocks so that texts sharing a trie node mostly
share a block. For each pair of blocks, the texts in their shared nodes form a tile. A task compares
a tile's texts exactly with one matrix product, and emits each text's link count and the smallest
id in its connected component. This spreads a large group over many tasks without emitting pairs.
Most of a large group needs no tiles at all; see ``crowds``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from accessio.llm.batches import (
    Batches,
    iter_blocks,
    find_run_bounds,
    iter_grouped_blocks,
)
from accessio.llm.corpus import broadcast_if_small, prepare_binary_texts
from accessio.llm.crowds import find_cluster_cores, find_isolated_texts
from accessio.llm.hashing import rolling_hashes
from accessio.llm.lsh_forest import LshForest, find_shared_nodes
from accessio.llm.overlaps import label_connected_components, iter_shingle_sets
from accessio.llm.words import Words
from accessio.operators.components import connected_components
from accessio.operators.frames import distinct_keys, aggregate_by_key
from accessio.operators.keys import repoint
from accessio.operators.membership import bloom_prefilter
from accessio.runtime.scratch import materialize

BLOCK_TEXTS = 400
BLOCK_BYTES = 2**21


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    forest: LshForest = LshForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each ``doc_id`` with its link count ``n_links`` and its cluster's ``class_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    forest's threshold. A shingle is ``shingle_size`` words, without normalization, and ``class_id``
    is the smallest id in the connected component. There are no false positives, and a link is
    missed with probability at most one minus the forest's recall.

    A text shorter than one shingle is linked only to texts with the same words. A text that is null
    or has no words is never linked. Empty input gives empty output. See ``corpus`` for how document
    ids and extra columns are handled.
    """
    texts_df = prepare_binary_texts(docs)
    schema = "doc_id long, content binary, n_bytes long, signature binary"
    signatures_df = materialize(
        texts_df.mapInArrow(partial(_compute_signatures, shingle_size, forest), schema)
    )
    distinct_df = materialize(
        signatures_df.groupBy("content").agg(
            F.min("doc_id").alias("text_id"),
            F.count("*").alias("copies"),
            F.min("n_bytes").alias("n_bytes"),
            first("signature").alias("signature"),
        )
    )
    members_df = materialize(
        find_shared_nodes(forest, distinct_df.filter("signature IS NOT NULL"))
    )
    threshold = Fraction(forest.threshold).limit_denominator(10**6)
    texts_df = texts_df.withColumnRenamed("doc_id", "text_id")
    members_df = _prune_oversized_nodes(
        members_df, texts_df, shingle_size, threshold, block_texts
    )
    matches_df = _verify_candidates(
        members_df,
        _group_by_hub(members_df, distinct_df, block_texts),
        texts_df,
        shingle_size,
        threshold,
    )
    return (
        signatures_df.select("doc_id", "content")
        .join(distinct_df.join(_merge_tiles(matches_df), "text_id", "left"), "content")
        .select(
            "doc_id",
            coalesce("leader", "text_id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )


def _prune_oversized_nodes(
    members_df: DataFrame,
    texts_df: DataFrame,
    size: int,
    threshold: Fraction,
    block_texts: int,
) -> DataFrame:
    """Remove texts from nodes larger than one block if they cannot have a link in those nodes."""
    is_oversized = col("size") > block_texts
    oversized_members_df = members_df.filter(is_oversized).select("text_id")
    if not (count := oversized_members_df.count()):
        return members_df
    texts_df = texts_df.join(
        broadcast_if_small(oversized_members_df, count), "text_id", "semi"
    )
    isolated_df = find_isolated_texts(texts_df, size, threshold).toDF("loner")
    is_isolated = is_oversized & (col("text_id") == col("loner"))
    return materialize(members_df.join(isolated_df, is_isolated, "anti"))


def _verify_candidates(
    members_df: DataFrame,
    candidates_df: DataFrame,
    texts_df: DataFrame,
    size: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``links`` count and component ``leader`` of each ``text_id`` per tile or core."""
    texts_df = bloom_prefilter(texts_df, candidates_df.select("text_id"))
    assignments_df = _assign_blocks(
        candidates_df.withColumn("core", lit(None).cast("long"))
    )
    if not (multi_block_df := assignments_df.filter("parts > 1")).isEmpty():
        cores_df = find_cluster_cores(multi_block_df, texts_df, size, threshold)
        assignments_df = _assign_blocks(candidates_df.join(cores_df, "text_id", "left"))
    tile_keys = {"low": least("block", "met"), "high": greatest("block", "met")}
    tiles_df = texts_df.join(
        _find_candidate_blocks(members_df, assignments_df), "text_id"
    ).withColumn("met", explode("met"))
    tiles_df = (
        tiles_df.withColumns(tile_keys)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "text_id")
    )
    compare = partial(_compare_tiles, size, threshold)
    matches_df = tiles_df.mapInArrow(compare, "text_id long, leader long, links long")
    return materialize(matches_df.unionByName(_count_core_links(assignments_df)))


def _group_by_hub(
    members_df: DataFrame, distinct_df: DataFrame, block_texts: int
) -> DataFrame:
    """Return each candidate's minimum ``hub``, its ``copies`` and its ``share`` of a block."""
    hubs_df = aggregate_by_key(members_df, ["text_id"], F.min("hub").alias("hub"))
    # Peripheral texts in a large group connect to its central hub only through other hubs.
    candidates_df = repoint(repoint(hubs_df, "hub", hubs_df), "hub", hubs_df).join(
        distinct_df, "text_id"
    )
    block_fraction = greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / block_texts)).cast(
        "decimal(18,9)"
    )
    return materialize(
        candidates_df.select("text_id", "hub", "copies", block_fraction.alias("share"))
    )


def _assign_blocks(candidates_df: DataFrame) -> DataFrame:
    """Assign each text to a ``block`` by hash partitioning.

    A hub's core and non-core texts are split separately, each into the fewest ``parts`` needed.
    """
    candidates_df = candidates_df.withColumn("group", xxhash64("hub", "core"))
    block_counts_df = aggregate_by_key(
        candidates_df, ["group"], ceil(F.sum("share")).cast("long").alias("parts")
    )
    block_id = xxhash64("group", pmod(xxhash64("text_id"), "parts"))
    return materialize(
        candidates_df.join(block_counts_df, "group").withColumn("block", block_id)
    )


def _count_core_links(assignments_df: DataFrame) -> DataFrame:
    core_texts_df = assignments_df.filter("core IS NOT NULL")
    cores_df = aggregate_by_key(
        core_texts_df,
        ["core"],
        F.min("text_id").alias("leader"),
        F.sum("copies").alias("all"),
    )
    return core_texts_df.join(cores_df, "core").selectExpr(
        "text_id", "leader", "`all` - copies AS links"
    )


def _find_candidate_blocks(
    members_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Collect in ``met`` the blocks that share a node with each text, excluding its own core's."""
    entries_df = members_df.select("text_id", "node").join(assignments_df, "text_id")
    node_blocks_df = materialize(
        entries_df.select("node", "group", "core", "block").distinct()
    )
    node_groups_df = distinct_keys(node_blocks_df, ["node", "group", "core"]).toDF(
        "node", "visitor", "own_core"
    )
    group_blocks_df = node_groups_df.join(node_blocks_df, "node").filter(
        "(core = own_core) IS NOT TRUE"
    )
    group_blocks_df = aggregate_by_key(
        group_blocks_df, ["node", "visitor"], collect_set("block")
    ).toDF("node", "group", "met")
    candidate_blocks = array_distinct(flatten(collect_list("met"))).alias("met")
    return (
        entries_df.join(group_blocks_df, ["node", "group"])
        .groupBy("text_id", "copies", "block")
        .agg(candidate_blocks)
    )


def _merge_tiles(matches_df: DataFrame) -> DataFrame:
    """Sum each ``text_id``'s ``links`` across tiles and resolve its cluster's global ``leader``."""
    totals_df = aggregate_by_key(
        matches_df,
        ["text_id"],
        F.min("leader").alias("b"),
        F.sum("links").alias("links"),
    )
    edges_df = matches_df.join(totals_df, "text_id").select(
        col("leader").alias("a"), "b"
    )
    # Most local leaders have the same minimum leader as their texts, leaving few edges to contract.
    components_df = connected_components(
        repoint(edges_df, "a", totals_df.drop("links"))
    )
    min_ids_df = aggregate_by_key(
        components_df, ["component"], F.min("node").alias("least")
    )
    leader_mapping_df = components_df.join(min_ids_df, "component").select(
        col("node").alias("b"), "least"
    )
    leader = coalesce("least", "b").alias("leader")
    return totals_df.join(leader_mapping_df, "b", "left").select(
        "text_id", leader, "links"
    )


def _compute_signatures(
    size: int, forest: LshForest, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words, texts = Words(block["text"]), block["text"].to_pylist()
        rows, window_starts = words.windows(size)
        signatures: list[bytes | None] = [None] * len(block)
        if len(rows):
            text_starts = find_run_bounds(rows)[:-1]
            shingle_hashes = rolling_hashes(words.hashes(), size)[window_starts]
            for row, signature in zip(
                rows[text_starts], forest.signatures(shingle_hashes, text_starts)
            ):
                signatures[row] = signature.tobytes()
        # A text with no words is keyed by its id, which cannot collide with a digest.
        content_keys = [
            (
                hashlib.sha256(
                    text if word_count >= size else b" ".join(text.split())
                ).digest()
                if word_count
                else b"%d" % doc_id
            )
            for doc_id, text, word_count in zip(
                block["doc_id"].to_pylist(), texts, words.counts
            )
        ]
        columns = {
            "doc_id": block["doc_id"],
            "content": pa.array(content_keys, pa.binary()),
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "signature": pa.array(signatures, pa.binary()),
        }
        yield pa.record_batch(columns)


def _compare_tiles(
    size: int, threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_grouped_blocks(batches, ["low", "high"], "text"):
        ids, copies, block, low, high = (
            tiles[name].to_numpy()
            for name in ("text_id", "copies", "block", "low", "high")
        )
        leaders = np.empty_like(ids)
        link_counts = np.empty_like(ids)
        for tile, shingle_sets in iter_shingle_sets(
            tiles["text"], size, find_run_bounds(low, high)
        ):
            adjacency = shingle_sets.links(threshold)
            # Links within a block are counted only in the tile that pairs the block with itself.
            if low[tile.start] != high[tile.start]:
                adjacency &= block[tile, None] != block[tile]
            leaders[tile] = ids[tile][label_connected_components(adjacency)]
            link_counts[tile] = adjacency @ copies[tile]
        result = pa.record_batch(
            {"text_id": ids, "leader": leaders, "links": link_counts}
        )
        yield result.filter(link_counts > 0)
