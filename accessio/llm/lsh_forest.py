"""Generate near-duplicate candidates with a forest of MinHash prefix tries.

Each tree maps a text to a path of its own MinHash labels (Bawa, Condie and Ganesan, "LSH Forest",
2005). The sorted paths form a trie in which a node is a range of paths with a common prefix. Texts
with similarity s share a node at depth d with probability s ** d. The search starts at full depth
and shortens the prefix, one tree and one label at a time, until a pair at the similarity threshold
collides in at least one tree with the target probability. Each step picks the tree that adds the
fewest candidates, so trees whose labels come from common boilerplate keep longer prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, substring, xxhash64

from accessio.llm.hashing import mix64
from accessio.operators.frames import aggregate_by_key
from accessio.runtime.scratch import materialize

LABEL_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries, ``depth`` labels deep, targeting ``recall`` at ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        if self.recall_at([1] * self.trees) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_at(self, depths: list[int]) -> float:
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    @property
    def shallowest(self) -> int:
        """Minimum depth: one less than the required uniform depth, so some trees can be deeper."""
        depths = range(1, self.depth + 1)
        return max(
            max(d for d in depths if self.recall_at([d] * self.trees) >= self.recall)
            - 1,
            1,
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of MinHash labels, ordered by tree, per non-empty run of shingle hashes."""
        hashes = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        minhashes = np.empty((len(seeds), len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(
            minhashes, mix64(seeds).astype(np.uint32) | np.uint32(1)
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return minhashes.T.astype(f"<u{LABEL_BYTES}", order="C")

    def choose_depths(self, pair_counts: Mapping[tuple[int, int], float]) -> list[int]:
        """Choose each tree's prefix length from candidate pair counts keyed by (tree, depth)."""
        depths = [self.depth] * self.trees
        min_depth = self.shallowest

        def marginal_cost(tree: int) -> float:
            depth = depths[tree]
            added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
                (tree, depth), 0
            )
            gain = math.log(
                (1 - self.threshold**depth) / (1 - self.threshold ** (depth - 1))
            )
            return (1 + added_pairs) / gain

        while self.recall_at(depths) < self.recall:
            eligible_trees = (
                tree for tree in range(self.trees) if depths[tree] > min_depth
            )
            depths[min(eligible_trees, key=marginal_cost)] -= 1
        return depths


def find_shared_nodes(forest: LshForest, signatures: DataFrame) -> DataFrame:
    """Find the trie nodes shared by multiple texts, based on their ``signature``.

    Returns one row per ``node`` and ``text_id``, with the node's ``size`` and lowest id (``hub``).
    """
    tries = _sort_trie_paths(forest, signatures)
    levels = explode(lit(list(range(forest.shallowest, forest.depth + 1)))).alias(
        "depth"
    )
    nodes = materialize(
        tries.select("*", levels)
        .groupBy("tree", "depth", _node_hash(col("depth")))
        .agg(count("*").alias("size"), F.min("text_id").alias("hub"))
        .filter("size > 1")
    )
    # Safe to collect: only one row per tree and depth.
    pair_counts = nodes.groupBy("tree", "depth").agg(
        F.sum(col("size") / 2 * (col("size") - 1))
    )
    depths = forest.choose_depths(
        {(tree, depth): n for tree, depth, n in pair_counts.collect()}
    )
    selected_depth = lit(depths)[col("tree")]
    selected_nodes = nodes.filter(col("depth") == selected_depth).select(
        "node", "size", "hub"
    )
    return tries.select("text_id", _node_hash(selected_depth)).join(
        selected_nodes, "node"
    )


def _sort_trie_paths(forest: LshForest, signatures: DataFrame) -> DataFrame:
    """Sort paths in trie order, dropping those whose prefix is unique even at the minimum depth."""
    path_bytes = LABEL_BYTES * forest.depth
    path = substring("signature", col("tree") * path_bytes + 1, path_bytes).alias(
        "path"
    )
    trees = explode(lit(list(range(forest.trees)))).alias("tree")
    paths = signatures.select("text_id", "signature", trees).select(
        "text_id", "tree", path
    )
    paths = paths.select("*", _node_hash(lit(forest.shallowest)))
    shared_nodes = aggregate_by_key(paths, ["node"], count("*").alias("size")).filter(
        "size > 1"
    )
    tries = paths.join(shared_nodes, "node", "semi").drop("node")
    return materialize(tries.sortWithinPartitions("tree", "path"))


def _node_hash(depth: Column) -> Column:
    return xxhash64("tree", substring("path", 1, depth * LABEL_BYTES)).alias("node")
