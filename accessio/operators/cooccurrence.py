"""Find item pairs that share at least two groups, without self-joining the largest group.

Groups are ordered by size. Every group two items share, except the last, precedes each item's own
last group. Each item's last group can therefore be excluded from candidate generation, and one
lookup per pair restores the exact count. The largest group is last for all its items and generates
no pairs; other groups generate a pair only if both items also occur in a larger group. This is the
prefix filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from accessio.operators.frames import aggregate_by_key
from accessio.operators.keys import mark_matches
from accessio.runtime.scratch import materialize

# Large groups self-join in square tiles of about this many items per side, one join key per tile.
TILE_ITEMS = 256


def find_cooccurring_pairs(rows: DataFrame, group: str, item: str) -> DataFrame:
    """Return pairs ``a`` < ``b`` with at least 2 ``shared`` groups and their ``jaccard`` index."""
    memberships = rows.select(
        col(group).alias("group"), col(item).alias("item")
    ).distinct()
    group_sizes = aggregate_by_key(memberships, ["group"], count("*").alias("size"))
    memberships = materialize(memberships.join(group_sizes, "group"))

    sort_key = struct("size", "group")
    item_stats = aggregate_by_key(
        memberships, ["item"], count("*").alias("groups"), F.max(sort_key).alias("last")
    )
    item_stats = materialize(item_stats)
    prefixes = (
        memberships.filter("size > 1")
        .join(item_stats, "item")
        .filter(sort_key < col("last"))
    )
    pairs = _pairs_by_tile(prefixes).groupBy("a", "b").agg(count("*").alias("early"))
    for side in ("a", "b"):
        pairs = pairs.join(
            item_stats.toDF(side, f"groups_{side}", f"last_{side}"), side
        )

    # The only shared group that may be uncounted is the earlier of the two items' last groups.
    probe_item = when(col("last_a") < col("last_b"), col("b")).otherwise(col("a"))
    probes = pairs.withColumns(
        {"group": least("last_a", "last_b")["group"], "item": probe_item}
    )
    shared_count = col("early") + col("late").cast("bigint")
    jaccard = shared_count / (col("groups_a") + col("groups_b") - shared_count)
    return (
        mark_matches(probes, memberships, ["group", "item"], "late")
        .filter(shared_count >= 2)
        .select("a", "b", shared_count.alias("shared"), jaccard.alias("jaccard"))
    )


def _pairs_by_tile(df: DataFrame) -> DataFrame:
    num_buckets = ceil(col("size") / TILE_ITEMS)
    bucket = pmod(xxhash64("item"), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    left_df = df.select(
        "group", col("item").alias("a"), bucket.alias("row"), all_buckets.alias("col")
    )
    right_df = df.select(
        "group", col("item").alias("b"), all_buckets.alias("row"), bucket.alias("col")
    )
    return left_df.join(right_df, ["group", "row", "col"]).filter("a < b")
