"""Compute exact nearest-neighbour distances and group diameters without comparing all pairs.

Each group's points are ranked along a space-filling curve and packed into a bounding-box tree with
limited fan-out. Box pairs are traversed level by level and pruned as soon as their distance bounds
rule them out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    explode,
    floor,
    greatest,
    lit,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    when,
)

from accessio.functions.geo import EARTH_RADIUS_M
from accessio.operators.frames import distinct_keys, aggregate_by_key
from accessio.operators.numbering import get_max_value
from accessio.operators.proximity import (
    AXES,
    bounding_box_aggregates,
    min_distance_squared,
    max_distance_squared,
)
from accessio.operators.running import RunningSum, with_running_aggregates
from accessio.runtime.scratch import materialize, scoped

# Each bounding box has up to 2 ** PART_BITS children.
PART_BITS = 3
CURVE_STEPS = 2**20 - 1


@scoped
def nearest_distances(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the Euclidean nearest-neighbour ``distance`` for each location within its ``group``.

    Coincident points have distance 0. Groups with a single point are omitted.
    """
    locations = materialize(points.groupBy(*group, *AXES).count())
    has_neighbour = (col("left.box") != col("right.box")) | (col("left.count") > 1)

    def prune_distant_pairs(pairs: DataFrame) -> DataFrame:
        box_window = Window.partitionBy(*group, "left.box")
        upper_bound = F.min(when(has_neighbour, max_distance_squared())).over(
            box_window
        )
        return pairs.withColumn("reach", upper_bound).filter(
            min_distance_squared() <= col("reach")
        )

    pairs = _traverse_box_pairs(locations, group, prune_distant_pairs).filter(
        has_neighbour
    )
    by_location = pairs.groupBy(
        *group, *(col(f"left.low.{axis}").alias(axis) for axis in AXES)
    )
    return by_location.agg(sqrt(F.min(min_distance_squared())).alias("distance"))


@scoped
def diameters_beyond(
    points: DataFrame, group: Sequence[str], limit: float
) -> DataFrame:
    """Return the maximum Euclidean ``distance`` within each ``group``, if it exceeds ``limit``."""
    diagonal_squared = sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES)
    candidates = aggregate_by_key(
        points, group, (diagonal_squared > limit**2).alias("is_wide")
    ).filter("is_wide")
    locations = materialize(
        points.join(candidates, list(group)).groupBy(*group, *AXES).count()
    )

    def prune_close_pairs(pairs: DataFrame) -> DataFrame:
        lower_bound = greatest(F.max(min_distance_squared()), lit(limit**2)).alias(
            "sure"
        )
        bounded_df = pairs.join(
            aggregate_by_key(pairs, group, lower_bound), list(group)
        )
        return bounded_df.filter(max_distance_squared() >= col("sure"))

    pairs = _traverse_box_pairs(locations, group, prune_close_pairs).filter(
        min_distance_squared() > limit**2
    )
    return pairs.groupBy(*group).agg(
        sqrt(F.max(min_distance_squared())).alias("distance")
    )


def _traverse_box_pairs(
    locations: DataFrame, group: Sequence[str], prune: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the leaf pairs ``left``, ``right`` that remain after pruning each internal level."""
    ranked_df = materialize(
        with_running_aggregates(
            locations, group, [_z_order_index(), *AXES], rank=RunningSum(lit(1))
        )
    )

    def expand_children(pairs: DataFrame, shift: int) -> DataFrame:
        boxes = ranked_df.groupBy(*group, shiftright("rank", shift).alias("box"))
        boxes = boxes.agg(F.sum("count").alias("count"), *bounding_box_aggregates())
        children = collect_list(struct("box", "count", "low", "high")).alias("parts")
        boxes = boxes.withColumn("whole", shiftright("box", PART_BITS))
        parents = aggregate_by_key(boxes, [*group, "whole"], children)
        for side in ("left", "right"):
            pairs = pairs.join(
                parents.toDF(*group, f"{side}_box", side), [*group, f"{side}_box"]
            )
        return pairs.withColumn("left", explode("left")).withColumn(
            "right", explode("right")
        )

    pairs = distinct_keys(ranked_df, group).withColumns(
        {"left_box": lit(0), "right_box": lit(0)}
    )
    for shift in reversed(
        range(PART_BITS, get_max_value(ranked_df, "rank", 0).bit_length(), PART_BITS)
    ):
        candidates = prune(expand_children(pairs, shift)).select(
            *group, "left.box", "right.box"
        )
        pairs = materialize(candidates.toDF(*pairs.columns))
    return expand_children(pairs, 0)


def _z_order_index() -> Column:
    """Compute the Z-order index. Parsing binary as octal spaces the bits to interleave 3 axes."""
    grid_coords = (
        floor((col(axis) / EARTH_RADIUS_M + 1) / 2 * CURVE_STEPS) for axis in AXES
    )
    spread_bits = (conv(F.bin(coord), 8, 10).cast("bigint") for coord in grid_coords)
    return sum(shiftleft(bits, shift) for shift, bits in enumerate(spread_bits))
