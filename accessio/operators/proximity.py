"""Link points within a given radius of each other, at any point density.

Space is divided into grid cells small enough that all points in a cell are within the radius and
need no comparison. Two nearby cells are linked if any pair of their points is, which can often be
decided from their bounding boxes. Otherwise both are subdivided and checked again, down to single
points if necessary. Each box has a bounded number of sub-boxes, so no step cross joins the points
of two dense cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from accessio.operators.frames import distinct_keys, union_all
from accessio.operators.keys import filter_new_keys
from accessio.runtime.scratch import materialize

AXES = ("x", "y", "z")

# A cell's side is just under radius / sqrt(3), so linked cells are at most this many cells apart.
CELL_REACH = 2
# The neighbour search joins cells within blocks of this many cells per side.
BLOCK_CELLS = 8
# Boxes of up to FEW_POINTS split into single points, larger ones into PARTS_PER_SIDE per axis.
FEW_POINTS = 32
PARTS_PER_SIDE = 4


def link_nearby(points: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Reduce points (``id``, ``x``, ``y``, ``z``) to a graph with the same connected components.

    Returns each point's ``id`` and ``cell``, and the edges (``a``, ``b``) between cells. Cells and
    boxes are identified by their lowest point id.
    """
    side_length = radius / math.sqrt(3) * 0.999
    boxes, members = _split(points.withColumn("box", lit(0)), _grid_cell(side_length))
    cells = members.select("id", col("box").alias("cell"))
    pairs = _neighbouring_cell_pairs(boxes)

    edges = []
    while True:
        candidates = pairs.filter(min_distance_squared() <= radius**2)
        all_within_radius = (max_distance_squared() <= radius**2).alias("sure")
        box_ids = (
            col(f"{side}.head").alias(f"{side}_box") for side in ("left", "right")
        )
        classified = materialize(
            candidates.select("a", "b", *box_ids, all_within_radius)
        )
        edges.append(distinct_keys(classified.filter("sure"), ["a", "b"]))
        unresolved = filter_new_keys(
            classified.filter("NOT sure"), edges[-1], ["a", "b"]
        )
        if unresolved.isEmpty():
            return cells, union_all(edges)

        side_length /= PARTS_PER_SIDE
        boxes_to_split = unresolved.select(
            explode(array("left_box", "right_box")).alias("box")
        )
        members = members.join(
            distinct_keys(boxes_to_split, ["box"]), "box", "left_semi"
        )
        singleton_key = struct(*(col("id").alias(axis) for axis in AXES))
        split_key = when(col("size") <= FEW_POINTS, singleton_key).otherwise(
            _grid_cell(side_length)
        )
        boxes, members = _split(members, split_key)
        pairs = unresolved
        for side in ("left", "right"):
            sub_boxes = boxes.select(
                col("box").alias(f"{side}_box"), _bounds().alias(side)
            )
            pairs = pairs.join(sub_boxes, f"{side}_box")


def _grid_cell(side_length: float) -> Column:
    return struct(*(floor(col(axis) / side_length).alias(axis) for axis in AXES))


def _split(members: DataFrame, split_key: Column) -> tuple[DataFrame, DataFrame]:
    """Split each box by ``split_key``; return the new bounding boxes and their points."""
    keyed_points = members.select("id", *AXES, "box", split_key.alias("part"))
    boxes = materialize(
        keyed_points.groupBy("box", "part").agg(
            F.min("id").alias("head"),
            count("*").alias("size"),
            *bounding_box_aggregates(),
        )
    )
    joined = keyed_points.join(boxes, ["box", "part"])
    return boxes, joined.select("id", *AXES, col("head").alias("box"), "size")


def _bounds() -> Column:
    return struct("head", "low", "high")


def _neighbouring_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each candidate pair of nearby cells once, joining on blocks of bounded size."""

    def block_index(axis: str, offset: int) -> Column:
        return floor((col(f"part.{axis}") + offset) / BLOCK_CELLS)

    block_coords = (block_index(axis, 0).alias(axis) for axis in AXES)
    left_cells = cells.select(_bounds().alias("left"), *block_coords)
    right_cells = cells
    for axis in AXES:
        nearby_blocks = sequence(
            block_index(axis, -CELL_REACH), block_index(axis, CELL_REACH)
        )
        right_cells = right_cells.withColumn(axis, explode(nearby_blocks))
    pairs = left_cells.join(
        right_cells.select(_bounds().alias("right"), *AXES), list(AXES)
    )
    return pairs.withColumns({"a": col("left.head"), "b": col("right.head")}).filter(
        "a < b"
    )


def _axis_gap(bound: str, other_bound: str, axis: str) -> Column:
    """Return the most that either box's ``bound`` exceeds the other's ``other_bound``, or 0."""
    return greatest(
        col(f"left.{bound}.{axis}") - col(f"right.{other_bound}.{axis}"),
        col(f"right.{bound}.{axis}") - col(f"left.{other_bound}.{axis}"),
        lit(0.0),
    )


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a bounding box."""
    corners = {"low": F.min, "high": F.max}
    return [
        struct(*(agg_fn(a).alias(a) for a in AXES)).alias(name)
        for name, agg_fn in corners.items()
    ]


def min_distance_squared() -> Column:
    """Return the minimum squared distance between the ``left`` and ``right`` bounding boxes."""
    return sum(_axis_gap("low", "high", axis) ** 2 for axis in AXES)


def max_distance_squared() -> Column:
    """Return the maximum squared distance between the ``left`` and ``right`` bounding boxes."""
    return sum(_axis_gap("high", "low", axis) ** 2 for axis in AXES)
