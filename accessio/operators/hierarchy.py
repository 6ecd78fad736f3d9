"""Operators for hierarchies stored as one column per level. ``levels`` is ordered highest first."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    when,
)

from accessio.functions.logic import all_not_null
from accessio.operators.frames import aggregate_by_key, stack
from accessio.runtime.scratch import materialize


def find_conflicting_parents(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each ``level``, ``name`` and ``parent`` where the name has multiple ``parents``."""
    edges = stack(
        {"level": level, "name": col(level), "parent": col(parent_level)}
        for parent_level, level in pairwise(levels)
    )
    edge_counts = (
        df.select(edges)
        .filter(all_not_null(["name", "parent"]))
        .groupBy("level", "name", "parent")
        .agg(count("*").alias("rows"))
    )
    parent_counts = aggregate_by_key(
        edge_counts, ["level", "name"], count("*").alias("parents")
    )
    return edge_counts.join(parent_counts.filter("parents > 1"), ["level", "name"])


def fill_ancestors(df: DataFrame, levels: Sequence[str], count_col: str) -> DataFrame:
    """Fill null levels where a name's parent is unambiguous, counting fills in ``count_col``.

    This is equivalent to iterating to a fixed point, where each iteration fills the null parents
    of names that had exactly one known parent at its start. A filled name can reveal a second
    parent, so the iteration in which it is filled matters. Since values only propagate upwards,
    one step per level is enough as long as each row tracks that iteration in ``_sweep``.
    """
    has_all_ancestors = all_not_null(levels[:-1])
    df = df.withColumns({count_col: lit(0), "_sweep": lit(0)})
    complete_df = df.filter(has_all_ancestors)
    incomplete_df = df.filter(~has_all_ancestors)

    for step, (level, parent_level) in enumerate(pairwise(reversed(levels))):
        known_parents = (
            complete_df.unionByName(incomplete_df)
            .filter(all_not_null([level, parent_level]))
            .groupBy(level, parent_level)
            .agg(F.min("_sweep").alias("_since"))
        )
        parent_counts = (
            count_if(col("_since") <= iteration) for iteration in range(step + 1)
        )
        parent_lookup = aggregate_by_key(
            known_parents,
            [level],
            min_by(parent_level, "_since").alias("_parent"),
            F.min("_since").alias("_since"),
            array(*parent_counts).alias("_parents"),
        )
        ready_iteration = greatest("_sweep", "_since")
        should_fill = isnull(parent_level) & get(
            "_parents", ready_iteration
        ).eqNullSafe(1)
        filled_df = incomplete_df.join(parent_lookup, level, "left").withColumns(
            {
                parent_level: when(should_fill, col("_parent")).otherwise(
                    col(parent_level)
                ),
                count_col: col(count_col) + should_fill.cast("int"),
                "_sweep": when(should_fill, ready_iteration + 1).otherwise(0),
            }
        )
        incomplete_df = materialize(filled_df.select(*df.columns))
    return complete_df.unionByName(incomplete_df).drop("_sweep")
