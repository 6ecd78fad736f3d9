"""Measuring how far some columns of a table determine others."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from accessio.functions.logic import quoted
from accessio.operators import running
from accessio.operators.frames import label_positions, union_all

# One task counts about so many values of gathered rows.
CELLS_PER_TASK = 3_000_000
# Of the crowded keys, so many are divided among tasks. Any other has less than that share of rows.
MAX_SPLIT_KEYS = 1000


class DependencyGroup(NamedTuple):
    """Columns that are examined together: each of the ``keys`` with each of the ``dependents``."""

    keys: Sequence[str]
    dependents: Sequence[str]
    repeats: bool = True
    gathered: bool = False

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [
            (key, name) for key in self.keys for name in self.dependents if name != key
        ]


def measure_dependencies(
    rows: DataFrame, bundles: Sequence[DependencyGroup]
) -> DataFrame:
    """How far the non-null values of each ``key_column`` determine each ``dependent_column``.

    ``broken_keys`` counts the keys with several dependent values, null being one.
    ``minority_rows`` is the least number of rows whose removal would make the dependency hold.

    How the pairs are bundled does not affect the result. But the rows are counted down to each
    bundle's distinct versions first, so it pays to bundle columns that tend to vary together. For
    a bundle that hardly ``repeats``, that step is left out.

    A ``gathered`` bundle has one key, by which its rows are shuffled once and whole instead of
    value by value. The rows are read several times for that, since crowded keys are kept apart.
    """
    key_types = {dict(rows.dtypes)[key] for bundle in bundles for key in bundle.keys}
    key_type = key_types.pop() if len(key_types) == 1 else "string"
    pairs, cells, minorities = [], [], []
    for bundle in bundles:
        position = col("position") + len(pairs)
        scattered = rows
        if bundle.gathered:
            gathered, scattered = _split_hot_keys(rows, *bundle.keys, len(bundle.pairs))
            counted = _count_minority_rows(_unpivot_pairs(gathered, bundle, key_type))
            minorities.append(counted.withColumn("position", position))
        cells.append(
            _unpivot_pairs(scattered, bundle, key_type).withColumn("position", position)
        )
        pairs += bundle.pairs
    measured = (
        union_all([*minorities, _count_minority_rows(union_all(cells))])
        .groupBy("position")
        .agg(count("*").alias("broken_keys"), F.sum("minority").alias("minority_rows"))
    )
    keys, dependents = zip(*pairs)
    return label_positions(
        measured, key_column=keys, dependent_column=dependents
    ).fillna(0)


def _split_hot_keys(
    rows: DataFrame, key: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """The rows of ordinary keys, partitioned by key, and the rows of crowded keys."""
    rows = rows.filter(isnotnull(key))
    sizes = rows.groupBy(key).count().filter(col("count") > running.CROWDED_ROWS)
    crowded = [value for value, _ in sizes.orderBy(desc("count")).take(MAX_SPLIT_KEYS)]
    is_crowded = col(key).isin(crowded) if crowded else lit(False)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, rows.count() * width // CELLS_PER_TASK)
    return rows.filter(~is_crowded).repartition(tasks, key), rows.filter(is_crowded)


def _count_minority_rows(cells: DataFrame) -> DataFrame:
    """For each broken key, the pair's ``position`` and the rows without the commonest value."""
    return (
        cells.groupBy("position", "key", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("position", "key")
        .agg((F.sum("count") - F.max("count")).alias("minority"))
        .filter("minority > 0")
        .drop("key")
    )


def _unpivot_pairs(
    rows: DataFrame, bundle: DependencyGroup, key_type: str
) -> DataFrame:
    """Per version and pair: the pair's ``position``, its ``key`` and ``value``, and a ``count``."""
    versions = rows.withColumn("count", lit(1))
    if bundle.repeats:
        versions = rows.groupBy(
            *dict.fromkeys([*bundle.keys, *bundle.dependents])
        ).count()
    cells = ", ".join(
        f"struct({position}, CAST({quoted(key)} AS {key_type}), CAST({quoted(name)} AS string))"
        for position, (key, name) in enumerate(bundle.pairs)
    )
    own = f"{quoted(bundle.keys[0])} AS _own"
    stacked = versions.selectExpr(
        f"inline(array({cells})) AS (position, key, value)", "count", own
    )
    if bundle.gathered:
        # Unlike its copy in the cell, the row's own key is known to be what partitions the rows.
        stacked = stacked.withColumn("key", col("_own").cast(key_type))
    return stacked.drop("_own").filter(isnotnull("key"))
