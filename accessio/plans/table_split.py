"""Propose a normalized schema for a dirty wide table, based only on its data.

Spark profiles the columns and measures their functional dependencies over all rows. These rules are
then applied to the resulting statistics, a few per column pair:

1. The column closest to unique, preferably an integer, is the key of the main table.
2. A low-cardinality column that approximately determines others becomes the key of a new table
   containing them. Integer columns are tried first, as the likeliest ids, then strings. Dates are
   never used as such keys, because sparse dates determine nearly everything by chance.
3. Columns whose combinations have low cardinality, though none determines the others, become a
   table with a generated id. So does a low-cardinality column of long text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from accessio.operators.cleaning import distinct_rows
from accessio.operators.dependencies import DependencyGroup, measure_dependencies
from accessio.operators.integrity import find_duplicate_key_rows
from accessio.operators.profiling import estimate_distinct, profile_columns
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize

# Maximum ratio of distinct values to rows for a column or column group to count as repeating.
REPEAT_RATIO_THRESHOLD = 0.5
# Repeating text with a mean length above this takes more space than a surrogate key would.
LONG_TEXT_LENGTH = 12

INTEGER_TYPES = ("int", "bigint")
TEXT_TYPES = ("string",)

PROPOSAL_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "role": pa.string(),
        "refers_to": pa.string(),
        "table_rows": pa.int64(),
        "strength": pa.float64(),
        "minority_rows": pa.int64(),
        "also_follows_from": pa.string(),
    }
)


@dataclass(frozen=True)
class ProposedTable:
    """A proposed table. Its key is a generated id if it is not a column of the wide table."""

    name: str
    key: str
    columns: tuple[str, ...]
    rows: int


class TableStats:
    """Column profiles and the dependency statistics collected so far for one table."""

    def __init__(self, rows: DataFrame, min_strength: float):
        self.rows = rows
        self.types = dict(rows.dtypes)
        self.min_strength = min_strength
        self.profile = {row.column_name: row for row in profile_columns(rows).collect()}
        self.total_rows = self.profile[rows.columns[0]].total_rows
        self.minority_rows: dict[tuple[str, str], int] = {}

    def distinct(self, name: str) -> int:
        return self.profile[name].distinct_values

    def filled(self, name: str) -> int:
        return self.total_rows - self.profile[name].null_rows

    def repeating(self, columns: Sequence[str]) -> list[str]:
        return [
            c
            for c in columns
            if 0 < self.distinct(c) <= REPEAT_RATIO_THRESHOLD * self.filled(c)
        ]

    def strength_with(self, key: str, dependent: str, minority_rows: int) -> float:
        """Score a dependency from 0 (no better than predicting the column's mode) to 1 (exact).

        Only repeated key values count, since a unique key trivially determines every column.
        """
        baseline_error_rate = (
            1 - self.profile[dependent].commonest_rows / self.total_rows
        )
        baseline_errors = (self.filled(key) - self.distinct(key)) * baseline_error_rate
        return max(1 - minority_rows / baseline_errors, 0.0) if baseline_errors else 0.0

    def strength(self, key: str, dependent: str) -> float | None:
        """Return the strength of a dependency, or None if it has not been measured."""
        minority_rows = self.minority_rows.get((key, dependent))
        return (
            None
            if minority_rows is None
            else self.strength_with(key, dependent, minority_rows)
        )

    def determines(self, key: str, dependent: str) -> bool:
        return (self.strength(key, dependent) or 0) >= self.min_strength

    def measure(self, rows: DataFrame, groups: Sequence[DependencyGroup]) -> None:
        """Measure dependencies on ``rows``, which may omit rows whose key is unique."""
        if groups := [group for group in groups if group.pairs]:
            for row in measure_dependencies(rows, groups).collect():
                self.minority_rows[row.key_column, row.dependent_column] = (
                    row.minority_rows
                )

    def measure_plausible(self, keys: Sequence[str], columns: Sequence[str]) -> None:
        """Prune dependencies with a cardinality sketch and measure the rest, which are the cheap ones.

        Each dependent value beyond a key's first accounts for at least one minority row.
        """
        pairs = DependencyGroup(keys, columns).pairs
        candidate_pairs = [
            (key, name)
            for (key, name), distinct_count in zip(
                pairs, estimate_distinct(self.rows, pairs)
            )
            if self.strength_with(key, name, distinct_count - self.distinct(key))
            >= self.min_strength
        ]
        groups = [
            DependencyGroup([key], [name for k, name in candidate_pairs if k == key])
            for key in keys
        ]
        self.measure(self.rows, groups)


def propose_split(wide_df: DataFrame, min_strength: float = 0.85) -> DataFrame:
    """Return the proposed schema, with one row per table and column.

    ``role`` is 'key', 'generated_key', 'foreign_key' or 'attribute'. ``strength`` measures how well
    the table's key determines the column, and ``minority_rows`` counts the rows that would have to
    be corrected first. ``also_follows_from`` names another attribute that determines the column,
    a transitive dependency on which the table could be split further.
    """
    stats = TableStats(wide_df, min_strength)
    tables = _propose_keyed_tables(stats)
    remaining_cols = [
        name
        for name in wide_df.columns
        if not any(name in table.columns for table in tables)
    ]
    repeating_cols = stats.repeating(remaining_cols)
    if group := _find_repeating_group(stats, repeating_cols):
        tables.append(group)
        remaining_cols = [
            *(name for name in remaining_cols if name not in group.columns),
            group.key,
        ]
    tables.append(_propose_main_table(stats, remaining_cols))
    proposal_rows = _build_proposal_rows(
        stats, _with_lookup_tables(tables, stats, repeating_cols)
    )
    return wide_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(proposal_rows, PROPOSAL_SCHEMA)
    )


def _strip_id_suffix(key: str) -> str:
    return key.removesuffix("_id")


def _propose_keyed_tables(evidence: TableStats) -> list[ProposedTable]:
    """Propose tables keyed by low-cardinality columns that determine other columns (rule 2)."""
    candidate_cols = evidence.repeating(evidence.rows.columns)

    def get_dependents(key: str) -> tuple[str, ...]:
        return tuple(name for name in candidate_cols if evidence.determines(key, name))

    tables = []
    for dtypes in (INTEGER_TYPES, TEXT_TYPES):
        keys = [name for name in candidate_cols if evidence.types[name] in dtypes]
        evidence.measure_plausible(keys, candidate_cols)
        # Process nested ids innermost first so each keeps its attributes. For text keys, start
        # with the one that has the most dependents.
        for key in sorted(
            keys, key=lambda key: len(get_dependents(key)), reverse=dtypes == TEXT_TYPES
        ):
            if key in candidate_cols and (dependents := get_dependents(key)):
                tables.append(
                    ProposedTable(
                        _strip_id_suffix(key), key, dependents, evidence.distinct(key)
                    )
                )
                candidate_cols = [
                    name for name in candidate_cols if name not in dependents
                ]
    return tables


def _find_repeating_group(
    evidence: TableStats, columns: list[str]
) -> ProposedTable | None:
    """Find the largest group with far fewer combinations than independent columns would have.

    A group repeats only if all its subsets do, so groups grow by one column until none repeats.
    """
    candidates = []
    repeating_groups = [(name,) for name in columns]
    while groups := _extend_groups(repeating_groups):
        repeating_groups = []
        for group, distinct_count in zip(
            groups, estimate_distinct(evidence.rows, groups)
        ):
            if 0 < distinct_count <= REPEAT_RATIO_THRESHOLD * evidence.total_rows:
                repeating_groups.append(group)
                if distinct_count <= REPEAT_RATIO_THRESHOLD * math.prod(
                    map(evidence.distinct, group)
                ):
                    name = "_".join(map(_strip_id_suffix, group))
                    candidates.append(
                        ProposedTable(name, f"{name}_id", group, distinct_count)
                    )
    return max(
        candidates, key=lambda part: (len(part.columns), -part.rows), default=None
    )


def _extend_groups(groups: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Return the groups of k + 1 columns whose k-column subsets are all in ``groups``."""
    candidates = (a + b[-1:] for a, b in combinations(groups, 2) if a[:-1] == b[:-1])
    known_groups = set(groups)
    return [
        group
        for group in candidates
        if known_groups.issuperset(combinations(group, len(group) - 1))
    ]


def _propose_main_table(evidence: TableStats, columns: list[str]) -> ProposedTable:
    """Propose the main table from the columns not assigned to another table (rule 1)."""
    source_cols = [name for name in columns if name in evidence.profile]
    keys = [
        name
        for name in source_cols
        if evidence.distinct(name) and not evidence.repeating([name])
    ]
    if not keys:
        return ProposedTable("record", "record_id", tuple(columns), evidence.total_rows)
    integer_keys = [name for name in keys if evidence.types[name] in INTEGER_TYPES]
    key = max(integer_keys or keys, key=evidence.distinct)
    evidence.measure(
        find_duplicate_key_rows(evidence.rows, [key]),
        [DependencyGroup([key], source_cols)],
    )
    non_key_cols = tuple(name for name in columns if name != key)
    return ProposedTable(
        _strip_id_suffix(key), key, non_key_cols, evidence.distinct(key)
    )


def _with_lookup_tables(
    tables: list[ProposedTable], evidence: TableStats, repeating_cols: list[str]
) -> list[ProposedTable]:
    """Move each long text column in ``repeating_cols`` to a lookup table, leaving a foreign key."""
    keys = {table.key for table in tables}
    long_text_cols = [
        name
        for name in repeating_cols
        if (evidence.profile[name].mean_length or 0) > LONG_TEXT_LENGTH
    ]
    id_cols = {name: f"{name}_id" for name in long_text_cols if name not in keys}
    return [
        *(
            ProposedTable(name, id_cols[name], (name,), evidence.distinct(name))
            for name in id_cols
        ),
        *(
            replace(table, columns=tuple(id_cols.get(c, c) for c in table.columns))
            for table in tables
        ),
    ]


def _find_transitive_determinants(
    evidence: TableStats, part: ProposedTable
) -> dict[str, str]:
    """Map each attribute of a table to the lowest-cardinality other attribute that determines it."""
    columns = [name for name in part.columns if name in evidence.profile]
    if part.key not in evidence.repeating(evidence.rows.columns) or len(columns) < 2:
        return {}
    versions = distinct_rows(evidence.rows, [part.key, *columns]).drop(part.key)
    attribute_stats = TableStats(materialize(versions), evidence.min_strength)
    by_cardinality_desc = DependencyGroup(
        sorted(attribute_stats.repeating(columns), key=attribute_stats.distinct)[::-1],
        columns,
    )
    attribute_stats.measure(attribute_stats.rows, [by_cardinality_desc])
    return {
        name: key
        for key, name in by_cardinality_desc.pairs
        if attribute_stats.determines(key, name)
    }


def _build_proposal_rows(
    evidence: TableStats, tables: list[ProposedTable]
) -> list[dict]:
    table_names_by_key = {table.key: table.name for table in tables}
    determinants = map_parallel(
        evidence.rows.sparkSession,
        tables,
        partial(_find_transitive_determinants, evidence),
    )
    proposal_rows = []
    for table in tables:
        table_fields = {"table_name": table.name, "table_rows": table.rows}
        role = "key" if table.key in evidence.profile else "generated_key"
        proposal_rows.append({**table_fields, "column_name": table.key, "role": role})
        proposal_rows += (
            {
                **table_fields,
                "column_name": name,
                "role": "foreign_key" if name in table_names_by_key else "attribute",
                "refers_to": table_names_by_key.get(name),
                "strength": evidence.strength(table.key, name),
                "minority_rows": evidence.minority_rows.get((table.key, name)),
                "also_follows_from": determinants[table].get(name),
            }
            for name in table.columns
        )
    return proposal_rows
