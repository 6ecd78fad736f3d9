"""Conditions and comparisons over several columns at once.

Those that span a whole record are written as SQL text, which takes one call to the JVM instead of
several per column.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """True if every column has a value. Unlike ``dropna``, this reaches a Parquet scan."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def first_matching_label(**conditions: Column) -> Column:
    """The name of the first condition that holds, or null."""
    return coalesce(*(when(holds, label) for label, holds in conditions.items()))


def _with_null_flags(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))


def nulls_last_key(columns: Iterable[str]) -> Column:
    """One value that sorts like the columns in turn, ascending with nulls last."""
    return expr(f"struct({_with_null_flags(columns)})")


def fingerprint(columns: Iterable[str]) -> Column:
    """A 64-bit hash of the columns in which the position of a null counts."""
    return expr(f"xxhash64({_with_null_flags(columns)})")
