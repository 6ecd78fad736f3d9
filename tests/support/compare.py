"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from accessio.model.spec import Table
from accessio.model.specimens import COLLECTION
from accessio.sources.warehouse import Warehouse


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row. Floats are compared to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            f"{value + 0.0:.9f}" if isinstance(value, float) else value for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    surplus = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not surplus and not missing, (
        f"{len(surplus)} surplus, such as {surplus[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB query result."""
    actual = actual_df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_maps(
    spark: SparkSession, transform: Callable[[str], Column], cases: Mapping
) -> None:
    """Assert that ``transform`` maps each input string in ``cases`` to its expected value."""
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(list(cases), pa.string())})
    )
    results = input_df.select("text", transform("text")).toArrow()
    assert dict(zip(*(column.to_pylist() for column in results.columns))) == cases


def stored_ids(warehouse: Warehouse, table: Table) -> list[int]:
    """Reopen the warehouse and return the table's committed ids in sorted order."""
    df = Warehouse(warehouse.spark, warehouse.root).read(table)
    return sorted(row_id for (row_id,) in df.select(table.id).collect())


def assert_same_tables(
    warehouse: Warehouse, get_expected: Callable, *tables: Table
) -> None:
    """Reopen the warehouse and assert that each table matches ``get_expected(table)``.

    Checks all collection tables if none are given.
    """
    reopened = Warehouse(warehouse.spark, warehouse.root)
    for table in tables or COLLECTION.tables:
        assert_same_rows(reopened.read(table), get_expected(table))
