"""Open the Parquet folders and warehouses that jobs read from and write to."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from accessio.model.spec import Table
from accessio.operators.numbering import get_max_value
from accessio.runtime.filesystem import Folder
from accessio.runtime.scratch import new_folder
from accessio.sources.warehouse import VERSIONS_DIR, Warehouse


class ParquetFolder:
    """A read-only folder with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*self.paths(table))

    def last_id(self, table: Table) -> int:
        return get_max_value(self.read(table), table.id, 0)

    def recorded_last_id(self, table: Table) -> None:
        """Return None, since plain Parquet files have no stored id counter."""


def open_tables(spark: SparkSession, path: str) -> ParquetFolder | Warehouse:
    """Open ``path`` as a warehouse if it is versioned, otherwise as a folder of Parquet inputs."""
    folder = Folder(spark, path)
    return (Warehouse if folder.holds(VERSIONS_DIR) else ParquetFolder)(
        spark, folder.path
    )


def open_warehouse(spark: SparkSession, path: str | None = None) -> Warehouse:
    """Open the warehouse at ``path``, defaulting to a new one in the shared scratch folder."""
    return Warehouse(spark, path or new_folder(spark, "warehouse"))


def create_working_copy(
    source: ParquetFolder | Warehouse, tables: Iterable[Table], path: str | None = None
) -> Warehouse:
    """Open a warehouse and shallow-clone any missing ``tables`` into it from ``source``.

    The clones reference the source files, so the cost does not depend on data size.
    """
    warehouse = open_warehouse(source.spark, path)
    with warehouse.transaction() as txn:
        for table in tables:
            if not txn.holds(table):
                txn.adopt(table, source.paths(table), source.recorded_last_id(table))
    return warehouse
