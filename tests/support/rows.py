"""Builders for small test datasets. All names and places are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from accessio.model.order_lines import LINE_ITEM, ORDERS, PART, SUPPLIER
from accessio.model.spec import Table
from accessio.model.specimens import (
    COLLECTION,
    GATHERING,
    IMPORT_LINES,
    REPAIRED_QUARANTINE,
    SPECIMEN,
    STAGING,
    TAXON,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

INPUT_TABLES = (
    STAGING,
    IMPORT_LINES,
    REPAIRED_QUARANTINE,
    *COLLECTION.tables,
    *(table.call_log for table in (SPECIMEN, TAXON, GATHERING)),
    LINE_ITEM,
    ORDERS,
    PART,
    SUPPLIER,
)

BASE_DATE = date(1991, 1, 13)

BASE_RECORD = {
    "specimen_id": 1,
    "specimen_description": "leaf",
    "specimen_cost": "10.50",
    "taxon_id": 100,
    "kingdom_name": "Plantae",
    "phylum_division_name": "Magnoliophyta",
    "class_name": "Magnoliopsida",
    "order_name": "Fabales",
    "family_name": "Fabaceae",
    "genus_name": "Inga",
    "species_name": "vera",
    "scientific_name": "Inga vera",
    "gathering_date": BASE_DATE,
    "gathering_responsible": "Ana",
    "site_id": 2216,
    "latitude": "10.30",
    "longitude": "-84.80",
    "site_description": "ridge",
    "batch_no": 1,
}


def record(specimen_id: int | None = 1, **changes: object) -> dict:
    """Return a complete, valid staging row with the given field overrides."""
    return BASE_RECORD | {"specimen_id": specimen_id} | changes


def base_record_tables() -> dict[str, list[dict]]:
    """Return the rows of the five collection tables after loading ``record()``."""
    row = record(name="Ana", gathering_responsible_id=1, gathering_id=1)
    return {table.name: [row] for table in COLLECTION.tables}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with null."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_collection(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, tables.pop(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
