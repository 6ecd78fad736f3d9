"""Lossless export and import of a wide staging table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from accessio.functions.csv_fields import CSV_DIALECT
from accessio.model.spec import Table

FORMATS = ("parquet", "orc", "csv", "json")

# Multiline CSV files cannot be split across tasks, so limit the size of each file.
ROWS_PER_FILE = 500_000


def write_staging(df: DataFrame, path: str, file_format: str) -> None:
    """Write rows to a new folder. In CSV, null is an unquoted empty field; "" is quoted."""
    df.write.save(
        path,
        file_format,
        maxRecordsPerFile=ROWS_PER_FILE,
        **_format_options(file_format),
    )


def scan_staging(
    spark: SparkSession, path: str, file_format: str, table: Table
) -> DataFrame:
    """Read files with the table's declared schema, failing on any row that does not match it."""
    options = _format_options(file_format)
    if file_format == "csv":
        # Unquoted empty fields are always null. A random nullValue stops "" being read as null too.
        options |= {
            "multiLine": "true",
            "enforceSchema": "false",
            "nullValue": uuid4().hex,
        }
    return spark.read.load(path, file_format, table.schema, mode="FAILFAST", **options)


def _format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    return {**CSV_DIALECT, "header": "true"} if file_format == "csv" else {}
