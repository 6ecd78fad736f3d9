"""Import delivered CSV files with one record per line, quarantining invalid lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    right,
    size,
    struct,
    substr,
    url_decode,
    when,
)

from accessio.functions.conversions import cast_to_type
from accessio.functions.csv_fields import is_well_formed, parse_csv_line
from accessio.model.spec import Field, Table
from accessio.operators.cleaning import PARSE_ERRORS_TYPE, CAST_ERRORS_COL, coerce
from accessio.runtime.filesystem import Folder

# Well below file system limits on name length.
FOLDER_NAME_LENGTH = 200
# Matches the part files that ``unpack_lines`` writes for one delivered file.
UNPACKED_FILE_PATTERN = r"\Afile_name=([^/]*)/part-[^/]*\z"

REJECTED_LINES = Table(
    "rejected_lines", (Field("file"), Field("line"), Field("faults", PARSE_ERRORS_TYPE))
)


class ImportResult(NamedTuple):
    """The typed ``records``, and the ``rejected`` lines with their source file and parse errors."""

    records: DataFrame
    rejected: DataFrame


def split_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Drop empty lines and headers, then split ``well_formed`` lines into string columns."""
    line = col("line")
    return (
        lines_df.filter(~line.isin("", ",".join(table.columns)))
        .withColumn("well_formed", is_well_formed(line, len(table.fields)))
        .withColumn(
            "_fields", when(col("well_formed"), parse_csv_line(line, table.columns))
        )
        .select(
            *lines_df.columns,
            "well_formed",
            *(f"_fields.{name}" for name in table.columns),
        )
    )


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse each data ``line`` into the table's typed columns, collecting errors in ``faults``.

    Each error holds the ``column_name`` and ``raw_value`` of a field that failed to cast, or
    'line' and the full line if the line is malformed.
    """
    casts = {
        f.name: cast_to_type(f.name, f.type) for f in table.fields if f.type != "string"
    }
    typed_df = coerce(split_lines(lines_df, table), casts)
    line_error = struct(
        lit("line").alias("column_name"), col("line").alias("raw_value")
    )
    errors = when(col("well_formed"), col(CAST_ERRORS_COL)).otherwise(array(line_error))
    return typed_df.withColumn("faults", errors).drop("well_formed", CAST_ERRORS_COL)


def explode_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return one row per error from ``parse_lines``, with ``column_name`` and ``raw_value``."""
    # With a plain inline, Spark would infer a filter that re-evaluates all the parsing.
    return parsed_df.select("*", inline_outer("faults")).filter(
        isnotnull("column_name")
    )


def import_folder(
    spark: SparkSession, csv_dir: str, table: Table, output_dir: str
) -> ImportResult:
    """Parse every file under ``csv_dir`` in one pass; large files are split across tasks.

    Writes Parquet to ``output_dir``, which must not exist yet. Typed records go to the
    ``outcome=accepted`` partition. Rejected lines go to ``outcome=rejected``, each with its file
    name relative to the delivery.
    """
    lines_df = spark.read.text(csv_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    path = url_decode(replace("file", lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(Folder(spark, csv_dir).path) + 2))
    file_name = regexp_replace(relative_path, UNPACKED_FILE_PATTERN, "$1")
    has_errors = size("faults") > 0
    parsed_df = parse_lines(lines_df, table).withColumns(
        {
            "file": when(has_errors, file_name),
            "line": when(has_errors, col("line")),
            "outcome": when(has_errors, "rejected").otherwise("accepted"),
        }
    )
    parsed_df.write.partitionBy("outcome").parquet(output_dir)
    written_df = spark.read.schema(parsed_df.schema).parquet(output_dir)
    return ImportResult(
        written_df.filter("outcome = 'accepted'").select(*table.columns),
        written_df.filter("outcome = 'rejected'").select(*REJECTED_LINES.columns),
    )


def unpack_lines(lines_df: DataFrame, csv_dir: str) -> None:
    """Write ``file_name`` and ``line`` rows back to text files, partitioned by file name."""
    folder = right(
        regexp_replace("file_name", r"[^\w.-]", "-"), lit(FOLDER_NAME_LENGTH)
    )
    # Readers strip a byte order mark at the start of a file, so prepend an empty line to keep it.
    line = regexp_replace("line", r"\A(?=\x{FEFF})", "\n")
    lines_df.select(folder.alias("file_name"), line).write.partitionBy(
        "file_name"
    ).text(csv_dir)
