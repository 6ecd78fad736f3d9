"""File import and export jobs: CSV ingestion, lossless round trips and catalogue publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from accessio.model.specimens import (
    COLLECTION,
    IMPORT_LINES,
    RECORD,
    SPECIMEN,
    STAGING,
    TAXON,
)
from accessio.operators.frames import distinct_keys, repartition_small_input, union_all
from accessio.operators.keys import count_matches
from accessio.operators.profiling import table_sizes
from accessio.plans.loading import load_csv_folder
from accessio.plans.records import denormalize
from accessio.plans.subsets import DATABASE_COL, folder_name, split_by
from accessio.runtime.parallel import map_parallel
from accessio.runtime.scratch import materialize, new_folder, scratch_scope
from accessio.sources.csv_import import (
    import_folder,
    explode_parse_errors,
    parse_lines,
    unpack_lines,
)
from accessio.sources.inputs import open_tables, open_warehouse, create_working_copy
from accessio.sources.staging_files import scan_staging, write_staging


def import_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the raw input lines into CSV files and import them as a typed staging table.

    Malformed lines and lines with unparseable IDs or dates are written alongside the table.
    """
    output_dir = output_dir or new_folder(spark, "imported")
    with scratch_scope(spark):
        return import_folder(
            spark, _unpack_csv_files(spark, data_dir), RECORD, output_dir
        ).records


def import_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines and unparseable IDs and dates to report to the data provider."""
    parsed_df = parse_lines(
        repartition_small_input(open_tables(spark, data_dir).read(IMPORT_LINES)), RECORD
    )
    return explode_parse_errors(parsed_df).select(
        "line_id", "column_name", "file_name", "raw_value"
    )


def import_and_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import raw CSV lines, load them into the five tables and return the inserted specimens."""
    warehouse = create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse_dir
    )
    with scratch_scope(spark):
        inserted_df = load_csv_folder(
            warehouse, COLLECTION, _unpack_csv_files(spark, data_dir)
        ).added[SPECIMEN]
    return denormalize(COLLECTION, warehouse.read, inserted_df).select(*RECORD.columns)


def load_csv_files(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> DataFrame:
    """Import, clean and load a directory of CSV files, and return the table sizes."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        load_csv_folder(warehouse, COLLECTION, csv_dir)
    return table_sizes(COLLECTION, warehouse.read)


def staging_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged records as CSV and JSON Lines, and return the rows read back from each."""
    records_df = repartition_small_input(
        open_tables(spark, data_dir).read(STAGING).select(*RECORD.columns)
    )
    output_dir = output_dir or new_folder(spark, "exchange")

    def run_round_trip(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        write_staging(records_df, path, file_format)
        reloaded_df = scan_staging(spark, path, file_format, RECORD)
        return reloaded_df.select(lit(file_format).alias("file_format"), "*")

    return union_all(map_parallel(spark, ("csv", "json"), run_round_trip).values())


def export_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one denormalized row per stored specimen, partitioned by gathering year."""
    output_dir = output_dir or new_folder(spark, "catalogue")
    catalogue_df = denormalize(COLLECTION, open_tables(spark, data_dir).read).select(
        *RECORD.columns, year("gathering_date").alias("gathering_year")
    )
    # Rebalance so that small year partitions get one file and large ones are split across tasks.
    rebalanced_df = catalogue_df.hint("rebalance", "gathering_year")
    rebalanced_df.write.partitionBy("gathering_year").parquet(output_dir)
    return spark.read.schema(catalogue_df.schema).parquet(output_dir)


def split_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a self-contained subset of the five tables per kingdom, for handover to its department.

    Each subset is a directory that any job can use as input. Null and empty kingdom names also get
    subsets. Returns every written row, as read back, with its number of ``copies`` across subsets.
    """
    read = open_tables(spark, data_dir).read
    output_dir = output_dir or new_folder(spark, "kingdoms")
    dfs_by_table = split_by(
        COLLECTION, read, TAXON, folder_name(col("kingdom_name")), output_dir
    )
    row_key = ["table_name", "row_id"]
    written_df = union_all(
        df.select(lit(table.name), table.id, DATABASE_COL).toDF(*row_key, DATABASE_COL)
        for table, df in dfs_by_table.items()
    )
    kingdoms_df = distinct_keys(dfs_by_table[TAXON], [DATABASE_COL, "kingdom_name"])
    with_kingdom_df = written_df.join(materialize(kingdoms_df), DATABASE_COL)
    return count_matches(with_kingdom_df, written_df, row_key, "copies").select(
        "kingdom_name", *row_key, "copies"
    )


def _unpack_csv_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_folder(spark, "delivered")
    unpack_lines(open_tables(spark, data_dir).read(IMPORT_LINES), csv_dir)
    return csv_dir
