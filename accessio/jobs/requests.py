"""Jobs that process request logs in bulk. See ``accessio.plans.calls`` for outcome rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from accessio.model.spec import Table
from accessio.model.specimens import COLLECTION, GATHERING, SPECIMEN, TAXON
from accessio.operators.frames import union_all
from accessio.plans.calls import (
    SEQ_COL,
    answer_lookups,
    apply_deletes,
    apply_inserts,
    read_calls,
)
from accessio.plans.history import replay_history
from accessio.plans.replay import replay
from accessio.sources.inputs import open_tables, create_working_copy


def lookup_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching specimen for each lookup request whose id exists."""
    return _run_lookups(spark, data_dir, SPECIMEN)


def lookup_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching taxon for each lookup request whose id exists."""
    return _run_lookups(spark, data_dir, TAXON)


def lookup_gatherings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gatherings that match each lookup's date and site, regardless of collector."""
    return _run_lookups(spark, data_dir, GATHERING)


def insert_specimens(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert specimens with a new id and existing parent rows; return each request's status."""
    return _run_inserts(spark, data_dir, warehouse_dir, SPECIMEN)


def insert_taxa(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert taxa with a new id, truncating over-length names; return each request's status."""
    return _run_inserts(spark, data_dir, warehouse_dir, TAXON)


def insert_gatherings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new gatherings; return each request's status and any assigned id."""
    return _run_inserts(spark, data_dir, warehouse_dir, GATHERING)


def delete_specimens(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested specimens and return the rest. No foreign key can block the delete."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [SPECIMEN], warehouse_dir)
    warehouse.delete(
        SPECIMEN, read_calls(source.read, SPECIMEN, "delete").select(SPECIMEN.id)
    )
    return warehouse.read(SPECIMEN)


def delete_taxa(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested taxa unless specimens reference them; return each request's status."""
    outcomes = _run_deletes(spark, data_dir, warehouse_dir, TAXON)
    return outcomes.select(
        SEQ_COL, TAXON.id, "status", col("children").alias("blocking_specimens")
    )


def delete_gatherings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete all gatherings for each requested date and site; return each request's status.

    A request deletes nothing if any matching gathering has specimens.
    """
    return _run_deletes(spark, data_dir, warehouse_dir, GATHERING).drop("children")


def replay_specimen_calls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all operations in the specimen log and return each request's status.

    ``source_seq`` identifies the insert that created the row the request matched.
    """
    outcomes = _replay_requests(spark, data_dir, warehouse_dir, SPECIMEN)
    return outcomes.select(SEQ_COL, "op", SPECIMEN.id, "status", "source_seq")


def replay_gathering_calls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the gathering log; return each request's status, match count and any assigned id."""
    outcomes = _replay_requests(spark, data_dir, warehouse_dir, GATHERING)
    return outcomes.select(SEQ_COL, "op", "status", "matched", GATHERING.id)


def replay_all_calls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all three request logs as one sequence, accounting for cross-table dependencies."""
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, warehouse_dir)
    logs = {
        table: read_calls(source.read, table) for table in (TAXON, GATHERING, SPECIMEN)
    }
    return union_all(
        outcomes.select(lit(table.name).alias("entity"), SEQ_COL, "op", "status")
        for table, outcomes in replay_history(warehouse, logs).items()
    )


def _get_child_tables(table: Table) -> list[Table]:
    return [child for child, _ in COLLECTION.children(table)]


def _run_lookups(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    read = open_tables(spark, data_dir).read
    return answer_lookups(read_calls(read, table, "lookup"), table, read)


def _run_inserts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, [*table.parents, table], warehouse_dir)
    return apply_inserts(warehouse, table, read_calls(source.read, table, "insert"))


def _run_deletes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        source, [table, *_get_child_tables(table)], warehouse_dir
    )
    return apply_deletes(
        warehouse, COLLECTION, table, read_calls(source.read, table, "delete")
    )


def _replay_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        source, [*table.parents, table, *_get_child_tables(table)], warehouse_dir
    )
    return replay(warehouse, COLLECTION, table, read_calls(source.read, table))
