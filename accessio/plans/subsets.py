"""Partition a model's tables into self-contained databases that preserve referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    split_part,
    substring,
)

from accessio.model.spec import Model, Table
from accessio.operators.frames import distinct_keys
from accessio.operators.integrity import TableReader
from accessio.operators.keys import filter_new_keys
from accessio.runtime.filesystem import Folder
from accessio.runtime.parallel import map_parallel
from accessio.sources.warehouse import ConstraintError

DATABASE_COL = "database"


def folder_name(value: Column) -> Column:
    """Build a readable, filesystem-safe name that is unique to each value, including null."""
    slug = substring(regexp_replace(value, "[^A-Za-z0-9]", ""), 1, 40)
    digest = substring(sha2(value, 256), 1, 32)
    return coalesce(concat(lit("of-"), slug, lit("-"), digest), lit("unassigned"))


def split_by(
    model: Model,
    read: TableReader,
    owner: Table,
    database_expr: Column,
    output_dir: str,
) -> dict[Table, DataFrame]:
    """Write one folder of tables per value of ``database_expr``, evaluated on ``owner``.

    ``owner`` must be a parent of the model's last table. Each database contains its ``owner`` rows,
    the last table's rows that reference them, and all rows those reference transitively. Verifies
    that no foreign key crosses databases, then returns each table as read back from the output,
    with a ``database`` column.
    """
    spark = read(owner).sparkSession
    main_table = model.tables[-1]
    output = Folder(spark, output_dir)
    if output.names():
        raise FileExistsError(f"{output.path} is not empty")

    def stage(table: Table, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file for a small database and splits a large one across tasks.
        df = df.select(*table.columns, DATABASE_COL).hint("rebalance", DATABASE_COL)
        df.write.partitionBy(DATABASE_COL).parquet(f"{staging_dir}/{table.name}")
        return spark.read.schema(df.schema).parquet(f"{staging_dir}/{table.name}")

    def stage_parents(table: Table, df: DataFrame) -> None:
        for fk in table.foreign_keys:
            if (parent := fk.parent) != owner:
                parent_keys = distinct_keys(df, [fk.column, DATABASE_COL]).toDF(
                    parent.id, DATABASE_COL
                )
                stage_parents(
                    parent, stage(parent, read(parent).join(parent_keys, parent.id))
                )

    def publish_partitions(table: Table) -> None:
        for partition_dir in partition_dirs:
            source = f"{staging_dir.removeprefix(output.path).lstrip('/')}/{table.name}/{partition_dir}"
            target = f"{partition_dir.partition('=')[2]}/{table.name}.parquet"
            if output.holds(source):
                output.rename(source, target)
            else:
                read(table).limit(0).write.parquet(f"{output.path}/{target}")

    with output.temporary() as staging_dir:
        (owner_fk,) = (fk for fk in main_table.foreign_keys if fk.parent == owner)
        owners = stage(owner, read(owner).withColumn(DATABASE_COL, database_expr))
        owners = owners.select(col(owner.id).alias(owner_fk.column), DATABASE_COL)
        stage_parents(
            main_table,
            stage(main_table, read(main_table).join(owners, owner_fk.column)),
        )
        partition_dirs = [
            name
            for name in Folder(spark, f"{staging_dir}/{owner.name}").names()
            if "=" in name
        ]
        map_parallel(spark, model.tables, publish_partitions)

    def read_output(table: Table) -> DataFrame:
        paths = (
            f"{output.path}/{name}/{table.name}.parquet" for name in output.names()
        )
        if not partition_dirs:
            return read(table).limit(0).withColumn(DATABASE_COL, lit(""))
        name = split_part("_metadata.file_path", lit("/"), lit(-3))
        return (
            spark.read.schema(table.schema)
            .parquet(*paths)
            .withColumn(DATABASE_COL, name)
        )

    tables = {table: read_output(table) for table in model.tables}
    map_parallel(spark, model.tables, lambda table: _check_references(table, tables))
    return tables


def _check_references(table: Table, tables: dict[Table, DataFrame]) -> None:
    for fk in table.foreign_keys:
        join_key = [fk.column, DATABASE_COL]
        parent_keys = (
            tables[fk.parent].select(fk.parent.id, DATABASE_COL).toDF(*join_key)
        )
        orphans = filter_new_keys(
            distinct_keys(tables[table], join_key), parent_keys, join_key
        )
        if not orphans.isEmpty():
            raise ConstraintError(table, orphans.withColumn("rule", lit("foreign_key")))
