"""Map between a model's normalized tables and its wide record.

Records reference rows that have surrogate keys by natural key: a collector by name, a gathering by
date, collector name and site. These functions follow the model's foreign keys to map between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from accessio.model.spec import ForeignKey, Model, Table
from accessio.operators.cleaning import project_entity
from accessio.operators.frames import union_all
from accessio.operators.integrity import TableReader
from accessio.operators.keys import resolve_key, materialize_matches
from accessio.runtime.parallel import map_parallel


def generated_links(table: Table, columns: list[str]) -> list[ForeignKey]:
    """Return the foreign keys in ``columns`` that hold surrogate keys, which records do not contain."""
    return [
        fk
        for fk in table.foreign_keys
        if fk.column in columns and fk.parent.generates_ids
    ]


def record_columns(table: Table, columns: list[str]) -> list[str]:
    """Return the record columns from which the given columns of ``table`` are derived."""
    parents = {fk.column: fk.parent for fk in generated_links(table, columns)}
    source_cols: list[str] = []
    for name in columns:
        source_cols += (
            record_key(parents[name]) if name in parents else [table.sources[name]]
        )
    return list(dict.fromkeys(source_cols))


def record_key(table: Table) -> list[str]:
    """Return the record columns that identify a row of ``table``."""
    return record_columns(table, table.match_key)


def prefetch_stored_keys(
    records: DataFrame, model: Model, read: TableReader
) -> dict[Table, DataFrame]:
    """For each table, return a superset of the stored keys that the records could reference.

    This is a load's only scan of the stored tables. Record validation, new-row detection and write
    checks all reuse the result.
    """

    def get_referenced_keys(table: Table) -> DataFrame:
        if table in model.tables or table.generates_ids:
            sources = {name: table.sources[name] for name in table.match_key}
            available = {
                name: source
                for name, source in sources.items()
                if source in records.columns
            }
            return project_entity(records, available)
        return union_all(
            project_entity(records, {table.id: child.sources[fk.column]})
            for child in model.lineage
            for fk in child.foreign_keys
            if fk.parent == table
        )

    def fetch_keys(table: Table) -> DataFrame:
        stored_keys = read(table).select(*table.key_columns)
        referenced = get_referenced_keys(table)
        return (
            materialize_matches(stored_keys, referenced)
            if referenced.columns
            else stored_keys
        )

    return map_parallel(records.sparkSession, model.lineage, fetch_keys)


def expand_to_record_key(rows: DataFrame, table: Table, read: TableReader) -> DataFrame:
    """Replace the match key of ``table`` in ``rows`` with the equivalent record key columns."""
    for fk in generated_links(table, table.match_key):
        rows = rows.join(_build_parent_lookup(fk, read), fk.column).drop(fk.column)
    return rows.withColumnsRenamed(
        {name: table.sources[name] for name in table.match_key}
    )


def _build_parent_lookup(fk: ForeignKey, read: TableReader) -> DataFrame:
    """Return each parent row's record key and id, with the id renamed to the foreign key column."""
    parent = fk.parent
    lookup = expand_to_record_key(
        read(parent).select(parent.id, *parent.match_key), parent, read
    )
    return lookup.withColumnRenamed(parent.id, fk.column)


def table_rows(
    records: DataFrame, table: Table, read: TableReader, *passthrough_cols: str
) -> DataFrame:
    """Project the supplied columns of ``table`` from records whose parent surrogate keys resolve."""
    for fk in generated_links(table, table.supplied):
        records = resolve_key(
            records, _build_parent_lookup(fk, read), record_key(fk.parent), fk.column
        )
    mapping = {
        name: table.sources.get(name, name)
        for name in (*table.supplied, *passthrough_cols)
    }
    return project_entity(records, mapping)


def denormalize(
    model: Model, read: TableReader, rows: DataFrame | None = None
) -> DataFrame:
    """Join the model's last table, or the given ``rows`` of it, to all its ancestor tables.

    The record columns come first, followed by the surrogate keys and any other columns of ``rows``.
    """

    def join_ancestors(table: Table, df: DataFrame) -> DataFrame:
        # Join parents with the most foreign keys first, so the widest rows are shuffled least.
        for fk in sorted(
            table.foreign_keys, key=lambda fk: -len(fk.parent.foreign_keys)
        ):
            if fk.parent in model.tables:
                parent = join_ancestors(fk.parent, read(fk.parent))
                parent_id = fk.parent.sources[fk.parent.id]
                df = df.join(parent.withColumnRenamed(parent_id, fk.column), fk.column)
        return df.withColumnsRenamed(table.sources)

    main_table = model.tables[-1]
    denormalized = join_ancestors(
        main_table, read(main_table) if rows is None else rows
    )
    record_cols = model.record.columns
    return denormalized.select(
        *record_cols,
        *(name for name in denormalized.columns if name not in record_cols),
    )
