"""Table specifications that define all rules for loads, requests and validation."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition. ``source`` is the column's name in the wide record, if different."""

    name: str
    type: str = "string"
    nullable: bool = True
    max_length: int | None = None
    source: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``."""

    column: str
    parent: Table


BATCH_NO = Field("batch_no", "int")
REQUEST_SEQ = Field("request_seq", "bigint")
SOURCE_SEQ = Field("source_seq", "bigint")
REASON = Field("reason")


@dataclass(frozen=True)
class Table:
    """A table's columns and constraints.

    Attributes:
        key: The primary key.
        natural_key: The columns used to match existing rows. Set only when the primary key is a
            surrogate key.
        searched_by: The columns that lookups and deletes match on. Defaults to the primary key.
        origin: Optional provenance columns stored alongside the declared columns.
        called: The entity name used in rejection reasons. Defaults to the table name.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    searched_by: tuple[str, ...] = ()
    origin: tuple[Field, ...] = ()
    called: str = ""

    def __post_init__(self) -> None:
        referenced_cols = {*self.key, *self.natural_key, *self.searched_by}
        referenced_cols.update(fk.column for fk in self.foreign_keys)
        if unknown := referenced_cols - set(self.columns):
            raise ValueError(f"{self.name} has no column {sorted(unknown)}")
        if self.natural_key and len(self.key) != 1:
            raise ValueError(f"{self.name} needs a one-column key to generate ids for")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def id(self) -> str:
        """The primary key column name. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def generates_ids(self) -> bool:
        return bool(self.natural_key)

    @property
    def match_key(self) -> list[str]:
        """The columns used to match incoming rows against existing rows."""
        return list(self.natural_key or self.key)

    @property
    def key_columns(self) -> list[str]:
        """The primary key and natural key columns."""
        return [*self.key, *self.natural_key]

    @property
    def search_key(self) -> list[str]:
        return list(self.searched_by or self.key)

    @property
    def attributes(self) -> list[str]:
        """The columns outside the primary and natural keys."""
        return [name for name in self.columns if name not in self.key_columns]

    @property
    def supplied(self) -> list[str]:
        """The input columns: all columns except a surrogate key."""
        return [
            name
            for name in self.columns
            if not (self.generates_ids and name == self.id)
        ]

    @property
    def not_null(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    @property
    def mandatory(self) -> list[str]:
        """The non-nullable input columns."""
        return [name for name in self.supplied if name in self.not_null]

    @property
    def limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def sources(self) -> dict[str, str]:
        """A mapping from each column to its source column in the wide record."""
        return {field.name: field.source or field.name for field in self.fields}

    @property
    def noun(self) -> str:
        return self.called or self.name

    @property
    def parents(self) -> list[Table]:
        return [fk.parent for fk in self.foreign_keys]

    @property
    def ancestors(self) -> list[Table]:
        return [
            table for parent in self.parents for table in (*parent.ancestors, parent)
        ]

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows and their rejection reasons."""
        fields = (Field(f.name, f.type) for f in self.fields if f.name in self.supplied)
        return Table(f"{self.name}_quarantine", (*fields, REASON), origin=(BATCH_NO,))

    @property
    def call_log(self) -> Table:
        """The request log table. Dates are widened to timestamps, as they may include a time."""
        argument_fields = (
            Field(field.name, "timestamp_ntz" if field.type == "date" else field.type)
            for field in self.fields
            if field.name in self.supplied
        )
        return Table(
            f"{self.name}_requests", (REQUEST_SEQ, Field("op"), *argument_fields)
        )

    def with_origin(self) -> Table:
        """Return a copy of the table with its provenance columns as regular fields."""
        return replace(self, fields=self.fields + self.origin, origin=())


@dataclass(frozen=True)
class Model:
    """The cleaning rules for a wide record and the tables it is normalized into.

    Attributes:
        record: The wide record. Its key identifies a record, and its column order determines
            which duplicate is kept.
        required: Cleaning drops records with a null in any of these columns.
        tables: The target tables of a load, parents before children. Any parent table not
            listed must already be populated.
    """

    record: Table
    required: tuple[str, ...]
    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        for position, table in enumerate(self.tables):
            for fk in table.foreign_keys:
                if fk.parent in self.tables[position:]:
                    raise ValueError(
                        f"{fk.parent.name} must be listed before {table.name}"
                    )

    @property
    def limits(self) -> dict[str, int]:
        """The target tables' length limits, keyed by record column."""
        return {
            table.sources[name]: limit
            for table in self.tables
            for name, limit in table.limits.items()
        }

    def not_null(self, table: Table) -> list[str]:
        """Return the record columns that map directly to non-nullable columns of ``table``."""
        sources = (table.sources[name] for name in table.mandatory)
        return [name for name in sources if name in self.record.columns]

    @property
    def lineage(self) -> list[Table]:
        """The target tables and all their ancestors, loaded or not, in topological order."""
        return list(
            dict.fromkeys(t for table in self.tables for t in (*table.ancestors, table))
        )

    @property
    def levels(self) -> list[list[Table]]:
        """The tables grouped by dependency depth; each group depends only on earlier groups."""
        depth: dict[Table, int] = {}
        for table in self.tables:
            parent_depths = [
                depth[fk.parent] for fk in table.foreign_keys if fk.parent in depth
            ]
            depth[table] = max(parent_depths, default=-1) + 1
        return [
            [table for table in self.tables if depth[table] == level]
            for level in sorted(set(depth.values()))
        ]

    def filling(self, *tables: Table) -> Model:
        """Return a model that loads only ``tables``; the others become read-only parents."""
        return replace(
            self, tables=tuple(table for table in self.tables if table in tables)
        )

    def children(self, parent: Table) -> list[tuple[Table, ForeignKey]]:
        """Return a (table, foreign key) pair for each reference to ``parent``."""
        return [
            (table, fk)
            for table in self.tables
            for fk in table.foreign_keys
            if fk.parent == parent
        ]
