"""Versioned Parquet tables with validated, atomic writes.

Every write goes to a new folder and is committed by adding a small JSON manifest, which lists each
table's Parquet paths, to ``_versions``. Data files are never modified or deleted, so a crash at any
point leaves the previous version readable. Only one writer is supported at a time: a concurrent
writer fails when the version it tries to commit already exists.

Rows are sorted by key within each file, so that selective key lookups skip most of the data.
"""

from __future__ import annotations

import copy
import json
import logging
import threading
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import basename
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from accessio.functions.logic import quoted
from accessio.model.spec import Table
from accessio.operators.frames import distinct_keys, union_all
from accessio.operators.integrity import find_foreign_key_violations, violations
from accessio.operators.keys import filter_new_keys, filter_by_id_ranges
from accessio.operators.numbering import assign_surrogate_keys, get_max_value
from accessio.runtime.filesystem import Folder
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.runtime.scratch import materialize

VERSIONS_DIR = "_versions"
# Marks a tombstone in a table's paths: the file is excluded although its folder is still listed.
EXCLUDE_PREFIX = "!"

# Per table, a superset of the existing keys that incoming rows could duplicate or reference.
LookupKeys = Mapping[Table, DataFrame]

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """The DataFrame's columns or types do not match the table schema."""


class ConstraintError(ValueError):
    """A write failed validation. ``violations`` lists each violated rule and the offending key."""

    def __init__(self, table: Table, found: DataFrame):
        counts = dict(found.groupBy("rule").count().collect())
        super().__init__(f"rows for {table.name} break its constraints: {counts}")
        self.violations = found


class Warehouse:
    """The tables under ``root``, as of the latest version when the warehouse was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Folder(spark, f"{root}/{VERSIONS_DIR}")
        self.root = self._versions.path.removesuffix(f"/{VERSIONS_DIR}")
        self._lock = threading.Lock()
        self._deferred = False
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self._adopted_last_ids: dict[tuple[str, ...], int] = {}
        self._state = {"version": 0, "paths": {}, "last_id": {}, "progress": {}}
        if version := _find_latest_version(self._versions):
            self._state = json.loads(
                self._versions.read_text(_version_file_name(version))
            )

    def holds(self, table: Table) -> bool:
        return self._state["paths"].get(table.name) is not None

    def paths(self, table: Table) -> list[str]:
        if not self.holds(table):
            raise LookupError(f"{self.root} has no table {table.name}")
        return self._state["paths"][table.name]

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(table, self.paths(table))

    def last_id(self, table: Table) -> int:
        """Return the highest id ever issued for the table, including deleted rows, or 0 if none."""
        if (recorded_id := self.recorded_last_id(table)) is not None:
            return recorded_id
        cache_key = (table.name, *self.paths(table))
        if cache_key not in self._adopted_last_ids:
            self._adopted_last_ids[cache_key] = get_max_value(
                self.read(table), table.id, 0
            )
        return self._adopted_last_ids[cache_key]

    def recorded_last_id(self, table: Table) -> int | None:
        """Return the stored id counter. An adopted table may have none until its first write."""
        return self._state["last_id"].get(table.name)

    def issue_ids(
        self, table: Table, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Assign the table's next ids, which are consumed even if the rows are never written."""
        last_id = self.last_id(table)
        numbered_df = assign_surrogate_keys(df, table.id, order_by, last_id)
        self._publish(
            last_id={table.name: get_max_value(numbered_df, table.id, last_id)}
        )
        return numbered_df

    def reserve_ids(self, table: Table, last_id: int) -> None:
        """Ensure that all future ids are greater than ``last_id``."""
        self._publish(last_id={table.name: max(last_id, self.last_id(table))})

    def progress(self, stream: str) -> int | None:
        """Return the last committed position of ``stream``, if any."""
        return self._state["progress"].get(stream)

    def record_progress(self, stream: str, position: int) -> None:
        self._publish(progress={stream: position})

    def create(self, *tables: Table) -> None:
        """Create any missing tables, empty and with ids starting at 1."""
        if missing := [table.name for table in tables if not self.holds(table)]:
            self._publish(
                paths={name: [] for name in missing}, last_id=dict.fromkeys(missing, 0)
            )

    def adopt(
        self, table: Table, paths: Sequence[str], last_id: int | None = None
    ) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        self._publish(paths={table.name: list(paths)}, last_id={table.name: last_id})

    def drop(self, table: Table) -> None:
        """Remove a table and its id counter from the manifest, if it exists."""
        self._publish(paths={table.name: None}, last_id={table.name: None})

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        validate: bool = True,
        near: LookupKeys | None = None,
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as written.

        Pass ``validate=False`` only for rows that have already passed the table's constraint
        checks. For tables in ``near``, validation uses those lookup keys to avoid another scan.

        Raises:
            SchemaError: The columns or types do not match the table schema.
            ConstraintError: A row violates a not-null, length, key or foreign key constraint.
        """
        return self._write(table, df, self.paths(table), validate, near)

    def replace(
        self, table: Table, df: DataFrame, *, validate: bool = True
    ) -> DataFrame:
        """Like ``append``, but overwrite the table. Child tables are not checked for orphans."""
        return self._write(table, df, [], validate)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match a row of ``keys`` on all its columns.

        Only the affected files are rewritten. Child tables are not checked for orphans.
        """
        keys = distinct_keys(keys, keys.columns)
        affected_paths, retained_paths = self._locate(table, keys)
        if affected_paths:
            remaining_df = filter_new_keys(
                self._scan(table.with_origin(), affected_paths), keys, keys.columns
            )
            self._write(table, remaining_df, retained_paths, validate=False)

    def merge(
        self,
        table: Table,
        remove: DataFrame,
        add: DataFrame,
        *,
        validate: bool = True,
        near: LookupKeys | None = None,
    ) -> None:
        """Atomically ``delete`` and then ``append``. ``near`` holds the pre-delete lookup keys."""
        if near and table in near:
            near = {**near, table: filter_new_keys(near[table], remove, remove.columns)}
        with self.transaction() as txn:
            txn.delete(table, remove)
            txn.append(table, add, validate=validate, near=near)

    def check_references(self, *tables: Table) -> None:
        """Raise ``ConstraintError`` if any of the tables has a foreign key violation."""

        def check_foreign_keys(table: Table) -> None:
            _raise_on_violations(
                table,
                union_all(
                    find_foreign_key_violations(self.read(table), table, self.read)
                ),
            )

        map_parallel(
            self.spark,
            (table for table in tables if table.foreign_keys),
            check_foreign_keys,
        )

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each unreferenced data file under the root."""

        def list_files(paths: list[str]) -> DataFrame:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            return _read_paths(reader, paths).select("path", "length")

        names = Folder(self.spark, self.root).names()
        table_dirs = [
            f"{self.root}/{name}" for name in names if name in self._state["paths"]
        ]
        active_paths = [
            path for paths in self._state["paths"].values() for path in paths or ()
        ]
        return filter_new_keys(
            list_files(table_dirs), list_files(active_paths), ["path"]
        )

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a view whose writes are committed atomically on exit, or discarded on error."""
        txn = copy.copy(self)
        txn._deferred, base_state = True, txn._state
        yield txn
        changes = {
            section: {
                name: new
                for name, new in values.items()
                if base_state[section].get(name) != new
            }
            for section, values in txn._state.items()
            if section != "version"
        }
        if any(changes.values()):
            self._publish(**changes)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``. Committed files are immutable, so the file listing is cached."""
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.type}) AS {quoted(f.name)}" for f in table.fields
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        cache_key = (table.schema, *paths)
        if cache_key not in self._scans:
            reader = self.spark.read.format("parquet").schema(table.schema)
            self._scans[cache_key] = _read_paths(reader, paths)
        return self._scans[cache_key]

    def _locate(self, table: Table, keys: DataFrame) -> tuple[list[str], list[str]]:
        """Return the files that may contain any of ``keys``, and the table paths excluding them."""
        existing_df = self.read(table)
        paths = self.paths(table)
        if len(paths) <= 1 and sum(map(self._count_files, paths)) <= 1:
            return paths, []
        file_keys_df = existing_df.select(
            *keys.columns, col("_metadata.file_path").alias("_file")
        )
        matched_df = filter_by_id_ranges(file_keys_df, keys).join(
            keys, keys.columns, "left_semi"
        )
        affected_uris = [
            uri for (uri,) in matched_df.select("_file").distinct().collect()
        ]
        retained_paths = self._without_spent(
            [*paths, *(EXCLUDE_PREFIX + uri for uri in affected_uris)]
        )
        return list(map(unquote, affected_uris)), retained_paths

    def _without_spent(self, paths: list[str]) -> list[str]:
        """Prune paths whose files are all tombstoned, along with their tombstones."""
        tombstones, retained_paths = defaultdict(list), set(paths)
        for tombstone in (path for path in paths if path.startswith(EXCLUDE_PREFIX)):
            file = unquote(tombstone.removeprefix(EXCLUDE_PREFIX))
            tombstones[
                file if file in retained_paths else file.rpartition("/")[0]
            ].append(tombstone)
        for path in retained_paths & tombstones.keys():
            if self._count_files(path, but=tombstones[path]) == 0:
                retained_paths -= {path, *tombstones[path]}
        return [path for path in paths if path in retained_paths]

    def _count_files(self, path: str, but: Sequence[str] = ()) -> int:
        names = set(Folder(self.spark, path).names()) - {
            unquote(basename(uri)) for uri in but
        }
        return sum(not name.startswith(("_", ".")) for name in names)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_paths: list[str],
        validate: bool,
        near: LookupKeys | None = None,
    ) -> DataFrame:
        """Stage and validate ``df``, then commit it with ``retained_paths`` as the table's data."""
        folder = f"{self.root}/{table.name}/{uuid4().hex}"
        written_df = materialize(_conform_to_schema(df, table), folder)
        actions = [lambda: self._measure(table, written_df)]
        if validate and table.key:
            lookup_dfs = {parent: self.read(parent) for parent in table.parents}
            lookup_dfs |= {table: self._scan(table, retained_paths), **(near or {})}
            violations_df = violations(
                written_df, table, lookup_dfs[table], lookup_dfs.get
            )
            actions.append(lambda: _raise_on_violations(table, violations_df))
        (row_count, last_id), *_ = run_parallel(self.spark, *actions)
        paths = [*retained_paths, folder] if row_count else retained_paths
        self._publish(paths={table.name: paths}, last_id={table.name: last_id})
        log.info("wrote %d rows of %s", row_count, table.name)
        return written_df

    def _measure(self, table: Table, written_df: DataFrame) -> tuple[int, int | None]:
        """Return the number of written rows and the table's updated id counter."""
        if not table.generates_ids:
            return written_df.count(), None
        last_id = lit(self.last_id(table) if self.holds(table) else 0)
        return tuple(
            written_df.agg(count("*"), greatest(F.max(table.id), last_id)).first()
        )

    def _publish(self, **changes: dict) -> None:
        with self._lock:
            state = self._state | {
                section: self._state[section] | new for section, new in changes.items()
            }
            if not self._deferred:
                state["version"] += 1
                self._versions.publish_text(
                    _version_file_name(state["version"]), json.dumps(state)
                )
            self._state = state


def _version_file_name(version: int) -> str:
    return f"{version:012}.json"


def _find_latest_version(versions_dir: Folder) -> int:
    """Find the latest version by exponential search, avoiding a directory listing.

    Relies on versions being numbered consecutively from 1.
    """

    def is_missing(version: int) -> bool:
        return not versions_dir.holds(_version_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _read_paths(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read a table's paths, pruning tombstoned files from the listing."""
    df = reader.load([path for path in paths if not path.startswith(EXCLUDE_PREFIX)])
    excluded = [
        path.removeprefix(EXCLUDE_PREFIX)
        for path in paths
        if path.startswith(EXCLUDE_PREFIX)
    ]
    return df.filter(~col("_metadata.file_path").isin(excluded)) if excluded else df


def _raise_on_violations(table: Table, found: DataFrame) -> None:
    if found.count():
        raise ConstraintError(table, found)


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder columns and sort within partitions, rejecting missing, extra or mistyped columns."""
    fields = [
        *table.fields,
        *(field for field in table.origin if field.name in df.columns),
    ]
    if sorted(df.dtypes) != sorted((field.name, field.type) for field in fields):
        raise SchemaError(
            f"{table.name} takes ({table.schema}), not {df.schema.simpleString()}"
        )
    sort_cols = [*table.searched_by, *table.key]
    sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    return sorted_df.select(*(field.name for field in fields))
