"""In-memory reference implementation that processes one batch or one request at a time.

The library processes whole backlogs and request logs with joins. This sequential version
provides the expected results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from accessio.model.spec import Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RECORD,
    SITE,
    SPECIMEN,
    TAXON,
)
from accessio.plans.calls import OPS
from tests.support.rows import read_rows


def values(row: dict, columns) -> tuple:
    return tuple(row[name] for name in columns)


def clean(rows: list[dict]) -> list[dict]:
    complete = [row for row in rows if None not in values(row, COLLECTION.required)]
    complete.sort(
        key=lambda row: [
            (value is None, value) for value in values(row, RECORD.columns)
        ]
    )
    return [
        next(duplicates)
        for _, duplicates in groupby(complete, itemgetter("specimen_id"))
    ]


def iter_deliveries(data_dir: str) -> Iterator[tuple[int, list[dict]]]:
    """Yield the batch number and cleaned rows of each staging batch, in batch order."""
    staging = sorted(
        read_rows(data_dir, "specimen_staging"), key=itemgetter("batch_no")
    )
    for batch_no, rows in groupby(staging, itemgetter("batch_no")):
        yield batch_no, clean(list(rows))


class ReferenceCollection:
    """The five collection tables in memory, loaded from ``data_dir`` or initially empty."""

    def __init__(self, data_dir: str | None = None):
        self.rows = {table: {} for table in COLLECTION.tables}
        self.index = defaultdict(set)
        self.last_id = {}
        for table in COLLECTION.tables:
            for row in read_rows(data_dir, table.name) if data_dir else []:
                self._put(table, row)
            self.last_id[table] = max(self.rows[table], default=0)
        self.first_gatherings = set(self.rows[GATHERING])

    def _entries(self, table: Table, row: dict) -> list[set]:
        keys = (
            table.match_key,
            table.search_key,
            *([fk.column] for fk in table.foreign_keys),
        )
        return [self.index[table.name, *key, *values(row, key)] for key in keys]

    def _put(self, table: Table, row: dict) -> None:
        self.rows[table][row[table.id]] = row
        for entry in self._entries(table, row):
            entry.add(row[table.id])

    def add(self, table: Table, row: dict, **provenance: int) -> int:
        if table.generates_ids:
            self.last_id[table] += 1
            row = row | {table.id: self.last_id[table]}
        self._put(table, {name: row[name] for name in table.columns} | provenance)
        return row[table.id]

    def remove(self, table: Table, row_id: int) -> None:
        for entry in self._entries(table, self.rows[table].pop(row_id)):
            entry.discard(row_id)

    def find(self, table: Table, row: dict, key: list[str] | None = None) -> list[int]:
        """Return the sorted ids of stored rows matching ``row`` on ``key`` (default: match key)."""
        key = key or table.match_key
        return sorted(self.index[table.name, *key, *values(row, key)])

    def table(self, table: Table) -> list[tuple]:
        return [values(row, table.columns) for row in self.rows[table].values()]

    def catalogue(self) -> Iterator[dict]:
        for specimen in self.rows[SPECIMEN].values():
            gathering = self.rows[GATHERING][specimen["gathering_id"]]
            collector = self.rows[COLLECTOR][gathering["gathering_responsible_id"]]
            parents = (
                self.rows[TAXON][specimen["taxon_id"]]
                | self.rows[SITE][gathering["site_id"]]
            )
            provenance = {"gathering_responsible": collector["name"], "batch_no": None}
            yield parents | gathering | provenance | specimen

    def _with_ids(self, record: dict) -> dict:
        row = record | {"name": record["gathering_responsible"]}
        for table in (COLLECTOR, GATHERING):
            row[table.id] = next(iter(self.find(table, row)), None)
        return row

    def _fault(self, record: dict) -> str | None:
        if record["site_id"] is None:
            return "null_site"
        if any(
            len((record[name] or "").rstrip(" ")) > n
            for name, n in COLLECTION.limits.items()
        ):
            return "overlong"
        if len(self.find(COLLECTOR, self._with_ids(record))) > 1:
            return "ambiguous_collector"
        if len(self.find(GATHERING, self._with_ids(record))) > 1:
            return "ambiguous_gathering"
        return None

    def refusals(self, records: list[dict]) -> dict[int, str]:
        """Return the rejection reason for each rejected record, keyed by specimen id."""
        rejected = {
            row["specimen_id"]: reason
            for row in records
            if (reason := self._fault(row))
        }
        valid = [row for row in records if row["specimen_id"] not in rejected]
        for table in (TAXON, SITE):
            variant_counts = Counter(
                v[0] for v in {values(r, table.columns) for r in valid}
            )
            for row in valid:
                if variant_counts[row[table.id]] > 1 and not self.find(table, row):
                    rejected.setdefault(row["specimen_id"], f"{table.name}_conflict")
        return rejected

    def store(self, records: list[dict], batch_no: int) -> list[int]:
        """Insert the rows not already stored and return the insert count for each table."""
        insert_counts = []
        for table in COLLECTION.tables:
            count_before = len(self.rows[table])
            rows = sorted(
                map(self._with_ids, records), key=itemgetter(*table.match_key)
            )
            for row in rows:
                if not self.find(table, row):
                    self.add(table, row, batch_no=batch_no)
            insert_counts.append(len(self.rows[table]) - count_before)
        return insert_counts

    def load(self, records: list[dict], batch_no: int) -> dict[int, str]:
        rejected = self.refusals(records)
        self.store(
            [row for row in records if row["specimen_id"] not in rejected], batch_no
        )
        return rejected

    def _has_parents(self, table: Table, request: dict) -> bool:
        if table == SPECIMEN and request["gathering_id"] not in self.first_gatherings:
            return False
        return all(
            request[fk.column] in self.rows[fk.parent] for fk in table.foreign_keys
        )

    def _is_in_use(self, table: Table, row_id: int) -> bool:
        return table != SPECIMEN and bool(
            self.find(SPECIMEN, {table.id: row_id}, [table.id])
        )

    def call(self, table: Table, request: dict) -> dict:
        """Apply one request and return it with its outcome fields added."""
        if request.get("gathering_date"):
            request = request | {"gathering_date": request["gathering_date"].date()}
        is_insert = request["op"] == "insert"
        matches = self.find(
            table, request, table.match_key if is_insert else table.search_key
        )
        source_seq = self.rows[table][matches[0]].get("source_seq") if matches else None
        new_id = None
        if is_insert and matches:
            status = "duplicate"
        elif is_insert and None in values(request, table.mandatory):
            status = "null_value"
        elif is_insert and not self._has_parents(table, request):
            status = "missing_parent"
        elif is_insert:
            truncated = {
                name: request[name] and request[name][:limit]
                for name, limit in table.limits.items()
            }
            status = "inserted"
            new_id = self.add(
                table, request | truncated, source_seq=request["request_seq"]
            )
        elif not matches:
            status = "not_found"
        elif request["op"] == "lookup":
            status = "found"
        elif any(self._is_in_use(table, row_id) for row_id in matches):
            status = "blocked"
        else:
            status = "deleted"
            for row_id in matches:
                self.remove(table, row_id)
        outcome = {"status": status, "matched": len(matches), "source_seq": source_seq}
        return request | outcome | {"entity": table.name, "new_id": new_id}

    def replay(self, data_dir: str, *tables: Table, ops=OPS) -> list[dict]:
        """Replay the merged request logs by ``request_seq``, breaking ties in ``tables`` order."""
        requests = [
            (table, request)
            for table in tables
            for request in read_rows(data_dir, f"{table.name}_requests")
            if request["op"] in ops
        ]
        requests.sort(key=lambda entry: entry[1]["request_seq"])
        return [self.call(table, request) for table, request in requests]
