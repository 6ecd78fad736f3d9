"""Compare corrections and retractions with a row-by-row reference implementation."""

from collections import defaultdict

import pytest

from accessio.jobs import revisions
from accessio.model.specimens import COLLECTION, COLLECTOR, GATHERING, SPECIMEN, TAXON
from accessio.plans.records import record_key
from accessio.sources.inputs import open_warehouse
from accessio.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, assert_same_tables, stored_ids
from tests.support.faults import Stopped, stopping_after
from tests.support.one_by_one import ReferenceCollection, iter_deliveries, values
from tests.support.rows import record, base_record_tables

IDENTITY_COLUMNS = (
    "specimen_id",
    "taxon_id",
    "site_id",
    "gathering_responsible",
    "gathering_date",
)


def corrected(data_dir):
    tables = ReferenceCollection(data_dir)
    versions = {
        row["specimen_id"]: [(values(row, revisions.VERSIONED_COLUMNS), None)]
        for row in tables.catalogue()
    }
    for batch_no, records in iter_deliveries(data_dir):
        records = [row for row in records if row["specimen_id"] in versions]
        rejected_ids = tables.load(records, batch_no)
        for row in records:
            history, incoming = versions[row["specimen_id"]], values(
                row, revisions.VERSIONED_COLUMNS
            )
            if row["specimen_id"] not in rejected_ids and incoming != history[-1][0]:
                history.append((incoming, batch_no))
                tables.remove(SPECIMEN, row["specimen_id"])
                tables.store([row], batch_no)
    return tables, [
        (
            specimen_id,
            n,
            *version,
            from_batch,
            history[n][1] if n < len(history) else None,
        )
        for specimen_id, history in versions.items()
        for n, (version, from_batch) in enumerate(history, 1)
    ]


def expected_after_retraction(data_dir, retracted_batch):
    tables = ReferenceCollection(data_dir)
    later_records = defaultdict(list)
    report = []
    for batch_no, records in iter_deliveries(data_dir):
        rejected_ids = tables.load(records, batch_no)
        for row in records:
            for table in COLLECTION.tables:
                if (
                    batch_no > retracted_batch
                    and row["specimen_id"] not in rejected_ids
                ):
                    later_records[table, values(row, record_key(table))].append(row)

    for table in reversed(COLLECTION.tables):
        inserted = [
            row
            for row in tables.rows[table].values()
            if row.get("batch_no") == retracted_batch
        ]
        for row in inserted:
            name = tables.rows[COLLECTOR].get(row.get(COLLECTOR.id), {}).get("name")
            key = values(row | {"gathering_responsible": name}, record_key(table))
            successor = next(iter(later_records[table, key]), {})
            outcome = (
                "removed"
                if not successor
                else "replaced" if table == SPECIMEN else "kept"
            )
            if outcome != "kept":
                tables.remove(table, row[table.id])
            new_values = (None, None)
            if outcome == "replaced":
                tables.store([successor], successor["batch_no"])
                new_values = values(
                    successor, ["specimen_description", "specimen_cost"]
                )
            identity = map(dict(zip(record_key(table), key)).get, IDENTITY_COLUMNS)
            report.append(
                (table.name, *identity, outcome, successor.get("batch_no"), *new_values)
            )
    return tables, report


@pytest.mark.parametrize(
    ("job", "one_by_one"),
    [
        (revisions.correct_specimens, corrected),
        (
            revisions.retract_delivery,
            lambda data_dir: expected_after_retraction(data_dir, 2),
        ),
    ],
    ids=["corrections", "retraction"],
)
def test_report_and_tables_match_reference(
    spark, on_each, sample_dir, awkward_dirs, empty_dir, job, one_by_one
):
    def check(data_dir):
        warehouse, (tables, report) = open_warehouse(spark), one_by_one(data_dir)
        assert_same_rows(job(spark, data_dir, warehouse.root), report)
        assert_same_tables(warehouse, tables.table)

    on_each(check, sample_dir, awkward_dirs[1], empty_dir)


def test_corrections_resume_after_failure_and_apply_new_deliveries(
    spark, collection, warehouse
):
    staged = [
        record(specimen_cost=cost, batch_no=n)
        for n, cost in enumerate(("7", "7", "10.50"), 1)
    ]
    initial_dir, full_dir = (
        collection(**base_record_tables(), specimen_staging=rows)
        for rows in (staged[:1], staged)
    )
    revisions.correct_specimens(spark, initial_dir, warehouse.root)
    with pytest.raises(Stopped), stopping_after(0):
        revisions.correct_specimens(spark, full_dir, warehouse.root)
    versions = revisions.correct_specimens(spark, full_dir, warehouse.root)
    assert_same_rows(
        versions.select("version_no", "specimen_cost", "from_batch", "to_batch"),
        [(1, "10.50", None, 1), (2, "7", 1, 3), (3, "10.50", 3, None)],
    )


def test_retraction_reassigns_rows_to_next_unretracted_delivery(
    spark, collection, warehouse
):
    staged = [record(specimen_cost=str(n), batch_no=n) for n in (1, 2, 3)]
    data_dir = collection(specimen_staging=staged)

    def retract(batch_no):
        report = revisions.retract_delivery(spark, data_dir, warehouse.root, batch_no)
        return {
            (row.outcome, row.next_batch, row.specimen_cost) for row in report.collect()
        }

    assert retract(2) == set()
    assert retract(1) == {("kept", 3, None), ("replaced", 3, "3")}
    assert retract(1) == set()
    assert retract(3) == {("removed", None, None)}
    assert stored_ids(warehouse, TAXON) == stored_ids(warehouse, GATHERING) == []
    assert Warehouse(spark, warehouse.root).last_id(GATHERING) == 1
