"""Handwritten test cases for loads that correct records and for quarantine retries."""

from datetime import timedelta

from accessio.jobs import loads
from accessio.model.specimens import (
    COLLECTOR,
    GATHERING,
    RECORD,
    REPAIRED_QUARANTINE,
    SPECIMEN,
    TAXON,
)
from accessio.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, stored_ids
from tests.support.rows import BASE_DATE, make_df, record, base_record_tables

QUARANTINE = RECORD.quarantine.with_origin()
TOO_LONG = "x" * 51


def test_case_insensitive_load_reuses_existing_gatherings(spark, collection, warehouse):
    days = [BASE_DATE + timedelta(n) for n in range(4)]
    tables = base_record_tables()
    tables["gathering_responsible"] += [{"gathering_responsible_id": 2, "name": "ANA"}]
    tables["gathering"] += [
        record(
            gathering_id=gathering_id,
            gathering_responsible_id=collector_id,
            gathering_date=day,
        )
        for gathering_id, collector_id, day in (
            (2, 2, days[1]),
            (3, 1, days[2]),
            (4, 2, days[2]),
        )
    ]
    staged = [
        record(10 + n, gathering_responsible="ana ", gathering_date=days[n])
        for n in range(4)
    ]
    data_dir = collection(**tables, specimen_staging=staged)

    inserted = loads.load_ignoring_case(spark, data_dir, warehouse.root).filter(
        "is_new"
    )
    assert_same_rows(
        inserted.select(RECORD.id, GATHERING.id), [(10, 1), (11, 2), (13, 5)]
    )
    assert stored_ids(warehouse, COLLECTOR) == [1, 2]
    assert stored_ids(warehouse, GATHERING) == [1, 2, 3, 4, 5]
    rejected = Warehouse(spark, warehouse.root).read(QUARANTINE)
    assert_same_rows(
        rejected.select(RECORD.id, "gathering_responsible", "reason"),
        [(12, "ana ", "ambiguous_gathering")],
    )


def test_majority_vote_counts_only_valid_records_with_new_ids(
    spark, collection, warehouse
):
    genera = {
        100: ["Inga", TOO_LONG, TOO_LONG],
        101: ["Piper", "Piper", "Pipre", TOO_LONG, TOO_LONG, TOO_LONG],
        102: ["Ficus", "Fucus"],
    }
    staged = [
        record(10 * taxon_id + n, taxon_id=taxon_id, genus_name=genus)
        for taxon_id in genera
        for n, genus in enumerate(genera[taxon_id])
    ]
    # The majority vote resolves the taxon for these two records, but their site values tie.
    staged += [
        record(n, taxon_id=101, genus_name=genus, site_id=7, latitude=genus)
        for n, genus in ((2, "Piper"), (3, "P"))
    ]
    data_dir = collection(**base_record_tables(), specimen_staging=staged)

    inserted = loads.load_by_majority(spark, data_dir, warehouse.root).filter("is_new")
    expected = [(1000, "Inga"), (1010, "Piper"), (1011, "Piper"), (1012, "Piper")]
    assert_same_rows(inserted.select(RECORD.id, "genus_name"), expected)
    conflicts = (
        Warehouse(spark, warehouse.root).read(QUARANTINE).filter("reason != 'overlong'")
    )
    expected = [(2, "Piper"), (3, "P"), (1020, "Ficus"), (1021, "Fucus")]
    assert_same_rows(conflicts.select(RECORD.id, "genus_name"), expected)


def test_retry_revalidates_and_reports_every_quarantined_row(spark, stocked):
    cases = [
        (record(2, specimen_cost="1", site_id=None, batch_no=3), "null_site"),
        (record(2, specimen_cost="3", batch_no=4), "released"),
        (record(2, specimen_cost="2", batch_no=5), "duplicate"),
        (record(3, batch_no=None), "released"),
        (record(3, batch_no=None), "duplicate"),
        (record(3, genus_name=TOO_LONG, batch_no=6), "overlong"),
        (record(1, specimen_cost="99"), "duplicate"),
        (record(4, taxon_id=101, batch_no=7), "taxon_conflict"),
        (record(5, taxon_id=101, genus_name="other", batch_no=7), "taxon_conflict"),
    ]
    stocked.create(QUARANTINE)
    stocked.append(
        QUARANTINE,
        make_df(spark, QUARANTINE, *(row | {"reason": "old"} for row, _ in cases)),
    )

    report = loads.retry_quarantine(spark, stocked.root)
    assert_same_rows(report, [(row[RECORD.id], "old", status) for row, status in cases])
    assert (
        loads.retry_quarantine(spark, stocked.root)
        .filter("status != first_reason")
        .isEmpty()
    )
    read = Warehouse(spark, stocked.root).read
    assert_same_rows(
        read(SPECIMEN.with_origin()).select(RECORD.id, "specimen_cost", "batch_no"),
        [(1, "10.50", None), (2, "3", 4), (3, "10.50", None)],
    )
    assert_same_rows(
        read(QUARANTINE).select(RECORD.id, "batch_no", "reason"),
        [
            (row[RECORD.id], row["batch_no"], status)
            for row, status in cases
            if status != "released"
        ],
    )


def test_repaired_records_are_released_in_delivery_order(spark, collection, warehouse):
    cases = [
        (record(2, taxon_id=101, genus_name="later", delivery_no=9), "duplicate"),
        (record(3, taxon_id=101, genus_name="other", delivery_no=9), "released"),
        (record(2, taxon_id=101, genus_name="first", delivery_no=8), "released"),
        (record(4, specimen_cost=None, delivery_no=8), "incomplete"),
        (record(None, delivery_no=8), "incomplete"),
    ]
    quarantined = [row | {"quarantine_id": n} for n, (row, _) in enumerate(cases)]
    data_dir = collection(**base_record_tables(), quarantine=quarantined)
    report = loads.release_repaired_records(spark, data_dir, warehouse.root)
    assert_same_rows(
        report.select("quarantine_id", "status"), enumerate(s for _, s in cases)
    )

    read = Warehouse(spark, warehouse.root).read
    taxa = read(TAXON.with_origin()).select("genus_name", "batch_no")
    assert_same_rows(taxa, [("Inga", None), ("first", None)])
    remaining = read(REPAIRED_QUARANTINE.with_origin()).select(
        "quarantine_id", "reason"
    )
    assert_same_rows(
        remaining, [(0, "duplicate"), (3, "incomplete"), (4, "incomplete")]
    )
