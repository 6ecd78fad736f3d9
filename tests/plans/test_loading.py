from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from accessio.jobs.loads import retry_quarantine
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RECORD,
    SITE,
    SPECIMEN,
    STAGING,
)
from accessio.operators import keys
from accessio.operators.integrity import check_foreign_key
from accessio.plans import screening
from accessio.plans.loading import clean_and_load, normalize, rebuild
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import ConstraintError, Warehouse
from tests.support import one_by_one
from tests.support.compare import (
    assert_same_rows,
    assert_same_tables,
    to_multiset,
    stored_ids,
)
from tests.support.faults import Stopped, losing_shuffle_output, stopping_after
from tests.support.rows import BASE_DATE, make_df, read_rows, record

QUARANTINE = RECORD.quarantine


def load(warehouse, *rows, **options):
    """Load staging rows and return the rejection reasons keyed by specimen id."""
    staging_df = make_df(warehouse.spark, STAGING, *rows)
    rejected_df = clean_and_load(warehouse, COLLECTION, staging_df, **options).refused
    return {row.specimen_id: row.reason for row in rejected_df.collect()}


def load_inputs(spark, data_dir, root=None, **options):
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(source, COLLECTION.tables, root)
    clean_and_load(warehouse, COLLECTION, source.read(STAGING), **options)
    return warehouse


def assert_backlog_equals_separate_loads(spark, data_dir, all_or_nothing=False):
    expected = one_by_one.ReferenceCollection(data_dir)
    expected_rejections = []
    for batch_no, records in one_by_one.iter_deliveries(data_dir):
        reasons = expected.refusals(records)
        expected_rejections += [(batch_no, *rejection) for rejection in reasons.items()]
        if not (all_or_nothing and reasons):
            expected.load(records, batch_no)

    warehouse = load_inputs(
        spark, data_dir, by_delivery=True, all_or_nothing=all_or_nothing
    )
    assert_same_tables(warehouse, expected.table)
    quarantine_df = warehouse.read(QUARANTINE.with_origin())
    assert_same_rows(
        quarantine_df.select("batch_no", RECORD.id, "reason"), expected_rejections
    )


@pytest.fixture
def chain_dir(collection):
    """Input where each batch has a conflict on an id only the previous batch can have stored."""
    rows = [record(0, taxon_id=0, site_id=0, batch_no=0)]
    for n in range(1, 5):
        ids = {"taxon_id": n - n % 2, "site_id": n - 1 + n % 2, "batch_no": n}
        conflict_column = "genus_name" if n % 2 else "latitude"
        rows += [
            record(10 * n, **ids),
            record(10 * n + 1, **ids, **{conflict_column: "other"}),
        ]
    return collection(specimen_staging=rows)


@pytest.mark.parametrize("all_or_nothing", [False, True])
def test_backlog_matches_separate_loads(
    spark, on_each, awkward_dirs, chain_dir, all_or_nothing
):
    def check(data_dir):
        assert_backlog_equals_separate_loads(spark, data_dir, all_or_nothing)

    on_each(check, *awkward_dirs[1:], chain_dir)


def test_backlog_too_large_to_broadcast_matches_separate_loads(
    spark, awkward_dirs, as_if_large
):
    assert_backlog_equals_separate_loads(spark, awkward_dirs[0])


def test_large_backlog_with_few_conflicts_matches_separate_loads(
    spark, awkward_dirs, monkeypatch
):
    monkeypatch.setattr(
        screening, "fits_broadcast", lambda df: RECORD.id not in df.columns
    )
    assert_backlog_equals_separate_loads(spark, awkward_dirs[0])


def test_prefiltering_stored_tables_does_not_change_results(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(keys, "is_worth_narrowing", lambda *_: True)
    monkeypatch.setattr(keys, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(keys, "NARROWING_RATIO", 0)
    assert_backlog_equals_separate_loads(spark, sample_dir)


def test_repeatedly_interrupted_load_matches_uninterrupted_load(
    spark, sample_dir, warehouse
):
    expected = one_by_one.ReferenceCollection(sample_dir)
    rejections = expected.load(one_by_one.clean(read_rows(sample_dir, STAGING.name)), 0)
    root = create_working_copy(
        open_tables(spark, sample_dir), COLLECTION.tables, warehouse.root
    ).root

    for version_count in (3, 4):
        with pytest.raises(Stopped), stopping_after(version_count):
            load_inputs(spark, sample_dir, root)
        snapshot = Warehouse(spark, root)
        for table in COLLECTION.tables:
            assert to_multiset(snapshot.read(table)) <= to_multiset(
                expected.table(table)
            )
            for foreign_key in table.foreign_keys:
                assert check_foreign_key(
                    snapshot.read(table), foreign_key, snapshot.read
                ).isEmpty()

    recovered = load_inputs(spark, sample_dir, root)
    assert_same_tables(recovered, expected.table)
    assert_same_rows(
        recovered.read(QUARANTINE).select(RECORD.id, "reason"), rejections.items()
    )


def test_load_recovers_from_lost_shuffle_output(spark, sample_dir, as_if_large):
    expected = one_by_one.ReferenceCollection(sample_dir)
    expected.load(one_by_one.clean(read_rows(sample_dir, STAGING.name)), 0)
    with losing_shuffle_output(spark, times=20):
        warehouse = load_inputs(spark, sample_dir)
    assert_same_tables(warehouse, expected.table)


def test_parent_rows_load_when_specimen_already_exists(stocked):
    assert load(stocked, record(gathering_responsible="Luis", specimen_cost="99")) == {}
    assert stored_ids(stocked, COLLECTOR) == stored_ids(stocked, GATHERING) == [1, 2]
    assert_same_rows(stocked.read(SPECIMEN), [(1, "leaf", "10.50", 100, 1)])


def test_all_or_nothing_load_writes_nothing_if_any_record_is_invalid(warehouse):
    rejections = load(
        warehouse, record(1), record(2, site_id=None), all_or_nothing=True
    )
    assert rejections == {2: "null_site"}
    assert_same_tables(warehouse, lambda table: [])


def test_if_empty_guard_rejects_records_with_new_taxon_or_site(stocked):
    next_day = {"gathering_date": BASE_DATE + timedelta(1)}
    rows = record(2, taxon_id=101), record(3, site_id=7), record(4, **next_day)
    assert load(stocked, *rows, guard="if_empty") == {
        2: "unknown_taxon",
        3: "unknown_site",
    }
    assert stored_ids(stocked, SPECIMEN) == [1, 4]


def test_quarantine_retry_releases_records_with_resolved_conflicts(spark, stocked):
    conflicting_rows = record(2, site_id=7), record(3, site_id=7, latitude="10.3")
    load(
        stocked,
        *conflicting_rows,
        record(4, site_id=None, batch_no=5),
        by_delivery=True
    )
    stocked.append(SITE, make_df(spark, SITE, conflicting_rows[0]))

    released = [(specimen_id, "site_conflict", "released") for specimen_id in (2, 3)]
    report_df = retry_quarantine(spark, stocked.root)
    assert_same_rows(report_df, [*released, (4, "null_site", "null_site")])
    assert stored_ids(stocked, SPECIMEN) == [1, 2, 3]
    quarantine_df = Warehouse(spark, stocked.root).read(QUARANTINE.with_origin())
    assert_same_rows(quarantine_df.select(RECORD.id, "batch_no"), [(4, 5)])


def test_ids_restart_after_rebuild(stocked):
    rebuild(stocked, COLLECTION)
    load(stocked, record(2, gathering_responsible="Luis"), guard="if_empty")
    assert_same_rows(stocked.read(COLLECTOR), [(1, "Luis")])
    assert_same_rows(stocked.read(SPECIMEN), [(2, "leaf", "10.50", 100, 1)])


def test_normalize_enforces_primary_key_on_uncleaned_records(spark, warehouse):
    with pytest.raises(ConstraintError, match="specimen.*primary_key"):
        normalize(warehouse, COLLECTION, make_df(spark, RECORD, record(), record()))
    assert stored_ids(warehouse, SPECIMEN) == []


def test_fingerprint_collision_raises_constraint_error(warehouse, monkeypatch):
    monkeypatch.setattr(screening, "fingerprint", lambda columns: lit(0))
    with pytest.raises(ConstraintError, match="site.*primary_key"):
        load(warehouse, record(1), record(2, latitude="10.3"), by_delivery=True)
    assert_same_tables(warehouse, lambda table: [])
