from datetime import datetime

import pytest

from accessio.jobs import requests
from accessio.model.specimens import COLLECTION, GATHERING, SPECIMEN, TAXON
from accessio.operators import keys
from accessio.plans.calls import apply_deletes, apply_inserts, bind_arguments
from accessio.sources.inputs import open_warehouse
from accessio.sources.warehouse import ConstraintError, Warehouse
from tests.support.compare import assert_same_rows, assert_same_tables
from tests.support.one_by_one import ReferenceCollection, values
from tests.support.rows import make_df, record, base_record_tables


def assert_matches_sequential_replay(spark, job, data_dir, tables, columns):
    """Assert that the job's report and final tables match a sequential replay of the calls."""
    warehouse = open_warehouse(spark)
    reference = ReferenceCollection(data_dir)
    expected_outcomes = [
        values(outcome, columns) for outcome in reference.replay(data_dir, *tables)
    ]
    assert_same_rows(job(spark, data_dir, warehouse.root), expected_outcomes)
    assert_same_tables(warehouse, reference.table, *tables)
    if GATHERING in tables:
        assert (
            Warehouse(spark, warehouse.root).last_id(GATHERING)
            == reference.last_id[GATHERING]
        )


REPLAY_CASES = {
    requests.replay_specimen_calls: (
        [SPECIMEN],
        ["request_seq", "op", "specimen_id", "status", "source_seq"],
    ),
    requests.replay_gathering_calls: (
        [GATHERING],
        ["request_seq", "op", "status", "matched", "new_id"],
    ),
    requests.replay_all_calls: (
        [TAXON, GATHERING, SPECIMEN],
        ["entity", "request_seq", "op", "status"],
    ),
}
parametrize_replay_jobs = pytest.mark.parametrize(
    "job", REPLAY_CASES, ids=lambda job: job.__name__
)


@parametrize_replay_jobs
def test_batch_replay_matches_sequential_replay(
    spark, on_each, awkward_dirs, empty_dir, job
):
    def check(data_dir):
        assert_matches_sequential_replay(spark, job, data_dir, *REPLAY_CASES[job])

    on_each(check, *awkward_dirs[1:], empty_dir)


@parametrize_replay_jobs
def test_batch_replay_handles_skewed_keys(spark, awkward_dirs, as_if_large, job):
    assert_matches_sequential_replay(spark, job, awkward_dirs[0], *REPLAY_CASES[job])


@parametrize_replay_jobs
def test_prefiltering_stored_tables_does_not_change_outcomes(
    spark, sample_dir, monkeypatch, job
):
    monkeypatch.setattr(keys, "is_worth_narrowing", lambda *_: True)
    assert_matches_sequential_replay(spark, job, sample_dir, *REPLAY_CASES[job])


def test_replay_resolves_chained_delete_dependencies(spark, collection):
    """Whether taxon n is deleted determines which of two inserts with the same ID succeeds.

    That in turn determines whether the delete of taxon n + 1 is blocked.
    """
    inserts = [
        record(
            100 + n,
            op="insert",
            request_seq=10 * n + step,
            taxon_id=n + step,
            gathering_id=1,
        )
        for n in range(5)
        for step in (0, 1)
    ]
    data_dir = collection(
        **base_record_tables() | {"taxon": [{"taxon_id": n} for n in (*range(6), 100)]},
        taxon_requests=[
            {"op": "delete", "request_seq": 10 * n, "taxon_id": n} for n in range(6)
        ],
        specimen_requests=inserts,
    )
    outcomes_df = requests.replay_all_calls(spark, data_dir).filter("entity = 'taxon'")
    assert [row.status for row in sorted(outcomes_df.collect())] == [
        "deleted",
        "blocked",
    ] * 3


@pytest.mark.parametrize(
    ("job", "table", "op"),
    [
        (requests.insert_specimens, SPECIMEN, "insert"),
        (requests.insert_taxa, TAXON, "insert"),
        (requests.insert_gatherings, GATHERING, "insert"),
        (requests.delete_taxa, TAXON, "delete"),
        (requests.delete_gatherings, GATHERING, "delete"),
    ],
)
def test_single_operation_jobs_persist_changes_and_are_idempotent(
    spark, awkward_dirs, warehouse, job, table, op
):
    reference = ReferenceCollection(awkward_dirs[1])
    reference.replay(awkward_dirs[1], table, ops=[op])
    for _ in range(2):
        job(spark, awkward_dirs[1], warehouse.root)
        assert_same_tables(warehouse, reference.table, table)


def test_deleted_gathering_id_is_not_reused(spark, stocked):
    next_morning = datetime(1991, 1, 14, 9)
    call = record(
        request_seq=1, gathering_responsible_id=1, gathering_date=next_morning
    )
    calls_df = bind_arguments(make_df(spark, GATHERING.call_log, call), GATHERING)
    assert apply_inserts(stocked, GATHERING, calls_df).first().gathering_id == 2
    assert (
        apply_deletes(stocked, COLLECTION, GATHERING, calls_df).first().status
        == "deleted"
    )
    assert (
        apply_inserts(Warehouse(spark, stocked.root), GATHERING, calls_df)
        .first()
        .gathering_id
        == 3
    )


def test_rejects_overlong_arguments_unless_truncated(spark, stocked):
    calls_df = make_df(
        spark, TAXON.call_log, record(request_seq=1, taxon_id=101, genus_name="x" * 51)
    )
    with pytest.raises(ConstraintError, match="length"):
        apply_inserts(stocked, TAXON, bind_arguments(calls_df, TAXON, truncate=False))
    apply_inserts(stocked, TAXON, bind_arguments(calls_df, TAXON))
    assert (
        keys.lookup_rows(stocked.read(TAXON), taxon_id=101).first().genus_name
        == "x" * 50
    )
