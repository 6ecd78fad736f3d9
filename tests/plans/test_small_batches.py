"""Tests that a small batch scans a large table's keys at most once and does not shuffle them."""

import pytest

from accessio.model.specimens import COLLECTION, SPECIMEN, STAGING
from accessio.plans.calls import answer_lookups, apply_inserts
from accessio.plans.loading import clean_and_load
from accessio.plans.replay import apply_net_effect, replay
from accessio.runtime.scratch import materialize
from tests.support.metrics import measured
from tests.support.rows import make_df, record

STORED_ROW_COUNT = 400_000
# Stored ids are even, so half of these already exist. They span the table's whole key range.
INCOMING_IDS = range(2, 2 * STORED_ROW_COUNT, 4001)


@pytest.fixture(params=["100k", -1], ids=["with broadcasts", "without"])
def large(request, spark, stocked, configure):
    seed_df = stocked.read(SPECIMEN).drop(SPECIMEN.id)
    df = seed_df.selectExpr(
        f"explode(sequence(2L, {2 * STORED_ROW_COUNT}L, 2L)) AS specimen_id", "*"
    )
    stocked.replace(SPECIMEN, df.repartitionByRange(20, SPECIMEN.id), validate=False)
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)
    return stocked


def calls(spark, ids):
    rows = (record(n, request_seq=n, op="insert", gathering_id=1) for n in ids)
    return materialize(make_df(spark, SPECIMEN.call_log, *rows))


def test_inserts_scan_stored_keys_once(spark, large):
    with measured(spark) as metrics:
        apply_inserts(large, SPECIMEN, calls(spark, INCOMING_IDS))
    assert large.read(SPECIMEN).count() == STORED_ROW_COUNT + len(INCOMING_IDS) // 2
    assert (
        0.5 * STORED_ROW_COUNT < metrics["read"] < 1.1 * STORED_ROW_COUNT
        and metrics["shuffled"] < 0.05 * STORED_ROW_COUNT
    )


@pytest.mark.parametrize("with_outcomes", [True, False])
def test_log_replay_scans_stored_keys_once(spark, large, with_outcomes):
    with measured(spark) as metrics:
        if with_outcomes:
            replay(large, COLLECTION, SPECIMEN, calls(spark, INCOMING_IDS))
        else:
            apply_net_effect(large, SPECIMEN, calls(spark, INCOMING_IDS))
    assert large.read(SPECIMEN).count() == STORED_ROW_COUNT + len(INCOMING_IDS) // 2
    assert (
        0.5 * STORED_ROW_COUNT < metrics["read"] < 1.1 * STORED_ROW_COUNT
        and metrics["shuffled"] < 0.05 * STORED_ROW_COUNT
    )


def test_load_scans_stored_keys_once(spark, large):
    with measured(spark) as metrics:
        clean_and_load(
            large, COLLECTION, make_df(spark, STAGING, *map(record, INCOMING_IDS))
        )
    assert large.read(SPECIMEN).count() == STORED_ROW_COUNT + len(INCOMING_IDS) // 2
    assert (
        0.5 * STORED_ROW_COUNT < metrics["read"] < 1.1 * STORED_ROW_COUNT
        and metrics["shuffled"] < 0.05 * STORED_ROW_COUNT
    )


def test_point_lookups_and_deletes_skip_most_files(spark, large, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    requests_df = calls(spark, [-(2**63), 10, 700_000, 2**63 - 1])
    with measured(spark) as metrics:
        results_df = answer_lookups(requests_df, SPECIMEN, large.read)
        assert sorted(row.specimen_id for row in results_df.collect()) == [10, 700_000]
        large.delete(SPECIMEN, requests_df.select(SPECIMEN.id))
    plan = results_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(specimen_id,700000)" in plan
    assert (
        large.read(SPECIMEN).count() == STORED_ROW_COUNT - 2
        and metrics["read"] < 0.5 * STORED_ROW_COUNT
    )
