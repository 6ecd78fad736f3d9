"""Performance tests for large inputs: task sizes and shuffle volume."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from accessio.jobs import loads, profiling, refresh, staging
from accessio.model.order_lines import ORDER_LINE
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    RECORD,
    SITE,
    SPECIMEN,
    STAGING,
)
from accessio.operators import labels, running, sizing
from accessio.operators.cleaning import clean
from accessio.plans.consensus import resolve_by_majority
from accessio.plans.loading import clean_and_load, normalize
from accessio.plans.spellings import unify_spellings
from accessio.sources.inputs import open_tables
from accessio.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.metrics import measured
from tests.support.rows import make_df, record, base_record_tables

IDS = range(10, 410)
TEXT_BYTES = 4000 * len(IDS)


@pytest.fixture
def wide(configure):
    """Return records with long synthetic descriptions and prevent automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    rng = random.Random(1)
    return [record(n, specimen_description=rng.randbytes(2000).hex()) for n in IDS]


def read_quarantine(warehouse, *columns):
    return (
        Warehouse(warehouse.spark, warehouse.root)
        .read(RECORD.quarantine)
        .select(*columns)
    )


def test_task_count_scales_with_order_lines(
    spark, collection, warehouse, configure, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    ids = range(3000)
    items = [
        {"l_orderkey": 1, "l_linenumber": n, "l_partkey": n, "l_suppkey": 1}
        for n in ids
    ]
    data_dir = collection(
        lineitem=items,
        orders=[{"o_orderkey": 1}],
        part=[{"p_partkey": n} for n in ids],
        supplier=[{"s_suppkey": 1}],
    )
    original_conf = spark.conf.getAll

    order_lines = loads.load_order_lines(spark, data_dir, warehouse.root).collect()
    assert sorted(order_lines) == [(1, n, n, 1, None, n + 1) for n in ids]
    files = Path(warehouse.root.removeprefix("file:"), ORDER_LINE.name).rglob(
        "*.parquet"
    )
    assert max(pq.read_metadata(file).num_rows for file in files) < 1000
    assert spark.conf.getAll == original_conf


def test_cleaning_shuffles_only_records_with_duplicate_ids(spark, collection, wide):
    dupes = [
        record(10, specimen_description=""),
        record(11, specimen_description=None),
        wide[2],
    ]
    staging_df = open_tables(spark, collection(specimen_staging=wide + dupes)).read(
        STAGING
    )
    with measured(spark) as metrics:
        cleaned_rows = clean(staging_df, COLLECTION).collect()
    expected = [
        tuple(row[name] for name in RECORD.columns) for row in (dupes[0], *wide[1:])
    ]
    assert (
        sorted(cleaned_rows) == expected
        and metrics["shuffled_bytes"] < 0.2 * TEXT_BYTES
    )


def test_majority_vote_shuffles_only_conflicting_records(
    spark, collection, wide, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    text = "".join(row["specimen_description"] for row in wide[:5])
    conflicts = [
        record(n, site_id=7, site_description=v)
        for n, v in enumerate([text, text, "slip"])
    ]
    read = open_tables(spark, collection(specimen_staging=wide + conflicts)).read
    with measured(spark) as metrics:
        resolved = resolve_by_majority(
            read(STAGING).select(*RECORD.columns), COLLECTION, read
        ).collect()
    assert [row.site_description for row in sorted(resolved)] == [text] * 3 + [
        "ridge"
    ] * len(IDS)
    assert metrics["shuffled_bytes"] < 0.2 * TEXT_BYTES


def test_quarantining_raw_records_does_not_shuffle_valid_records(
    spark, collection, warehouse, wide
):
    raw_df = open_tables(spark, collection(specimen_staging=wide)).read(STAGING)
    raw_df = raw_df.select(*RECORD.columns)
    corrected_df = make_df(
        spark, RECORD, record(10, site_id=None), *map(record, IDS[1:])
    )
    with measured(spark) as metrics:
        normalize(warehouse, COLLECTION.filling(SITE), corrected_df, delivered=raw_df)
    rejected_df = read_quarantine(warehouse, RECORD.id, SITE.id, "reason")
    assert_same_rows(rejected_df, [(10, 2216, "null_site")])
    assert metrics["shuffled_bytes"] < 0.2 * TEXT_BYTES


def test_unifying_spellings_shuffles_only_changed_records(spark, collection, wide):
    extra_rows = [
        record(2, gathering_responsible="ANA "),
        record(3, gathering_responsible="Bo"),
    ]
    data_dir = collection(**base_record_tables(), specimen_staging=wide + extra_rows)
    read = open_tables(spark, data_dir).read
    with measured(spark) as metrics:
        unified = unify_spellings(read(STAGING), COLLECTOR, read(COLLECTOR)).collect()
    names = {row.specimen_id: row.gathering_responsible for row in unified}
    assert names == dict.fromkeys([2, *IDS], "Ana") | {3: "Bo"} and len(unified) == len(
        names
    )
    assert metrics["shuffled_bytes"] < 0.2 * TEXT_BYTES


def test_numbering_duplicates_does_not_shuffle_unique_records(spark, collection, wide):
    data_dir = collection(specimen_staging=[*wide, wide[0], record(11)])
    with measured(spark) as metrics:
        dupes = staging.number_specimen_copies(spark, data_dir).collect()
    actual = sorted((row.specimen_id, row.copy_no, row.differs) for row in dupes)
    assert actual == [(10, 1, False), (10, 2, False), (11, 1, False), (11, 2, True)]
    assert metrics["shuffled_bytes"] < 0.2 * TEXT_BYTES


@pytest.mark.parametrize("has_room", [True, False])
def test_rejection_reasons_are_broadcast_when_small_enough(
    spark, collection, warehouse, wide, monkeypatch, has_room
):
    if not has_room:
        monkeypatch.setattr(labels, "BROADCAST_BLOCKS", 0)
    overrides = {
        None: {},
        "unknown_taxon": {"taxon_id": 5},
        "unknown_gathering": {"site_id": 5},
        "overlong": {"specimen_cost": "9" * 251},
    }
    reasons = {
        n: list(overrides)[n % len(overrides)] if n > 390 else "unknown_taxon"
        for n in IDS
    }
    staging_rows = [row | overrides[reasons[row[RECORD.id]]] for row in wide]
    data_dir = collection(**base_record_tables(), specimen_staging=staging_rows)
    with measured(spark) as metrics:
        inserted_df = refresh.load_specimens(spark, data_dir, warehouse.root)
    assert_same_rows(
        inserted_df.select(RECORD.id), [(n,) for n in IDS if not reasons[n]]
    )
    expected_rejections = [(n, reason) for n, reason in reasons.items() if reason]
    assert_same_rows(
        read_quarantine(warehouse, RECORD.id, "reason"), expected_rejections
    )
    assert (metrics["shuffled_bytes"] < 0.3 * TEXT_BYTES) == has_room


def test_dependency_check_shuffles_rows_instead_of_values(
    spark, collection, monkeypatch
):
    monkeypatch.setattr(running, "CROWDED_ROWS", 50)
    staging_rows = [record(n, taxon_id=n // 2, site_id=max(n, 99)) for n in range(1000)]
    data_dir = collection(
        specimen_staging=[*staging_rows, staging_rows[0] | {"genus_name": None}]
    )
    with measured(spark) as metrics:
        dependencies = profiling.check_dependencies(spark, data_dir).collect()
    assert len(dependencies) == 51
    assert {tuple(row) for row in dependencies if row.broken_keys} == {
        ("specimen_id", "genus_name", 1000, 1, 1),
        ("taxon_id", "genus_name", 500, 1, 1),
        ("taxon_id", "specimen_id", 500, 500, 500),
        ("taxon_id", "site_id", 500, 450, 450),
        ("site_id", "genus_name", 901, 1, 1),
        ("site_id", "specimen_id", 901, 1, 99),
        ("site_id", "taxon_id", 901, 1, 98),
    }
    assert metrics["shuffled"] < 12 * len(staging_rows)


def test_single_batch_is_shuffled_only_once(spark, stocked, wide, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    batch_df = make_df(spark, STAGING, *wide, record(2, taxon_id=5))
    with measured(spark) as metrics:
        result = clean_and_load(
            stocked, COLLECTION.filling(SPECIMEN), batch_df, by_delivery=True
        )
    assert_same_rows(
        result.added[SPECIMEN].select(RECORD.id, "batch_no"), [(n, 1) for n in IDS]
    )
    assert_same_rows(result.refused.select(RECORD.id, "batch_no"), [(2, 1)])
    assert metrics["shuffled_bytes"] < 1.5 * TEXT_BYTES
