"""Verify table contents after each job. Job reports are compared with reference SQL elsewhere."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from accessio.jobs import checks, checks_sql, exchange, maintenance, previews, refresh
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RANKS,
    RECORD,
    SITE,
    SPECIMEN,
    STAGING,
)
from accessio.plans.loading import clean_and_load
from accessio.sources.csv_import import REJECTED_LINES
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import ConstraintError, Warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    stored_ids,
)
from tests.support.one_by_one import ReferenceCollection, values
from tests.support.rows import make_df, read_rows, record, base_record_tables


@pytest.fixture
def data_dir(awkward_dirs):
    return awkward_dirs[2]


@pytest.fixture
def copied(spark, data_dir, warehouse):
    return create_working_copy(
        open_tables(spark, data_dir), COLLECTION.tables, warehouse.root
    )


@pytest.mark.parametrize(
    "job", [maintenance.withdraw_gatherings, maintenance.purge_unused_rows]
)
def test_deletes_match_report_and_are_idempotent(spark, data_dir, copied, job):
    expected = ReferenceCollection(data_dir)
    tables = {table.name: table for table in COLLECTION.tables}
    removed = job(spark, data_dir, copied.root).collect()
    for row in removed:
        expected.remove(tables[row.table_name], row.row_id)
    assert_same_tables(copied, expected.table)
    assert removed and job(spark, data_dir, copied.root).isEmpty()


def test_merging_parents_updates_foreign_keys_and_preserves_lineage(spark, warehouse):
    names = ["Ana", "ANA ", "Aña", "ana"]
    rows = [
        record(n, gathering_responsible=name, batch_no=n)
        for n, name in enumerate(names, 1)
    ]
    rows[3]["site_id"] = 7
    clean_and_load(
        warehouse, COLLECTION, make_df(spark, STAGING, *rows), by_delivery=True
    )

    for _ in range(2):
        maintenance.merge_repeated_parents(spark, warehouse.root, warehouse.root)
        read = Warehouse(spark, warehouse.root).read
        gatherings = read(GATHERING.with_origin()).select(
            GATHERING.id, COLLECTOR.id, "batch_no"
        )
        specimens = read(SPECIMEN.with_origin()).select("batch_no", GATHERING.id)
        assert_same_rows(read(COLLECTOR), [(1, "Ana"), (3, "Aña")])
        assert_same_rows(gatherings, [(1, 1, 1), (3, 3, 3), (4, 1, 4)])
        assert_same_rows(specimens, [(1, 1), (2, 1), (3, 3), (4, 4)])


@pytest.mark.parametrize(
    "job", [maintenance.restore_tables, maintenance.compact_tables]
)
def test_rewrite_preserves_rows_and_writes_to_target_warehouse(
    spark, data_dir, warehouse, job
):
    job(spark, data_dir, warehouse.root)
    assert_same_tables(warehouse, ReferenceCollection(data_dir).table)
    (path,) = Warehouse(spark, warehouse.root).paths(SPECIMEN)
    assert path.startswith(warehouse.root)


def test_compacted_files_are_globally_sorted_by_key(
    spark, sample_dir, warehouse, as_if_large
):
    maintenance.compact_tables(spark, sample_dir, warehouse.root)
    (path,) = Warehouse(spark, warehouse.root).paths(SPECIMEN)
    files = sorted(Path(path.removeprefix("file:")).glob("*.parquet"))
    ids = [n for file in files for n in pq.read_table(file)[SPECIMEN.id].to_pylist()]
    assert len(files) > 1 and ids == sorted(ids)


def test_restore_preserves_id_counters_and_lineage(spark, warehouse, tmp_path):
    rows = record(1, batch_no=4), record(2, site_id=7, batch_no=5)
    clean_and_load(
        warehouse, COLLECTION, make_df(spark, STAGING, *rows), by_delivery=True
    )
    for table in (SPECIMEN, GATHERING):
        warehouse.delete(table, spark.range(2, 3).toDF(GATHERING.id))

    maintenance.restore_tables(spark, warehouse.root, str(tmp_path / "restored"))
    restored = Warehouse(spark, str(tmp_path / "restored"))
    assert restored.last_id(GATHERING) == 2
    assert_same_rows(
        restored.read(GATHERING.with_origin()).select(GATHERING.id, "batch_no"),
        [(1, 4)],
    )


def test_reimport_does_not_duplicate_rejected_lines(spark, collection, warehouse):
    data_dir = collection(
        import_lines=[{"file_name": f"{n}.csv", "line": "cut off"} for n in "ab"]
    )
    for _ in range(2):
        exchange.import_and_load(spark, data_dir, warehouse.root)
    rejected = Warehouse(spark, warehouse.root).read(REJECTED_LINES)
    assert_same_rows(
        rejected.select("file", "line"), [("a.csv", "cut off"), ("b.csv", "cut off")]
    )


def test_ambiguous_collector_lookup_raises_in_fail_mode(spark, collection):
    collectors = [{"gathering_responsible_id": n, "name": "Ana"} for n in (1, 2)]
    data_dir = collection(specimen_staging=[record()], gathering_responsible=collectors)
    with pytest.raises(
        SparkRuntimeException, match="several rows offer a gathering_responsible_id"
    ):
        previews.stored_values(spark, data_dir, ambiguous="fail").collect()


@pytest.fixture
def damaged_dir(collection):
    tables = base_record_tables()
    tables["taxon"] += [record(genus_name="x" * 51), {}, {}]
    tables["gathering"] += [record(gathering_id=2, gathering_responsible_id=1)]
    tables["specimen"] += [record(2, taxon_id=999, gathering_id=9), record(3)]
    return collection(**tables)


def test_audit_counts_constraint_violations_in_backup(spark, damaged_dir):
    audit = checks.audit_stored_tables(spark, damaged_dir)
    assert_matches_sql(audit, checks_sql.CONSTRAINT_VIOLATION_COUNTS, damaged_dir)
    assert len({row.rule for row in audit.collect() if row.bad_rows}) == 5


def test_restore_of_invalid_backup_fails_atomically(spark, damaged_dir, warehouse):
    with pytest.raises(ConstraintError):
        maintenance.restore_tables(spark, damaged_dir, warehouse.root)
    assert not any(map(Warehouse(spark, warehouse.root).holds, COLLECTION.tables))


def test_coordinates_are_repaired_only_if_result_is_valid(spark, collection, warehouse):
    repairs = {
        ("9,5", " -8.25"): ("9.5", "-8.25"),
        ("9°30'S", "0°3'E"): ("-9.500000", "0.050000"),
    }
    unchanged = [
        (" 9.5", "1"),
        ("95,5", "1"),
        ("0,0", "0,0"),
        ("9°30'E", "1"),
        ("9,5", ""),
    ]
    points = list(enumerate([*repairs, *unchanged]))
    sites = [
        record(site_id=n, latitude=point[0], longitude=point[1]) for n, point in points
    ]

    report = maintenance.repair_site_coordinates(
        spark, collection(site=sites), warehouse.root
    )
    assert_same_rows(report, [(n, *point, *repairs[point]) for n, point in points[:2]])
    expected = [(n, *repairs.get(point, point), "ridge") for n, point in points]
    assert_same_tables(warehouse, lambda _: expected, SITE)


def test_upsert_sites_is_idempotent(spark, data_dir, warehouse):
    first = refresh.upsert_sites(spark, data_dir, warehouse.root).collect()
    second = refresh.upsert_sites(spark, data_dir, warehouse.root)
    assert_same_rows(second, [(*row[:4], "unchanged") for row in first])


def test_load_if_empty_skips_seeded_tables(spark, collection, stocked):
    data_dir = collection(specimen_staging=[record(2, taxon_id=101)])
    report = refresh.load_if_empty(spark, data_dir, stocked.root)
    assert_same_rows(
        report, [(1, "taxon", "skipped", 1, 1, 1), (1, "site", "skipped", 1, 1, 0)]
    )


def test_refresh_quarantines_each_rejected_row_once(spark, collection, warehouse):
    changes = [
        {"site_id": None},
        {"latitude": "9" * 251},
        {},
        {"latitude": "10.3"},
        {"site_id": 7},
    ]
    data_dir = collection(
        specimen_staging=[record(n, **row) for n, row in enumerate(changes)]
    )
    for _ in range(2):
        refresh.load_sites(spark, data_dir, warehouse.root)
    rejected = Warehouse(spark, warehouse.root).read(SITE.quarantine).select("reason")
    assert_same_rows(
        rejected, [("null_id",), ("overlong",), ("conflict",), ("conflict",)]
    )
    assert stored_ids(warehouse, SITE) == [7]


def test_csv_load_stores_valid_rows_and_records_rejects(spark, tmp_path, warehouse):
    rows = record(1), record(2, site_id=""), record("pending")
    csv_path = tmp_path / "delivered.csv"
    csv_path.write_text(
        "\n".join(",".join(map(str, values(r, RECORD.columns))) for r in rows)
    )

    row_counts = exchange.load_csv_files(spark, str(csv_path), warehouse.root)
    assert [row.rows for row in row_counts.collect()] == [1] * 5
    read = Warehouse(spark, warehouse.root).read
    assert_same_rows(
        read(RECORD.quarantine).select(RECORD.id, "reason"), [(2, "null_site")]
    )
    assert_same_rows(
        read(REJECTED_LINES).selectExpr("inline(faults)"), [(RECORD.id, "pending")]
    )


def repair_until_stable(taxa):
    while True:
        parents = defaultdict(set)
        edges = [
            (row, parent_rank, rank)
            for row in taxa
            for parent_rank, rank in pairwise(RANKS[:-1])
        ]
        for row, parent_rank, rank in edges:
            if row[rank] is not None and row[parent_rank] is not None:
                parents[rank, row[rank]].add(row[parent_rank])
        updates = [
            (row, parent_rank, *parents[rank, row[rank]])
            for row, parent_rank, rank in edges
            if row[parent_rank] is None and len(parents[rank, row[rank]]) == 1
        ]
        if not updates:
            return taxa
        for row, parent_rank, name in updates:
            row.update({parent_rank: name, "filled": row["filled"] + 1})


def test_fill_missing_ranks_matches_iterative_reference(
    spark, on_each, collection, larger_dir
):
    rng = random.Random(9)
    sparse_taxa = [
        {"taxon_id": n}
        | {
            rank: f"{n // 8}{rng.choice('aab')}"
            for rank in RANKS
            if rng.random() < 0.45
        }
        for n in range(4000)
    ]

    def check(data_dir):
        taxa = repair_until_stable(
            [row | {"filled": 0} for row in read_rows(data_dir, "taxon")]
        )
        expected = [tuple(row.values()) for row in taxa]
        assert_same_rows(maintenance.fill_missing_ranks(spark, data_dir), expected)

    on_each(check, collection(taxon=sparse_taxa), larger_dir)
