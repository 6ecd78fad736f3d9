from os.path import basename

import pytest

from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    SITE,
    SPECIMEN,
    TAXON,
)
from accessio.runtime.filesystem import Folder
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import ConstraintError, SchemaError, Warehouse
from tests.support.compare import assert_same_rows, stored_ids
from tests.support.rows import BASE_DATE, make_df, record


def taxa(spark, *ids):
    return make_df(spark, TAXON, *({"taxon_id": taxon_id} for taxon_id in ids))


def test_new_table_is_empty_with_declared_schema(warehouse):
    warehouse.create(GATHERING)
    assert warehouse.read(GATHERING).dtypes == [
        (f.name, f.type) for f in GATHERING.fields
    ]
    assert stored_ids(warehouse, GATHERING) == []


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError, match="no table taxon"):
        warehouse.read(TAXON)


def test_append_resolves_columns_by_name_and_preserves_earlier_snapshots(
    spark, stocked
):
    snapshot_df = stocked.read(TAXON)
    stocked.append(TAXON, taxa(spark, 101).select(*reversed(TAXON.columns)))
    assert stored_ids(stocked, TAXON) == [100, 101]
    assert snapshot_df.count() == 1


@pytest.mark.parametrize(
    "columns",
    [["taxon_id"], ["*", "1 AS surplus"], ["int(taxon_id)", "* EXCEPT (taxon_id)"]],
    ids=["missing", "surplus", "mistyped"],
)
def test_schema_mismatch_is_rejected(spark, stocked, columns):
    with pytest.raises(SchemaError):
        stocked.replace(TAXON, taxa(spark, 101).selectExpr(*columns))


@pytest.mark.parametrize(
    ("table", "rows", "rule"),
    [
        (SITE, [record(site_id=7, latitude=None)], "not_null"),
        (TAXON, [record(taxon_id=7, genus_name="x" * 51)], "length"),
        (TAXON, [record(taxon_id=7)] * 2, "primary_key"),
        (TAXON, [record()], "primary_key"),
        (SPECIMEN, [record(2, taxon_id=999, gathering_id=1)], "foreign_key"),
        (
            GATHERING,
            [record(gathering_id=2, gathering_responsible_id=9)],
            "foreign_key",
        ),
    ],
)
def test_constraint_violation_rejects_entire_write(spark, stocked, table, rows, rule):
    ids_before = stored_ids(stocked, table)
    with pytest.raises(ConstraintError, match=rule) as exc_info:
        stocked.append(table, make_df(spark, table, *rows))
    assert [violation.rule for violation in exc_info.value.violations.collect()] == [
        rule
    ]
    assert stored_ids(stocked, table) == ids_before


def test_table_can_be_overwritten_with_rows_derived_from_itself(stocked):
    shifted_df = stocked.read(SPECIMEN).withColumn(
        "specimen_id", stocked.read(SPECIMEN)[0] + 5
    )
    stocked.replace(SPECIMEN, shifted_df)
    assert stored_ids(stocked, SPECIMEN) == [6]


def test_delete_rewrites_only_affected_files(spark, warehouse):
    warehouse.create(TAXON)
    untouched = set(warehouse.append(TAXON, taxa(spark, 1, 2).coalesce(1)).inputFiles())
    touched = set(warehouse.append(TAXON, taxa(spark, 3, 4).coalesce(1)).inputFiles())
    warehouse.delete(TAXON, taxa(spark, 3, 3, 9, None).select(TAXON.id))
    assert stored_ids(warehouse, TAXON) == [1, 2, 4]
    assert set(warehouse.read(TAXON).inputFiles()) & (touched | untouched) == untouched


def test_delete_does_not_list_unaffected_files_individually(spark, warehouse):
    warehouse.create(TAXON)
    warehouse.append(TAXON, taxa(spark, *range(40)).repartitionByRange(8, TAXON.id))
    warehouse.delete(TAXON, taxa(spark, 7).select(TAXON.id))
    assert (
        len(warehouse.paths(TAXON)) == 3 and warehouse.superseded_files().count() == 1
    )

    working_copy = create_working_copy(open_tables(spark, warehouse.root), [TAXON])
    assert stored_ids(working_copy, TAXON) == [n for n in range(40) if n != 7]
    working_copy.delete(TAXON, taxa(spark, *range(0, 40, 2)).select(TAXON.id))
    assert stored_ids(working_copy, TAXON) == [n for n in range(1, 40, 2) if n != 7]
    assert len(working_copy.paths(TAXON)) == 1


def test_warehouse_always_opens_latest_version(spark, warehouse):
    for offset in range(20):
        warehouse.record_progress("stream", offset)
        assert Warehouse(spark, warehouse.root).progress("stream") == offset


def test_only_replaced_files_are_listed_as_superseded(spark, stocked):
    assert stocked.superseded_files().isEmpty()
    stocked.append(TAXON, taxa(spark, 1).coalesce(1))
    (replaced_path,) = stocked.append(TAXON, taxa(spark, 2, 3).coalesce(1)).inputFiles()
    stocked.delete(TAXON, taxa(spark, 3).select(TAXON.id))
    (superseded_file,) = stocked.superseded_files().collect()
    assert basename(superseded_file.path) == basename(replaced_path)


def test_rewritten_rows_preserve_batch_lineage(spark, warehouse):
    warehouse.create(TAXON)
    warehouse.append(
        TAXON, taxa(spark, 1, 2).selectExpr("*", "7 AS batch_no").coalesce(1)
    )
    warehouse.delete(TAXON, taxa(spark, 1).select(TAXON.id))
    assert_same_rows(
        warehouse.read(TAXON.with_origin()).select(TAXON.id, "batch_no"), [(2, 7)]
    )


def test_empty_append_adds_no_files(spark, stocked):
    paths_before = stocked.paths(TAXON)
    stocked.append(TAXON, taxa(spark))
    assert stocked.paths(TAXON) == paths_before


def test_failure_before_commit_leaves_table_unchanged(spark, stocked, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(Folder, "rename", raise_connection_error)
    with pytest.raises(ConnectionError):
        stocked.merge(TAXON, taxa(spark, 100).select(TAXON.id), taxa(spark, 101))
    assert stored_ids(stocked, TAXON) == [100]


def test_transaction_commits_atomically_on_exit(spark, stocked):
    with stocked.transaction() as txn:
        txn.append(TAXON, taxa(spark, 101))
        txn.append(
            SPECIMEN, make_df(spark, SPECIMEN, record(2, taxon_id=101, gathering_id=1))
        )
        assert stored_ids(stocked, TAXON) == [100]
    assert (stored_ids(stocked, TAXON), stored_ids(stocked, SPECIMEN)) == (
        [100, 101],
        [1, 2],
    )


def test_failed_transaction_rolls_back(spark, stocked):
    with pytest.raises(ConstraintError), stocked.transaction() as txn:
        txn.append(TAXON, taxa(spark, 101))
        txn.append(TAXON, taxa(spark, 101))
    assert stored_ids(stocked, TAXON) == [100]


def test_foreign_key_check_aborts_transaction_that_orphans_rows(spark, stocked):
    with pytest.raises(
        ConstraintError, match="foreign_key"
    ), stocked.transaction() as txn:
        txn.delete(TAXON, taxa(spark, 100).select(TAXON.id))
        txn.check_references(*COLLECTION.tables)
    assert stored_ids(stocked, TAXON) == [100]


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, stocked):
    concurrent_writer = Warehouse(spark, stocked.root)
    stocked.append(TAXON, taxa(spark, 101))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(TAXON, taxa(spark, 102))
    assert stored_ids(stocked, TAXON) == [100, 101]


def test_id_counter_is_preserved_across_delete_and_copy(spark, stocked):
    stocked.delete(
        GATHERING, spark.createDataFrame([(BASE_DATE,)], "gathering_date date")
    )
    working_copy = create_working_copy(open_tables(spark, stocked.root), [GATHERING])
    assert (stored_ids(working_copy, GATHERING), working_copy.last_id(GATHERING)) == (
        [],
        1,
    )


def test_dropping_table_resets_id_counter(stocked):
    stocked.drop(COLLECTOR)
    stocked.create(COLLECTOR)
    assert stocked.last_id(COLLECTOR) == 0
