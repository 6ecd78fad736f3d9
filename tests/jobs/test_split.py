from collections import Counter

import pytest

from accessio.jobs.exchange import split_collection
from accessio.model.specimens import COLLECTION, RECORD, TAXON
from accessio.sources.warehouse import ConstraintError
from tests.support.compare import assert_same_rows
from tests.support.one_by_one import ReferenceCollection, values
from tests.support.rows import record, base_record_tables


@pytest.fixture
def odd_kingdoms_dir(collection):
    tables = base_record_tables()
    names = [None, "", "plantae", "Plantae ", "../a=b/%2F*", "unassigned"]
    tables["taxon"] += [
        record(taxon_id=n, kingdom_name=name) for n, name in enumerate(names)
    ]
    tables["specimen"] += [record(10 + n, taxon_id=n, gathering_id=1) for n in range(4)]
    return collection(**tables)


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_kingdoms_dir", "empty_dir"])
def test_split_writes_self_contained_dataset_per_kingdom(
    spark, request, tmp_path, inputs
):
    data_dir = request.getfixturevalue(inputs)
    output_dir = tmp_path / "by kingdom"
    source = ReferenceCollection(data_dir)
    rows = {(row["kingdom_name"], "taxon", n) for n, row in source.rows[TAXON].items()}
    rows |= {
        (r["kingdom_name"], t.name, r[t.id])
        for r in source.catalogue()
        for t in COLLECTION.tables
    }
    copy_counts = Counter(row[1:] for row in rows)
    report = split_collection(spark, data_dir, str(output_dir))
    assert_same_rows(report, [(*row, copy_counts[row[1:]]) for row in rows])

    split_rows = [
        row
        for folder in output_dir.iterdir()
        for row in ReferenceCollection(str(folder)).catalogue()
    ]
    assert_same_rows(
        *(
            [values(row, RECORD.columns) for row in side]
            for side in (split_rows, source.catalogue())
        )
    )


def test_split_raises_on_foreign_key_violation(spark, collection):
    with pytest.raises(ConstraintError, match="gathering.*foreign_key"):
        split_collection(spark, collection(**base_record_tables() | {"site": []}))
