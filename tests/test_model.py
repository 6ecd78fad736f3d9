import pytest

from accessio.model.order_lines import (
    OFFER,
    ORDER_BOOK,
    ORDER_LINE,
    ORDERS,
    PART,
    SUPPLIER,
)
from accessio.model.spec import Field, Model, Table
from accessio.model.specimens import (
    COLLECTION,
    COLLECTOR,
    GATHERING,
    RECORD,
    SITE,
    SPECIMEN,
    TAXON,
)
from accessio.plans.records import record_key


def test_levels_group_tables_in_dependency_order():
    assert COLLECTION.levels == [[TAXON, COLLECTOR, SITE], [GATHERING], [SPECIMEN]]


def test_lineage_includes_external_parent_tables():
    assert ORDER_BOOK.lineage == [PART, SUPPLIER, OFFER, ORDERS, ORDER_LINE]


def test_gathering_record_key_uses_collector_name():
    assert record_key(GATHERING) == [
        "gathering_date",
        "gathering_responsible",
        "site_id",
    ]


def test_length_limits_are_keyed_by_record_column_name():
    assert COLLECTION.limits["gathering_responsible"] == 250
    assert "specimen_description" not in COLLECTION.limits


def test_rejects_unknown_key_column():
    with pytest.raises(ValueError, match="no column"):
        Table("loan", (Field("loan_id"),), key=("id",))


def test_generated_ids_require_single_column_key():
    with pytest.raises(ValueError, match="one-column key"):
        Table(
            "loan",
            (Field("a"), Field("b"), Field("c")),
            key=("a", "b"),
            natural_key=("c",),
        )


def test_rejects_child_table_listed_before_parent():
    with pytest.raises(ValueError, match="taxon must be listed before specimen"):
        Model(RECORD, (), (SPECIMEN, TAXON))
