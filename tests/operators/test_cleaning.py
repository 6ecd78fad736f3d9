import pytest

from accessio.model.specimens import (
    COLLECTION,
    RANKS,
    RECORD,
    STAGING,
    TAXON,
    VISIT_KEY,
)
from accessio.operators.cleaning import (
    clean,
    coerce_dates,
    coerce_ids,
    number_duplicates,
)
from accessio.sources.inputs import open_tables
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, record


def clean_rows(spark, *rows):
    return clean(make_df(spark, STAGING, *rows), COLLECTION).select(*RECORD.columns[:2])


def test_drops_rows_with_null_in_any_required_column(spark):
    rows = (record(n) | {column: None} for n, column in enumerate(COLLECTION.required))
    assert clean_rows(spark, *rows).isEmpty()


def test_keeps_rows_with_empty_strings_or_null_optional_columns(spark):
    row = record(
        specimen_cost="",
        site_id=None,
        specimen_description=None,
        **dict.fromkeys(RANKS)
    )
    assert_same_rows(clean_rows(spark, row), [(1, None)])


def test_dedup_prefers_complete_record(spark):
    incomplete = record(specimen_description="a", specimen_cost=None)
    assert_same_rows(clean_rows(spark, incomplete, record()), [(1, "leaf")])


def test_dedup_keeps_first_record_by_code_point_with_nulls_last(spark):
    duplicates = (record(specimen_description=text) for text in ("🌿", None, "～"))
    assert_same_rows(clean_rows(spark, *duplicates), [(1, "～")])


def test_clean_is_idempotent_and_independent_of_partitioning(spark, awkward_dirs):
    staging_df = open_tables(spark, awkward_dirs[1]).read(STAGING)
    shuffled_df = staging_df.union(staging_df).repartition(7)
    assert_same_rows(
        clean(clean(shuffled_df, COLLECTION), COLLECTION), clean(staging_df, COLLECTION)
    )


@pytest.mark.parametrize(
    "columns", [TAXON.columns, VISIT_KEY, RECORD.key, ["specimen_cost"]]
)
def test_column_pruning_does_not_change_dedup_result(spark, awkward_dirs, columns):
    staging_df = open_tables(spark, awkward_dirs[1]).read(STAGING)
    all_columns_df = clean(staging_df, COLLECTION)
    assert_same_rows(
        clean(staging_df, COLLECTION, columns), all_columns_df.select(*columns)
    )


def test_duplicates_of_skewed_key_are_numbered_consecutively(spark, at_both_sizes):
    values = ["a"] * 150 + ["b"] * 30 + [None] * 20
    df = spark.createDataFrame(
        [(0, v) for v in values[::-1]] + [(1, None)], "k int, v string"
    )
    expected = [(0, value, n, value != "a") for n, value in enumerate(values, 1)]
    assert_same_rows(
        number_duplicates(df, ["k"], ["v"]), [*expected, (1, None, 1, False)]
    )


def test_coercion_records_all_unparseable_values(spark):
    schema = "a string, b string, c string, d string"
    df = spark.createDataFrame([("", " 7 ", None, "soon")], schema)
    row = coerce_dates(coerce_ids(df, dict.fromkeys("abc", "bigint")), ["d"]).first()
    assert row[:4] == (None, 7, None, None)
    assert list(map(tuple, row.unconverted)) == [("a", ""), ("d", "soon")]
