import pytest
from pyspark.errors import PySparkException

from accessio.operators import keys
from accessio.operators.membership import bloom_prefilter
from tests.support.compare import assert_same_rows


@pytest.fixture
def people(spark):
    rows = [(1, "Ana"), (2, "Luis"), (3, "Luis"), (4, None)]
    return spark.createDataFrame(rows, "id int, name string")


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [("Ana",), ("ana",), ("Luis",), (None,)], "name string"
    )


def test_lookup_matches_all_given_columns(people):
    assert_same_rows(keys.lookup_rows(people, name="Luis"), [(2, "Luis"), (3, "Luis")])
    assert_same_rows(keys.lookup_rows(people, name="Luis", id=3), [(3, "Luis")])
    assert keys.lookup_rows(people, name=None).isEmpty()


def test_nulls_match_only_in_null_safe_filter(names, people):
    assert_same_rows(keys.filter_new_keys(names, people, ["name"]), [("ana",), (None,)])
    assert_same_rows(
        keys.filter_new_rows_null_safe(names, people, ["name"]), [("ana",)]
    )


def test_loads_rows_only_if_target_is_empty(names, people):
    assert keys.load_if_empty(names, people).isEmpty()
    assert_same_rows(keys.load_if_empty(names, people.limit(0)), names)


def test_resolve_key_returns_one_row_per_match(names, people):
    resolved_df = keys.resolve_key(names, people, ["name"], "id")
    assert_same_rows(resolved_df, [("Ana", 1), ("Luis", 2), ("Luis", 3)])


def test_resolve_unique_distinguishes_unmatched_and_ambiguous_keys(names, people):
    resolved_df = keys.resolve_unique(names, people, ["name"], "id", "matches")
    expected = [("Ana", 1, 1), ("ana", None, 0), ("Luis", None, 2), (None, None, 0)]
    assert_same_rows(resolved_df, expected)


def test_scalar_lookup_raises_only_if_requested_key_is_ambiguous(names, people):
    result_df = keys.scalar_lookup(
        names.filter("name != 'Luis'"), people, ["name"], "id"
    )
    assert_same_rows(result_df, [("Ana", 1), ("ana", None)])
    with pytest.raises(PySparkException, match="several rows offer"):
        keys.scalar_lookup(names, people, ["name"], "id").collect()


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id for row in bloom_prefilter(spark.range(100_000), keys_df).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 100)) and len(candidate_ids) < 3000


def test_prefilters_large_table_by_small_key_set(spark, configure):
    df = spark.range(10_000)
    keys_df = spark.range(-2, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert_same_rows(
        keys.prefilter_by_keys(df, keys_df.union(keys_df)), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("threshold", [-1, 10**6])
def test_skips_prefilter_if_both_sides_or_neither_can_be_broadcast(
    spark, configure, threshold
):
    df = spark.range(10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert keys.prefilter_by_keys(df, spark.range(3)) is df
