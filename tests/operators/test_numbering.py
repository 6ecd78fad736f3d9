import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from accessio.operators.numbering import MAX_ID, assign_surrogate_keys
from accessio.operators.running import (
    RunningMax,
    RunningMin,
    RunningSum,
    with_running_aggregates,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_surrogate_keys_are_dense_and_ordered_for_any_partitioning(
    spark, as_if_large, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    keys = [(0 if n % 3 else n, f"{n:x}") for n in range(500)]
    df = spark.createDataFrame(keys, "day int, name string").repartition(partitions)
    expected = [
        (*key, surrogate_key)
        for surrogate_key, key in enumerate(sorted(keys), 2**40 + 1)
    ]
    assert_same_rows(assign_surrogate_keys(df, "id", ["day", "name"], 2**40), expected)


def test_empty_input_returns_no_rows(spark):
    assert assign_surrogate_keys(spark.range(0), "number", ["id"]).collect() == []


def test_surrogate_key_overflow_raises(spark):
    at_limit_df = assign_surrogate_keys(spark.range(2), "number", ["id"], MAX_ID - 2)
    assert_same_rows(at_limit_df, [(0, MAX_ID - 1), (1, MAX_ID)])
    with pytest.raises(OverflowError):
        assign_surrogate_keys(spark.range(3), "number", ["id"], MAX_ID - 2)


def test_running_aggregates_match_sequential_computation(spark, at_both_sizes):
    choice = random.Random(1).choice
    rows = [
        (choice([None, 1, 5, 5, 5, 5, n]), n, choice([None, *range(-9, 9)]))
        for n in range(400)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, step, value in rows:
        preceding_values = [v for v in values_by_key[key] if v is not None]
        min_max = min(preceding_values, default=None), max(
            preceding_values, default=None
        )
        expected.append((key, step, value, sum(preceding_values), *min_max))
        values_by_key[key].append(value)

    df = spark.createDataFrame(rows[::-1], "key int, step int, value int")
    aggregates = {"total": RunningSum(col("value")), "low": RunningMin(col("value"))}
    result_df = with_running_aggregates(
        df, ["key"], ["step"], **aggregates, high=RunningMax(col("value"))
    )
    assert_same_rows(result_df, expected)
