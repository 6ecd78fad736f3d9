"""Check that approximate jobs stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from accessio.jobs import profiling, reports
from accessio.jobs.common_sql import parse_number_sql
from accessio.model.specimens import COLLECTION, SPECIMEN, STAGING
from accessio.operators.membership import build_bloom_filter
from accessio.operators.profiling import find_frequent_values
from accessio.plans.records import record_key
from accessio.runtime.scratch import materialize
from tests.support.compare import run_sql
from tests.support.one_by_one import values
from tests.support.rows import read_rows


@pytest.fixture(params=["larger", "awkward", "empty"])
def data_dir(request, larger_dir, awkward_dirs, empty_dir):
    return {"larger": larger_dir, "awkward": awkward_dirs[0], "empty": empty_dir}[
        request.param
    ]


def test_table_sizes_are_within_three_percent(spark, data_dir):
    exact = defaultdict(set)
    for row in read_rows(data_dir, STAGING.name):
        if None not in values(row, COLLECTION.required):
            for table in COLLECTION.tables:
                key = values(row, record_key(table))
                for batch in (str(row["batch_no"]), "all"):
                    exact[batch, table.name].update([] if None in key else [key])

    estimates = profiling.approx_table_sizes(spark, data_dir).collect()
    assert {row[:2]: row.estimated_keys for row in estimates} == {
        group: pytest.approx(len(keys), rel=0.03) for group, keys in exact.items()
    }


def test_finds_all_hot_keys_with_counts_within_error_bound(spark, data_dir):
    rows = read_rows(data_dir, STAGING.name)
    columns = [*profiling.NATURAL_IDS, "gathering_responsible"]
    exact = Counter(
        (c, str(row[c])) for row in rows for c in columns if row[c] is not None
    )

    actual = {
        row[:2]: row[2] for row in profiling.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= len(rows) / 100} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert exact[key] >= 0.008 * len(rows)
        assert abs(estimate - exact[key]) <= 0.001 * len(rows)


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, -1, id) AS key"
    )
    (hot_key,) = find_frequent_values(df, ["key"], 0.01).collect()
    assert (hot_key.key_value, hot_key.estimated_rows) == (
        "-1",
        pytest.approx(3000, abs=300),
    )


def test_cost_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""
        SELECT class_name, list(cost ORDER BY cost) AS costs
        FROM (SELECT taxon_id, {parse_number_sql("specimen_cost")} AS cost FROM specimen)
        JOIN taxon USING (taxon_id) WHERE cost IS NOT NULL GROUP BY class_name"""
    exact = dict(row.values() for row in run_sql(statement, data_dir).to_pylist())

    rows = reports.approx_cost_quantiles(spark, data_dir).collect()
    assert {row.class_name: row.priced for row in rows} == {
        c: len(exact[c]) for c in exact
    }
    for row in rows:
        for name, quantile in reports.QUANTILES.items():
            ranks = (
                n
                for n, cost in enumerate(exact[row.class_name], 1)
                if cost == row[name]
            )
            assert (
                min(abs(n - quantile * row.priced) for n in ranks)
                <= 0.002 * row.priced + 1
            )


def test_stored_id_screen_has_no_false_negatives(spark, data_dir):
    staged = {row["specimen_id"] for row in read_rows(data_dir, STAGING.name)} - {None}
    stored = {row["specimen_id"] for row in read_rows(data_dir, SPECIMEN.name)}

    screened = profiling.approx_stored_id_screen(spark, data_dir).collect()
    flagged = {row.specimen_id for row in screened if row.maybe_stored}
    assert sorted(row.specimen_id for row in screened) == sorted(staged)
    assert staged & stored <= flagged
    assert len(flagged - stored) <= 0.02 * len(staged - stored) + 5


@pytest.mark.parametrize("size", [0, 600, 200_000])
def test_bloom_filter_uses_at_most_four_bytes_per_id(spark, tmp_path, size):
    materialize(build_bloom_filter(spark.range(size), "id"), str(tmp_path / "summary"))
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("summary/*"))
        <= 4 * size + 4096
    )
