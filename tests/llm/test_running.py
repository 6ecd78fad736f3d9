"""Tests for query execution: physical plans, fault tolerance and the CLI."""

import re

import pytest

from accessio import cli
from accessio.llm import queries
from tests.support.compare import assert_same_rows
from tests.support.faults import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.benchmark_leaks, queries.personal_data]
)
def test_scan_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    def get_physical_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        executions = map(executions.apply, range(executions.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    prior_plans = get_physical_plans()
    query(spark, sample_dir).collect()
    plan_text = "".join(
        plan
        for execution_id, plan in get_physical_plans().items()
        if execution_id not in prior_plans
    )
    assert "regexp_extract_all" in plan_text
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan_text
    )


@pytest.mark.parametrize(
    "query", [queries.stored_tokens, queries.archived_pages, queries.similar_documents]
)
def test_lost_shuffle_output_does_not_change_results(
    spark, sample_dir, as_if_large, query
):
    expected = query(spark, sample_dir).toArrow()
    with losing_shuffle_output(spark, times=8):
        assert_same_rows(query(spark, sample_dir), expected)


def test_query_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--archive-dir", f"{tmp_path}/crawl", "--save", f"{tmp_path}/report"]
    cli.main(
        ["archived_pages", sample_dir, *options], cli.get_public_functions(queries)
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() and any(
        tmp_path.glob("crawl/*.wacz")
    )
