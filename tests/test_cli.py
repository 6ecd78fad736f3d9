from pathlib import Path

import pytest

from accessio import cli
from accessio.model.specimens import SPECIMEN, STAGING
from accessio.sources.warehouse import Warehouse
from accessio.streaming.inbox import Inbox
from tests.support.rows import make_df, record


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs():
    usage = cli.build_parser().format_help()
    assert [
        job.__name__ for job in cli.get_all_jobs() if job.__name__ not in usage
    ] == []


def test_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "top")
    cli.main(["top_taxa_per_site", sample_dir, "--places", "1", "--save", output_path])
    assert {row.place for row in spark.read.parquet(output_path).collect()} == {1}


def test_warehouse_persists_as_input_for_next_job(collection, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    cli.main(
        [
            "load_first",
            collection(specimen_staging=[record()]),
            "--warehouse-dir",
            warehouse_dir,
        ]
    )
    capsys.readouterr()
    cli.main(["export_catalogue", warehouse_dir])
    assert "Inga vera" in capsys.readouterr().out


def test_dry_run_cleans_up_temporary_files(spark, sample_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    cli.main(["insert_taxa", sample_dir])
    assert set(checkpoint_dir.iterdir()) == before


def test_follow_loads_records_from_inbox(spark, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    warehouse_dir = str(tmp_path / "warehouse")
    Inbox(spark, inbox_dir).send(make_df(spark, STAGING, record(1), record(2)))
    cli.main(["follow", "load", inbox_dir, warehouse_dir])
    assert Warehouse(spark, warehouse_dir).read(SPECIMEN).count() == 2
