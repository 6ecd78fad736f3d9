import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from accessio.operators.components import connected_components
from accessio.runtime.filesystem import Folder
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.runtime.scratch import (
    kept_briefly,
    materialize,
    scratch_scope,
    shared_folder,
)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def session_without_shared_folder(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_input_files(materialize(spark.range(3)))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_local_dir():
    assert shared_folder(session_without_shared_folder("local[2]")).startswith("file:")


def test_connected_components_cleans_up_intermediate_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    )
    assert set(checkpoint_dir.iterdir()) - before == {
        path.parent for path in get_input_files(components_df)
    }


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_parallel(
            spark, lambda: get_input_files(materialize(outer_df))
        )
    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_materialized_result_survives_cleanup_of_temporary_source(spark):
    with kept_briefly(spark.range(3)) as temp_df:
        temp_files = get_input_files(temp_df)
        derived_df = materialize(temp_df)
    assert not any(path.exists() for path in temp_files)
    assert derived_df.count() == 3


def test_run_parallel_waits_for_all_tasks_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_parallel(spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2)))
    assert completed


def test_map_parallel_returns_results_keyed_by_item(spark):
    assert map_parallel(spark, "ab", str.upper) == {"a": "A", "b": "B"}


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.publish_text("note", "señal")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "señal"
