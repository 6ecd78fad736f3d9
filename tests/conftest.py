from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from accessio.model.specimens import COLLECTION
from accessio.operators import running
from accessio.runtime.parallel import map_parallel
from accessio.runtime.session import build_session
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import Warehouse
from tests.support.awkward import EdgeCaseGenerator
from tests.support.rows import base_record_tables, write_collection


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # One test loses shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dirs(tmp_path_factory) -> list[str]:
    return [
        write_collection(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed).tables()
        )
        for seed in range(4)
    ]


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_collection(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_each(spark) -> Callable:
    """Run a check on several inputs in parallel, since a single input leaves most cores idle."""
    return lambda check, *inputs: map_parallel(spark, inputs, check)


@pytest.fixture
def collection(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new input directory."""
    counter = count()
    return lambda **tables: write_collection(
        tmp_path / f"inputs-{next(counter)}", **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def stocked(spark, collection, warehouse) -> Warehouse:
    """Return the ``warehouse`` seeded with one row in each of the five tables."""
    source = open_tables(spark, collection(**base_record_tables()))
    return create_working_copy(source, COLLECTION.tables, warehouse.root)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-input code paths: no broadcasts or partition coalescing, skew handling on."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(running, "CROWDED_ROWS", 0)


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
