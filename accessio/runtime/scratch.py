"""Intermediate results on shared storage, so that losing an executor loses no work."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from accessio.runtime.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_local_folder_lock = Lock()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="accessio-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _local_folder_lock:
        return f"file:{_local_folder().name}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder, inside the current ``scratch_scope`` if there is one."""
    return f"{_scope.get() or shared_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's intermediate results when it ends; none of them may be read later."""
    with Folder(spark, shared_folder(spark)).temporary() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, cutting the lineage.

    Unlike a checkpoint, the result can be read column by column and has a measured size, from
    which Spark decides whether a later join may broadcast it.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def scoped(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step from one DataFrame to another keep its result, and remove all else it wrote."""

    @wraps(step)
    def run(rows: DataFrame, *arguments: object) -> DataFrame:
        result_dir = new_folder(rows.sparkSession, step.__name__.lstrip("_"))
        with scratch_scope(rows.sparkSession):
            return materialize(step(rows, *arguments), result_dir)

    return run


@contextmanager
def kept_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """``materialize`` one large result for just the length of the block."""
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).temporary() as folder:
        yield materialize(rows, f"{folder}/rows")
