"""Submit independent Spark actions concurrently to make use of idle executor cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run ``funcs`` concurrently and return results in order. Errors are raised after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` to each item using ``run_parallel`` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_parallel(spark, *(partial(func, item) for item in items)))
    )
