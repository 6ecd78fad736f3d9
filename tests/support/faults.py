"""Fault injection helpers that simulate driver crashes and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import SparkSession

from accessio.runtime.filesystem import Folder


class Stopped(Exception):
    """Raised to simulate a driver crash."""


@contextmanager
def stopping_after(versions: int) -> Iterator[None]:
    """Allow ``versions`` more warehouse commits, then raise ``Stopped`` on every later one."""
    publish_text = Folder.publish_text
    attempts = count()

    def publish_or_raise(folder: Folder, name: str, text: str) -> None:
        if next(attempts) >= versions:
            raise Stopped
        publish_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_raise)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int) -> Iterator[None]:
    """Simulate executor loss by unregistering shuffle output once a second, up to ``times`` times."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(1):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
