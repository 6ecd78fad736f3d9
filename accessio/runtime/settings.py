"""Helpers for reading and temporarily overriding Spark session settings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_active_overrides: set[tuple[SparkSession, str]] = set()
_lock = Lock()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override settings, skipping any that another context already overrides.

    Use only for settings that do not affect results.
    """
    with _lock:
        owned_keys = [key for key in settings if (spark, key) not in _active_overrides]
        original_values = {key: spark.conf.get(key, None) for key in owned_keys}
        _active_overrides.update((spark, key) for key in owned_keys)
    try:
        for key in owned_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        with _lock:
            _active_overrides.difference_update((spark, key) for key in owned_keys)
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_size_setting(spark: SparkSession, key: str, default: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    raw_value = (spark.conf.get(key, None) or default).strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", raw_value).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
