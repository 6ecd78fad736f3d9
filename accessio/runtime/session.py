"""Spark session defaults tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load overflows the default codegen cache, and every micro-batch needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so that local-mode tasks also reuse the cached classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of each column expression takes longer than planning a small load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, so use the cheapest explain mode.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("accessio").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
