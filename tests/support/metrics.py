"""Collect Spark's input and shuffle metrics for the jobs run in a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of Spark metrics that is populated when the block exits.

    The keys are ``jobs``, ``read`` (rows), ``shuffled`` (rows) and ``shuffled_bytes``.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(jobs)
    for stage_id in {
        stage_id for job in jobs for stage_id in tracker.getJobInfo(job).stageIds
    }:
        # Spark evicts skipped stages from the status store early.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
