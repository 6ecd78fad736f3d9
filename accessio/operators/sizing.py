"""Size tasks by row count.

Spark sizes tasks by compressed bytes. A row of a few ids compresses to a fraction of its size in a
sort or hash table, so the usual 64 or 128 MB partition would need gigabytes of memory.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from accessio.operators.frames import estimated_bytes, is_large_parquet
from accessio.runtime.settings import get_size_setting, tuned

ROWS_PER_TASK = 500_000
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Settings that control the input size per task, with Spark's defaults.
TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}


def task_sizing_scope(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager that sizes partitions to about ``ROWS_PER_TASK`` of ``rows`` each.

    Larger inputs then produce more tasks instead of larger ones. Session settings that already
    give smaller partitions are preserved.
    """
    spark = rows.sparkSession
    if (
        not is_large_parquet(rows)
        or (num_tasks := math.ceil(rows.count() / ROWS_PER_TASK)) < 2
    ):
        return nullcontext()
    bytes_per_task = estimated_bytes(rows) // num_tasks + 1
    size_settings = {
        name: min(
            bytes_per_task, get_size_setting(spark, name, TASK_SIZE_DEFAULTS[name])
        )
        for name in TASK_SIZE_DEFAULTS
    }
    return tuned(
        spark,
        {
            **size_settings,
            SHUFFLE_PARTITIONS_SETTING: max(
                num_tasks, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
            ),
        },
    )
