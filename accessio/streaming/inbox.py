"""A landing folder that feeds chunks of rows, such as deliveries, to a stream.

A chunk is a folder of any number of Parquet files. It is staged first and then renamed into the
inbox, so a micro-batch always contains one or more complete chunks.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from accessio.model.spec import Table
from accessio.runtime.filesystem import Folder
from accessio.runtime.settings import tuned

ARRIVED_DIR = "arrived"
PENDING_DIR = "pending"
# By default Spark ignores files a week older than the newest, which could skip staged or copied ones.
NO_EXPIRY = "100000000d"
# The number of chunks a task can write concurrently before it falls back to sorting by chunk.
MAX_OPEN_CHUNKS = 16


class Inbox:
    """The inbox at ``path``, which is created if it is missing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._folder.make(ARRIVED_DIR)

    def hold(self, df: DataFrame, chunk_col: Column) -> list[str]:
        """Stage rows partitioned by the integer ``chunk_col``; return the chunk paths in order."""
        staging_dir = f"{PENDING_DIR}/{uuid4().hex}"
        path = f"{self._folder.path}/{staging_dir}"
        with tuned(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_CHUNKS},
        ):
            df.withColumn("portion", chunk_col).write.partitionBy("portion").parquet(
                path
            )
        names = [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith("portion=")
        ]
        names.sort(key=lambda name: int(name.removeprefix("portion=")))
        return [f"{staging_dir}/{name}" for name in names]

    def release(self, chunk_path: str) -> None:
        """Make a staged chunk visible to the stream, under a name that sorts by arrival time."""
        self._folder.rename(chunk_path, f"{ARRIVED_DIR}/{time.time_ns()}-{uuid4().hex}")

    def send(self, df: DataFrame) -> None:
        """Stage and release ``df`` as a single chunk."""
        for chunk_path in self.hold(df, lit(0)):
            self.release(chunk_path)

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", NO_EXPIRY
        )
        return reader.parquet(
            f"{self._folder.path}/{ARRIVED_DIR}", recursiveFileLookup=True
        )
