"""Input conventions shared by every operator in this package.

Each id identifies one document. Rows with a null id cannot be reported on and are dropped. Rows
that share an id are deduplicated, keeping the one whose text sorts last. Null text is treated as
empty. Operators read only the columns they need, so extra columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct

from accessio.operators.frames import repartition_small_input
from accessio.runtime.scratch import materialize

# Broadcast threshold. This many narrow rows, such as ids or shingles, take tens of megabytes.
BROADCAST_ROWS = 1_000_000
# The JVM and Python each hold several copies of a batch, which can reach 64 MB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each non-null id.

    If there are no duplicates, only the ids are shuffled.
    """
    rows = rows.filter(col(id_column).isNotNull())
    if rows.groupBy(id_column).count().filter("count > 1").isEmpty():
        return rows
    max_row = max_by(struct("*"), struct(*order_by)).alias("row")
    return materialize(rows.groupBy(id_column).agg(max_row).select("row.*"))


def prepare_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return documents with a unique ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    selected_df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )
    deduplicated_df = deduplicate_by_id(selected_df, "doc_id", "text", *extra_columns)
    return repartition_small_input(deduplicated_df).withColumn(
        "text", coalesce("text", lit(""))
    )


def prepare_binary_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``prepare_texts`` and cast each text to UTF-8 bytes for Python tasks.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return prepare_texts(docs, *extra_columns).withColumn(
        "text", col("text").cast("binary")
    )


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast narrow rows if ``max_row_count`` is within ``BROADCAST_ROWS``.

    ``max_row_count`` is an upper bound on the input's row count. Larger inputs use a shuffle join.
    """
    return broadcast(rows) if max_row_count <= BROADCAST_ROWS else rows
