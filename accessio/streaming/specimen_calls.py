"""Incrementally update the specimen table from a stream of insert and delete calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from accessio.model.specimens import SPECIMEN
from accessio.plans.calls import SEQ_COL, bind_arguments, is_op
from accessio.plans.replay import apply_net_effect
from accessio.sources.inputs import open_tables, create_working_copy
from accessio.sources.warehouse import Warehouse
from accessio.streaming.follower import Follower


def _select_mutating_calls(arrived: DataFrame) -> DataFrame:
    return bind_arguments(arrived.filter(is_op("insert") | is_op("delete")), SPECIMEN)


def _merge_calls(warehouse: Warehouse, calls: DataFrame) -> None:
    apply_net_effect(warehouse, SPECIMEN, calls)


SPECIMEN_UPDATER = Follower(
    "specimen_calls", SPECIMEN.call_log, SEQ_COL, _select_mutating_calls, _merge_calls
)


def stream_specimen_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    portions: int = 3,
) -> DataFrame:
    """Replay the specimen call log through the stream in ``portions`` chunks of similar size.

    Returns the resulting specimens, each with the sequence number of its insert call, if any.
    """
    source = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        source, [*SPECIMEN.parents, SPECIMEN], warehouse_dir
    )
    calls = source.read(SPECIMEN.call_log)
    chunk_col = _chunk_number(calls, portions)
    warehouse = SPECIMEN_UPDATER.backfill(calls, chunk_col, warehouse, restarts=1)
    return warehouse.read(SPECIMEN.with_origin()).select(
        *SPECIMEN.columns, "source_seq"
    )


def _chunk_number(calls: DataFrame, portions: int) -> Column:
    percentiles = [(i + 1) / portions for i in range(portions)]
    upper_bounds = calls.agg(percentile_approx(SEQ_COL, percentiles)).first()[0] or []
    return sum(((col(SEQ_COL) > bound).cast("int") for bound in upper_bounds), lit(0))
