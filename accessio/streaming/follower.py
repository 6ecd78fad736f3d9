"""Apply chunks of rows from an inbox to a warehouse with exactly-once semantics.

Chunks must arrive in ascending order of a position column, such as ``batch_no``.

Streams keep their state in warehouse tables, where it never expires and can be queried. A
micro-batch's writes and its end position are committed atomically, so replaying it after a restart
is a no-op. Rows at or before the committed position are skipped, since they may already have been
applied. They are saved unchanged to the follower's ``skipped`` table, so any new rows among them
can be resent with a later position.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from accessio.functions.logic import first_matching_label
from accessio.model.spec import REASON, Table
from accessio.plans.loading import set_aside
from accessio.runtime.scratch import scratch_scope
from accessio.sources.warehouse import Warehouse
from accessio.streaming.inbox import Inbox

# Identifies a micro-batch, since each file belongs to exactly one.
FILE_HASH = "_file_hash"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Follower:
    """A streaming job that reads from an inbox and writes to a warehouse.

    Attributes:
        name: Identifies the job's checkpoint and progress within a warehouse.
        source: The schema of the incoming files.
        position: The column that orders the chunks.
        prepare: Applies stateless filters and projections.
        apply: Applies one micro-batch of prepared rows to the warehouse.
        creates: The tables to create before the first micro-batch.
        stepwise: Whether to commit each position separately when a micro-batch has several.
    """

    name: str
    source: Table
    position: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, DataFrame], object]
    creates: tuple[Table, ...] = ()
    stepwise: bool = False

    @property
    def skipped(self) -> Table:
        """The dead-letter table for rows skipped as 'behind_progress' or 'no_position'."""
        return Table(f"{self.name}_skipped", (*self.source.fields, REASON))

    def start(
        self, inbox: Inbox, warehouse_dir: str, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger`` options, it drains the inbox and stops."""
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        warehouse.create(*self.creates, self.skipped)
        return (
            inbox.stream(self.source)
            .withColumn(FILE_HASH, xxhash64("_metadata.file_path"))
            .writeStream.foreachBatch(
                lambda df, _: self._apply_once(df, warehouse.root)
            )
            .option(
                "checkpointLocation",
                f"{warehouse.root}/_streams/{self.name}/checkpoint",
            )
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def backfill(
        self, df: DataFrame, chunk_col: Column, warehouse: Warehouse, restarts: int = 0
    ) -> Warehouse:
        """Replay a static DataFrame through the stream and return the updated warehouse.

        Each chunk is processed as a separate micro-batch. The query is stopped and resumed from
        its checkpoint up to ``restarts`` times, at evenly spaced points.
        """
        warehouse.create(*self.creates, self.skipped)
        inbox = Inbox(warehouse.spark, f"{warehouse.root}/_streams/{self.name}/inbox")
        pending_chunks = inbox.hold(df, chunk_col)
        boundaries = {
            len(pending_chunks) * run // (restarts + 1) for run in range(restarts + 2)
        }
        for start, end in pairwise(sorted(boundaries)):
            query = self.start(inbox, warehouse.root, processingTime="0 seconds")
            try:
                for chunk_path in pending_chunks[start:end]:
                    inbox.release(chunk_path)
                    # Wait twice: the first call may return on a poll that predates the release.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()
        return Warehouse(warehouse.spark, warehouse.root)

    def _apply_once(self, batch_df: DataFrame, root: str) -> None:
        warehouse = Warehouse(batch_df.sparkSession, root)
        batch_hash_key = f"{self.name}/files"
        last_committed = warehouse.progress(self.name)
        position = col(self.position)
        skip_reason = first_matching_label(
            no_position=position.isNull(),
            behind_progress=position <= lit(last_committed),
        )
        new_position = when(skip_reason.isNull(), position)
        positions_agg = (
            collect_set(new_position)
            if self.stepwise
            else array_compact(array(F.max(new_position)))
        )
        batch_hash, end_positions, skipped_count = batch_df.agg(
            F.max(FILE_HASH), positions_agg, count(skip_reason)
        ).first()
        df = batch_df.drop(FILE_HASH)

        if batch_hash != warehouse.progress(batch_hash_key):
            with warehouse.transaction() as txn:
                txn.record_progress(batch_hash_key, batch_hash)
                if skipped_count:
                    log.warning(
                        "%s is at %s: %d rows skipped and kept",
                        self.name,
                        last_committed,
                        skipped_count,
                    )
                    skipped_df = df.withColumn(REASON.name, skip_reason).filter(
                        new_position.isNull()
                    )
                    set_aside(txn, self.skipped, skipped_df)
        for end in sorted(end_positions):
            step_df = df.filter(
                new_position == end if self.stepwise else new_position.isNotNull()
            )
            with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
                self.apply(txn, self.prepare(step_df))
                txn.record_progress(self.name, end)
