import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from accessio.model.specimens import SPECIMEN, STAGING
from accessio.sources.inputs import open_warehouse
from accessio.sources.warehouse import Warehouse
from accessio.streaming.deliveries import CLEANER, LOADER, NEW_RECORDS, stream_load
from accessio.streaming.inbox import Inbox
from accessio.streaming.monitors import (
    CONFLICT_ALERTS,
    CONFLICT_MONITOR,
    DAILY_QUALITY,
    LATE_RECORDS,
    QUALITY_MONITOR,
    stream_daily_quality,
)
from accessio.streaming.specimen_calls import SPECIMEN_UPDATER
from tests.support import one_by_one
from tests.support.compare import assert_same_rows, assert_same_tables, stored_ids
from tests.support.faults import stopping_after
from tests.support.rows import make_df, record

NOON = datetime(2025, 3, 20, 12, tzinfo=timezone.utc)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(spark, inbox, stocked):
    """Send rows to the inbox, run the consumer until it catches up, and reopen the warehouse."""

    def run(consumer, *rows):
        inbox.send(make_df(spark, consumer.source, *rows))
        consumer.start(inbox, stocked.root).awaitTermination()
        return Warehouse(spark, stocked.root)

    return run


def published_paths_by_position(warehouse, consumer, table):
    """Map each consumer offset to the table's paths in the first commit with that offset."""
    snapshots = {}
    for path in sorted(
        Path(warehouse.root.removeprefix("file:"), "_versions").glob("*.json")
    ):
        manifest = json.loads(path.read_text())
        if (offset := manifest["progress"].get(consumer.name)) is not None:
            snapshots.setdefault(offset, manifest["paths"][table.name])
    return snapshots


def test_streamed_backlog_matches_separate_loads(
    spark, on_each, awkward_dirs, empty_dir
):
    def check(data_dir):
        warehouse = open_warehouse(spark)
        expected = one_by_one.ReferenceCollection()
        for batch_no, records in one_by_one.iter_deliveries(data_dir):
            expected.load(records, batch_no)
        catalogue = [
            one_by_one.values(row, NEW_RECORDS.columns) for row in expected.catalogue()
        ]
        assert_same_rows(stream_load(spark, data_dir, warehouse.root), catalogue)
        assert_same_tables(warehouse, expected.table)

    on_each(check, *awkward_dirs[:2], empty_dir)


def test_redelivered_batch_is_skipped_even_after_conflict_is_resolved(deliver, caplog):
    conflicting_rows = record(2, taxon_id=101), record(
        3, taxon_id=101, genus_name="other"
    )
    deliver(LOADER, *conflicting_rows, record(4, taxon_id=101, batch_no=2))
    warehouse = deliver(LOADER, *conflicting_rows)
    assert stored_ids(warehouse, SPECIMEN) == [1, 4]
    assert "2 rows skipped" in caplog.text


def test_files_with_old_modification_times_are_processed(
    spark, deliver, inbox, tmp_path
):
    (pending_dir,) = inbox.hold(make_df(spark, STAGING, record(3, batch_no=2)), lit(0))
    for path in (tmp_path / "inbox" / pending_dir).iterdir():
        os.utime(path, (1000, 1000))
    deliver(CLEANER, record(2))
    inbox.release(pending_dir)
    output_df = deliver(CLEANER, record(4, batch_no=3)).read(NEW_RECORDS)
    assert_same_rows(
        output_df.select("specimen_id", "batch_no"), [(2, 1), (3, 2), (4, 3)]
    )


def test_late_rows_are_written_unchanged_to_skipped_table(deliver):
    deliver(CLEANER, record(2, batch_no=5))
    late = (
        record(3, batch_no=5),
        record(4, batch_no=4, latitude=None),
        record(5, batch_no=None),
    )
    deliver(CLEANER, *late, record(6, batch_no=6))
    warehouse = deliver(CLEANER, *late)
    assert_same_rows(warehouse.read(NEW_RECORDS).select("specimen_id"), [(2,), (6,)])
    assert_same_rows(
        warehouse.read(CLEANER.skipped).select("specimen_id", "reason"),
        [(3, "behind_progress"), (4, "behind_progress"), (5, "no_position")],
    )


def test_daily_counts_are_updated_once_per_batch(spark, collection, warehouse):
    rows = [record(n, batch_no=n, entered_at=NOON) for n in range(1, 14)]
    stream_daily_quality(spark, collection(specimen_staging=rows), warehouse.root)
    counts = {
        offset: spark.read.parquet(*paths).first().on_time_rows
        for offset, paths in published_paths_by_position(
            warehouse, QUALITY_MONITOR, DAILY_QUALITY
        ).items()
    }
    assert counts == {n: n for n in range(1, 14)}


def test_alerts_are_committed_per_batch_when_several_are_pending(spark, deliver):
    rows = [
        record(taxon_id=n, batch_no=n, genus_name=genus)
        for n in (1, 2, 3)
        for genus in "ab"
    ]
    snapshots = published_paths_by_position(
        deliver(CONFLICT_MONITOR, *rows), CONFLICT_MONITOR, CONFLICT_ALERTS
    )
    counts = {
        offset: spark.read.parquet(*paths).count()
        for offset, paths in snapshots.items()
    }
    assert counts == {1: 1, 2: 2, 3: 3}


def test_interrupted_micro_batch_is_applied_on_restart(deliver):
    deliver(CLEANER, record(1), record(2))
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_after(0):
        deliver(CLEANER, record(2, batch_no=2), record(3, batch_no=2))
    output_df = deliver(CLEANER).read(NEW_RECORDS)
    assert_same_rows(output_df.select("specimen_id", "batch_no"), [(2, 1), (3, 2)])


def test_replayed_micro_batch_is_counted_once(deliver, stocked):
    deliver(QUALITY_MONITOR, record(entered_at=NOON))
    # Without its checkpoint commit file, Spark replays the batch although its writes are committed.
    checkpoint = Path(
        stocked.root.removeprefix("file:"), "_streams/daily_quality/checkpoint"
    )
    for path in checkpoint.glob("commits/*"):
        path.unlink()
    read = deliver(QUALITY_MONITOR).read
    assert_same_rows(read(DAILY_QUALITY).drop("latest_entry"), [(NOON.date(), 1, 0, 0)])
    assert read(QUALITY_MONITOR.skipped).isEmpty()


def test_only_rows_older_than_one_week_watermark_are_late(deliver):
    watermark = NOON - timedelta(days=7)
    deliver(
        QUALITY_MONITOR,
        record(1, entered_at=NOON),
        record(2, entered_at=NOON - timedelta(30)),
    )
    warehouse = deliver(
        QUALITY_MONITOR,
        record(3, batch_no=2, entered_at=watermark),
        record(4, batch_no=2, entered_at=watermark - timedelta(microseconds=1)),
    )
    assert_same_rows(warehouse.read(LATE_RECORDS).select("specimen_id"), [(4,)])


def test_alert_is_raised_once_when_conflict_first_appears(deliver):
    assert deliver(CONFLICT_MONITOR, record(), record()).read(CONFLICT_ALERTS).isEmpty()
    for batch_no, genus in ((2, None), (3, "third")):
        warehouse = deliver(
            CONFLICT_MONITOR, record(batch_no=batch_no, genus_name=genus)
        )
        assert_same_rows(warehouse.read(CONFLICT_ALERTS), [("taxon", 100, 1, 2)])


def test_redelivered_requests_are_not_applied_twice(deliver):
    delete_request = record(1, request_seq=1, op="delete")
    assert stored_ids(deliver(SPECIMEN_UPDATER, delete_request), SPECIMEN) == []
    deliver(SPECIMEN_UPDATER, record(1, request_seq=2, op="insert", gathering_id=1))
    assert stored_ids(deliver(SPECIMEN_UPDATER, delete_request), SPECIMEN) == [1]
