"""Clean a wide table, quarantine invalid records, and load the rest into a model's tables."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, rank, row_number

from accessio.model.spec import REASON, Model, Table
from accessio.operators.cleaning import clean, dedupe_by_key, distinct_rows
from accessio.operators.frames import fits_broadcast
from accessio.operators.integrity import TableReader
from accessio.operators.keys import (
    load_if_empty,
    filter_new_keys,
    filter_new_rows_null_safe,
)
from accessio.operators.membership import bloom_prefilter
from accessio.operators.numbering import assign_surrogate_keys
from accessio.operators.sizing import task_sizing_scope
from accessio.plans.records import (
    generated_links,
    record_columns,
    record_key,
    prefetch_stored_keys,
    table_rows,
)
from accessio.plans.screening import (
    BATCH_COL,
    get_batch_columns,
    filter_rejected,
    materialize_for_validation,
    validate_records,
)
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.runtime.scratch import materialize, new_folder, scratch_scope
from accessio.sources.csv_import import REJECTED_LINES, import_folder
from accessio.sources.warehouse import LookupKeys, Warehouse

LoadGuard = Literal["by_key", "if_empty"]


@dataclass(frozen=True)
class LoadResult:
    """The rows a load wrote (``added``) and the records it rejected, with reasons (``refused``)."""

    added: dict[Table, DataFrame]
    refused: DataFrame


def load_csv_folder(warehouse: Warehouse, model: Model, csv_dir: str) -> LoadResult:
    """Import and load a folder of CSV files. Malformed lines are written to ``REJECTED_LINES``."""
    spark = warehouse.spark
    imported = import_folder(
        spark, csv_dir, model.record, new_folder(spark, "imported")
    )
    result, _ = run_parallel(
        spark,
        partial(clean_and_load, warehouse, model, imported.records),
        partial(set_aside, warehouse, REJECTED_LINES, imported.rejected),
    )
    return result


def clean_and_load(
    warehouse: Warehouse,
    model: Model,
    staging: DataFrame,
    *,
    by_delivery: bool = False,
    all_or_nothing: bool = False,
    guard: LoadGuard = "by_key",
) -> LoadResult:
    """Clean and ``normalize`` ``staging``. With ``by_delivery``, clean each batch_no separately."""
    with task_sizing_scope(staging):
        records = clean(staging, model, within=[BATCH_COL] if by_delivery else [])
        return normalize(
            warehouse, model, records, all_or_nothing=all_or_nothing, guard=guard
        )


def normalize(
    warehouse: Warehouse,
    model: Model,
    records: DataFrame,
    *,
    all_or_nothing: bool = False,
    guard: LoadGuard = "by_key",
    delivered: DataFrame | None = None,
    stored: TableReader | None = None,
) -> LoadResult:
    """Split cleaned records into the model's tables, inserting only new rows.

    Existing rows are never updated. Rejected records go to the model's quarantine table. Parents
    are written before children, and every write is validated before it is committed. An
    interrupted load can be completed by rerunning it.

    Records with a ``batch_no`` form a multi-batch load. The result, including surrogate keys, is
    identical to loading each batch separately in ascending order, but the stored tables are read
    and written only once. All batches are committed atomically, because a retry of an earlier
    batch must not see parent rows inserted by a later one.

    Args:
        records: One row per record key and batch.
        all_or_nothing: Skip an entire batch if any of its records is rejected.
        guard: With ``"if_empty"``, a parent table whose ids come from the records is loaded only
            if it is empty. Otherwise, records that require a new row in it are rejected.
        delivered: The original, uncorrected records. Rejected records are quarantined in this form.
        stored: Overrides the reader for the stored tables that records are matched against.
    """
    spark = warehouse.spark
    quarantine = model.record.quarantine
    warehouse.create(*model.tables, quarantine)
    if guard == "if_empty":
        model = model.filling(
            *(t for t in model.tables if not _is_closed(warehouse, model, t))
        )
    is_atomic = all_or_nothing or BATCH_COL in records.columns
    rejected_dir = new_folder(spark, "refused")

    def quarantine_rejected(
        target: Warehouse, validated: DataFrame, origin: Column | None
    ) -> DataFrame:
        rejected = filter_rejected(validated)
        rejected = (
            rejected if origin is None else rejected.withColumn(BATCH_COL, origin)
        )
        if delivered is not None:
            join_key = [*model.record.key, *get_batch_columns(records)]
            rejected = _get_original_rejected_records(rejected, delivered, join_key)
        rejected = materialize(rejected, rejected_dir)
        set_aside(target, quarantine, rejected)
        return rejected

    write_context = warehouse.transaction() if is_atomic else nullcontext(warehouse)
    with scratch_scope(spark), write_context as target:
        staged = materialize_for_validation(records, model)
        # A single batch can skip the cross-batch reconciliation steps.
        origin = _single_batch_no(staged)
        staged = staged if origin is None else staged.drop(BATCH_COL)
        stored_keys = prefetch_stored_keys(staged, model, stored or target.read)
        validated = validate_records(staged, model, stored_keys.get, all_or_nothing)
        inserted, rejected = run_parallel(
            spark,
            partial(
                fill_tables,
                target,
                model,
                _filter_accepted(validated, all_or_nothing),
                stored_keys,
                origin,
            ),
            partial(quarantine_rejected, target, validated, origin),
        )
    return LoadResult(inserted, rejected)


def rebuild(warehouse: Warehouse, model: Model) -> None:
    """Drop the model's tables, children first, and recreate them empty with ids restarting at 1."""
    with warehouse.transaction() as txn:
        for table in reversed(model.tables):
            txn.drop(table)
        txn.create(*model.tables)


def fill_tables(
    warehouse: Warehouse,
    model: Model,
    accepted: DataFrame,
    near: LookupKeys,
    origin: Column | None = None,
) -> dict[Table, DataFrame]:
    """Insert the new rows from validated records, parents first, and return them by table.

    If given, ``origin`` overrides the batch number recorded on the inserted rows.
    """

    def load_table(table: Table) -> DataFrame:
        rows = _get_rows_to_insert(accepted, model, table, near.get)
        rows = rows if origin is None else rows.withColumn(BATCH_COL, origin)
        return add_rows(warehouse, table, rows, near)

    near, inserted = dict(near), {}
    for level in model.levels:
        inserted |= map_parallel(warehouse.spark, level, load_table)
        near |= {
            t: near[t].unionByName(inserted[t].select(*t.key_columns)) for t in level
        }
    return inserted


def add_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, near: LookupKeys | None = None
) -> DataFrame:
    """Append rows, assigning any surrogate keys in order of batch, then natural key."""
    near = dict(near or {})
    if table.generates_ids:
        order_by = [*get_batch_columns(rows), *table.natural_key]
        rows = assign_surrogate_keys(rows, table.id, order_by, warehouse.last_id(table))
        # New ids start above the id counter, so they cannot collide with stored rows.
        near[table] = rows.limit(0)
    return warehouse.append(table, rows, near=near)


def set_aside(warehouse: Warehouse, table: Table, refused: DataFrame) -> None:
    """Append rejected rows idempotently, skipping those written by an earlier attempt."""
    warehouse.create(table)
    existing = warehouse.read(table.with_origin())
    warehouse.append(
        table, filter_new_rows_null_safe(refused, existing, refused.columns)
    )


def _is_closed(warehouse: Warehouse, model: Model, table: Table) -> bool:
    is_parent_with_source_ids = bool(model.children(table)) and not table.generates_ids
    return is_parent_with_source_ids and not warehouse.read(table).isEmpty()


def _single_batch_no(records: DataFrame) -> Column | None:
    """Return ``batch_no`` as a literal if all records share one non-null value, otherwise None."""
    if BATCH_COL not in records.columns:
        return None
    batch_numbers = [
        batch_no for (batch_no,) in distinct_rows(records, [BATCH_COL]).take(2)
    ]
    if len(batch_numbers) != 1 or batch_numbers[0] is None:
        return None
    return lit(batch_numbers[0]).cast(records.schema[BATCH_COL].dataType)


def _get_original_rejected_records(
    refused: DataFrame, delivered: DataFrame, join_key: list[str]
) -> DataFrame:
    """Return the rejected records as received, with their reasons. Other records are only scanned."""
    reasons = materialize(refused.select(*join_key, REASON.name))
    if not fits_broadcast(reasons):
        delivered = bloom_prefilter(delivered, reasons.select(*join_key))
    return delivered.join(reasons, join_key)


def _filter_accepted(validated: DataFrame, all_or_nothing: bool) -> DataFrame:
    if not all_or_nothing:
        return validated.filter(isnull(REASON.name))
    if BATCH_COL not in validated.columns:
        return load_if_empty(validated, filter_rejected(validated))
    failed_batches = materialize(distinct_rows(filter_rejected(validated), [BATCH_COL]))
    return filter_new_keys(validated, failed_batches, [BATCH_COL])


def _get_rows_to_insert(
    accepted: DataFrame, model: Model, table: Table, read: TableReader
) -> DataFrame:
    """Return the new rows for ``table`` from the accepted records, each from its earliest batch."""
    batch_cols = get_batch_columns(accepted)
    key = record_key(table)
    columns = record_columns(table, table.supplied)
    if set(key) == set(model.record.key):
        candidates = accepted.select(*columns, *batch_cols)
        candidates = (
            dedupe_by_key(candidates, key, [*batch_cols, *columns])
            if batch_cols
            else candidates
        )
    elif batch_cols:
        candidates = _dedupe_by_first_batch(accepted, columns, key)
    else:
        candidates = distinct_rows(accepted, columns)

    stored = read(table).select(*table.match_key)
    if generated_links(table, table.match_key):
        return filter_new_keys(
            table_rows(candidates, table, read, *batch_cols), stored, table.match_key
        )
    # The match key needs no lookup, so filter out existing rows before resolving parent ids.
    return table_rows(
        filter_new_keys(candidates, stored.toDF(*key), key), table, read, *batch_cols
    )


def _dedupe_by_first_batch(
    records: DataFrame, columns: list[str], key: list[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the ``columns`` from the earliest batch that contains it."""
    versions = records.groupBy(*columns).agg(F.min(BATCH_COL).alias(BATCH_COL))
    if set(columns) == set(key):
        return versions
    # After validation, a new key has one version in its earliest batch. If there is a second,
    # keep it so that the key uniqueness check detects it.
    batch_window = Window.partitionBy(*key).orderBy(BATCH_COL)
    rank_cols = {
        "_place": row_number().over(batch_window),
        "_rank": rank().over(batch_window),
    }
    return (
        versions.withColumns(rank_cols)
        .filter("_place <= 2 AND _rank = 1")
        .drop(*rank_cols)
    )
