"""Replay the taxon, gathering and specimen logs as a single ordered history.

The logs have only two cross-table dependencies: a specimen insert requires its parents to exist,
and a parent delete is blocked while a specimen references it. Once the successful specimen
inserts and the unblocked parent deletes are known, each log can be replayed independently.

Both sets are computed by fixed-point iteration. Assume that no parent is deleted, derive the
specimens' validity intervals, find the deletes that no interval blocks, and repeat with those
deletes. A call depends only on earlier calls, so each iteration is correct for a longer prefix of
the history, and the first one that changes nothing is exact. The iteration count depends on the
longest dependency chain (a delete rejects an insert, which unblocks another delete), not on the
size of the logs.

For calls with the same ``request_seq``, parent calls are ordered before specimen calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, struct

from accessio.functions.logic import all_not_null
from accessio.model.spec import Table
from accessio.model.specimens import GATHERING, SPECIMEN, TAXON
from accessio.operators.cleaning import dedupe_by_key
from accessio.operators.frames import aggregate_by_key, union_all
from accessio.operators.integrity import TableReader, mark_orphans
from accessio.operators.keys import mark_matches, prefilter_by_keys, filter_new_keys
from accessio.operators.running import RunningMax, RunningSum, with_running_aggregates
from accessio.plans.calls import ORPHANED_COL, SEQ_COL, is_op, prefetch_call_keys
from accessio.plans.replay import BLOCKED_COL, EPOCH_COL, apply_log, with_epochs
from accessio.runtime.parallel import map_parallel, run_parallel
from accessio.runtime.scratch import materialize, scoped
from accessio.sources.warehouse import Warehouse

# End sequence for specimens that are never deleted. The wide type lets it exceed any request_seq.
SEQ_TYPE = "decimal(20,0)"
NEVER_SEQ = str(2**63)


def replay_history(
    warehouse: Warehouse, logs: dict[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Apply the three logs, commit the three tables atomically, and return each log's outcomes.

    Callers never receive the ids of the gatherings they insert, so a specimen can only reference
    a gathering that existed before the replay.
    """
    spark, read = warehouse.spark, warehouse.read
    specimen_calls, deletes = run_parallel(
        spark,
        lambda: materialize(
            with_epochs(logs[SPECIMEN].withColumn(BLOCKED_COL, lit(False)), SPECIMEN)
        ),
        lambda: materialize(_find_candidate_deletes(logs, read)),
    )
    candidate_inserts = materialize(_find_candidate_inserts(specimen_calls, read))
    resolved = _resolve(
        *_with_taxon_generations(candidate_inserts, deletes, logs[TAXON], read)
    )
    accepted, unblocked = (
        resolved.filter(col("event") == op) for op in ("insert", "delete")
    )

    def flag_violations(table: Table) -> DataFrame:
        if table == SPECIMEN:
            return _flag_unless_exempt(specimen_calls, accepted, ORPHANED_COL)
        calls = _flag_unless_exempt(
            logs[table], unblocked.filter(_is_parent_table(table)), BLOCKED_COL
        )
        return mark_orphans(with_epochs(calls, table), table, read, ORPHANED_COL)

    def replay_table(txn: Warehouse, table: Table) -> DataFrame:
        stored_keys = prefetch_call_keys(
            logs[table], table, txn.read, table.search_key, with_parents=False
        )
        return apply_log(
            txn, table, logs[table], flag_violations(table), stored_keys, validate=False
        )

    with warehouse.transaction() as txn:
        outcomes = map_parallel(spark, logs, lambda table: replay_table(txn, table))
        txn.check_references(*logs)
    return outcomes


def _flag_unless_exempt(
    calls: DataFrame, exempt: DataFrame, flag_col: str
) -> DataFrame:
    """Set ``flag_col`` to true for every call that is not in ``exempt``."""
    return mark_matches(calls, exempt, [SEQ_COL], flag_col).withColumn(
        flag_col, ~col(flag_col)
    )


def _parent_key(table: Table) -> Column:
    """Build the key that a delete on ``table`` targets: a taxon id, or a gathering site and date."""
    if table == TAXON:
        parent_id = col("taxon_id")
        day = lit(None).cast("date")
    else:
        parent_id = col("site_id")
        day = col("gathering_date")
    return struct(
        lit(table.name).alias("table"), parent_id.alias("id"), day.alias("day")
    )


def _is_parent_table(table: Table) -> Column:
    return col("parent.table") == table.name


def _seq_or_never(seq_col: str) -> Column:
    return coalesce(col(seq_col).cast(SEQ_TYPE), lit(NEVER_SEQ).cast(SEQ_TYPE))


def _is_released() -> Column:
    return isnull("held") | (col("held") < col(SEQ_COL))


def _find_candidate_deletes(
    logs: dict[Table, DataFrame], read: TableReader
) -> DataFrame:
    """Return the deletes issued after all stored specimens of their ``parent`` have been deleted."""
    specimen_deletes = logs[SPECIMEN].filter(is_op("delete"))
    specimen_deletes = specimen_deletes.groupBy(SPECIMEN.id).agg(
        F.min(SEQ_COL).alias("leaves")
    )
    intervals = read(SPECIMEN).join(specimen_deletes, SPECIMEN.id, "left")

    def find_table_deletes(table: Table) -> DataFrame:
        key = table.search_key
        last_refs = intervals.groupBy(table.id).agg(
            F.max(_seq_or_never("leaves")).alias("held")
        )
        last_refs = aggregate_by_key(
            last_refs.join(read(table), table.id), key, F.max("held").alias("held")
        )
        deletes = (
            logs[table]
            .filter(is_op("delete") & all_not_null(key))
            .join(last_refs, key, "left")
        )
        return deletes.filter(_is_released()).select(
            SEQ_COL, _parent_key(table).alias("parent")
        )

    return union_all(map(find_table_deletes, (TAXON, GATHERING)))


def _find_candidate_inserts(calls: DataFrame, read: TableReader) -> DataFrame:
    """Return specimen inserts that may succeed, with both parent keys and the end sequence ``leaves``.

    At most one insert per id and epoch can succeed. In epoch 0, the id may already be stored.
    """
    epoch_key = [SPECIMEN.id, EPOCH_COL]
    stored = prefilter_by_keys(read(SPECIMEN), calls.select(SPECIMEN.id)).withColumn(
        EPOCH_COL, lit(0)
    )
    epoch_ends = calls.filter(is_op("delete")).select(
        *epoch_key, col(SEQ_COL).alias("leaves")
    )
    inserts = calls.filter(is_op("insert") & all_not_null(SPECIMEN.mandatory))
    return (
        filter_new_keys(inserts, stored, epoch_key)
        .join(epoch_ends, epoch_key, "left")
        .join(read(GATHERING), GATHERING.id)
        .select(
            SEQ_COL,
            *epoch_key,
            _seq_or_never("leaves").alias("leaves"),
            _parent_key(TAXON).alias("taxon"),
            _parent_key(GATHERING).alias("visit"),
        )
    )


def _with_taxon_generations(
    applicants: DataFrame, deletes: DataFrame, taxon_calls: DataFrame, read: TableReader
) -> tuple[DataFrame, DataFrame]:
    """Add the taxon generation, ``life``, to the candidate inserts and deletes.

    The generation is the running count of the taxon's insert calls. A taxon exists from each
    insert call until the first unblocked delete of that generation. In generation 0 it exists only
    if already stored. Stored gatherings only have generation 0.
    """
    events = _union_events(
        birth=taxon_calls.filter(is_op("insert")).select(
            SEQ_COL, _parent_key(TAXON).alias("parent")
        ),
        delete=deletes.filter(_is_parent_table(TAXON)),
        insert=applicants.withColumn("parent", col("taxon")),
    )
    generation = RunningSum((col("event") == "birth").cast("int"))
    versioned = with_running_aggregates(
        events, ["parent"], [SEQ_COL, "event"], life=generation
    )
    stored = read(TAXON).select(_parent_key(TAXON).alias("parent"))
    versioned = mark_matches(versioned, stored, ["parent"], "stored")
    versioned = materialize(versioned.filter("life > 0 OR stored"))

    taxon_deletes = versioned.filter("event = 'delete'").select(
        SEQ_COL, "parent", "life"
    )
    gathering_deletes = deletes.filter(_is_parent_table(GATHERING)).withColumn(
        "life", lit(0)
    )
    return (
        versioned.filter("event = 'insert'").select(*applicants.columns, "life"),
        taxon_deletes.unionByName(gathering_deletes),
    )


def _union_events(**events_by_type: DataFrame) -> DataFrame:
    """Union the DataFrames, tagged by ``event``. The tags' sort order breaks sequence ties."""
    tagged = (
        df.withColumn("event", lit(event_type))
        for event_type, df in events_by_type.items()
    )
    return union_all(tagged, fill_missing=True)


@scoped
def _resolve(applicants: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the successful specimen inserts and unblocked deletes, combined by ``_union_events``."""
    accepted = materialize(_select_successful_inserts(applicants, deletes.limit(0)))
    while True:
        unblocked = materialize(_find_unblocked_deletes(deletes, accepted))
        previous = accepted
        accepted = materialize(_select_successful_inserts(applicants, unblocked))
        if (
            previous.unionByName(accepted)
            .groupBy(SEQ_COL)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return _union_events(insert=accepted.select(SEQ_COL), delete=unblocked)


def _select_successful_inserts(
    applicants: DataFrame, unblocked: DataFrame
) -> DataFrame:
    """For each specimen id and epoch, return the first insert issued while both parents exist."""
    first_deletes = aggregate_by_key(
        unblocked, ["parent", "life"], F.min(SEQ_COL)
    ).toDF("_parent", "_life", "_ends")
    for parent_col, generation in (("taxon", col("life")), ("visit", lit(0))):
        same_parent = (col(parent_col) == col("_parent")) & (generation == col("_life"))
        applicants = applicants.join(
            first_deletes, same_parent & (col("_ends") <= col(SEQ_COL)), "left_anti"
        )
    return dedupe_by_key(applicants, [SPECIMEN.id, EPOCH_COL], [SEQ_COL])


def _find_unblocked_deletes(deletes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the deletes issued while no specimen in ``accepted`` references the parent."""
    parents = explode(array("taxon", "visit")).alias("parent")
    events = _union_events(
        delete=deletes, insert=accepted.select(SEQ_COL, parents, "leaves")
    )
    aggregated = with_running_aggregates(
        events, ["parent"], [SEQ_COL, "event"], held=RunningMax(col("leaves"))
    )
    return aggregated.filter((col("event") == "delete") & _is_released()).select(
        *deletes.columns
    )
