"""Match names like a database collation that ignores case and trailing spaces."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accessio.functions.logic import nulls_last_key
from accessio.functions.text import caseless
from accessio.model.spec import Table
from accessio.operators.cleaning import distinct_rows
from accessio.operators.frames import fits_broadcast, aggregate_by_key, union_all
from accessio.operators.integrity import TableReader
from accessio.operators.keys import filter_new_keys, repoint
from accessio.operators.membership import apply_to_matches
from accessio.plans.merging import find_duplicates
from accessio.runtime.scratch import materialize


def preferred_spellings(
    incoming: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Map each of the distinct incoming names, returned as ``spelling``, to its canonical name.

    The canonical name and its id come from the matching stored row with the lowest id. If no row
    matches, the equivalent spelling that sorts first is used. The table's natural key must consist
    of the name column alone.
    """
    (name_col,) = table.natural_key
    spellings = materialize(incoming.withColumn("_form", caseless(name_col)))
    stored_names = stored.select(table.id, name_col, caseless(name_col).alias("_form"))
    candidates = union_all([stored_names, spellings], fill_missing=True)
    canonical = aggregate_by_key(
        candidates,
        ["_form"],
        F.min(nulls_last_key([table.id, name_col])).alias("_best"),
    )
    return spellings.join(canonical, "_form").select(
        col(name_col).alias("spelling"), f"_best.{name_col}", f"_best.{table.id}"
    )


def unify_spellings(records: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    """Canonicalize the records' names for ``table`` using ``preferred_spellings``."""
    (name_col,) = table.natural_key
    source_col = table.sources[name_col]
    name_mapping = preferred_spellings(
        distinct_rows(records, [source_col]).toDF(name_col), table, stored
    )
    changes = materialize(
        name_mapping.filter(col("spelling") != col(name_col)).drop(table.id)
    )
    canonicalize = partial(repoint, column=source_col, successors=changes)
    if fits_broadcast(changes):
        return canonicalize(records)
    return apply_to_matches(
        records, changes.select("spelling").toDF(source_col), canonicalize
    )


def make_merged_reader(read: TableReader, table: Table) -> TableReader:
    """Return a reader that merges spelling variants in ``table`` into the row with the lowest id."""
    (name_col,) = table.natural_key
    id_mapping = find_duplicates(
        read(table).withColumn(name_col, caseless(name_col)), table
    )

    def read_merged(requested: Table) -> DataFrame:
        df = (
            filter_new_keys(read(requested), id_mapping, table.key)
            if requested == table
            else read(requested)
        )
        for fk in requested.foreign_keys:
            if fk.parent == table:
                df = repoint(df, fk.column, id_mapping)
        return df

    return read_merged
