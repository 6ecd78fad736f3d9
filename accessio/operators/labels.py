"""Assign low-cardinality labels to rows by integer id, without shuffling the rows.

Each label is encoded in a few bits, and the codes of consecutive ids are packed into a 64-bit word.
Bit-packed, the labels of a hundred million rows are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from accessio.runtime.scratch import materialize

WORDS_PER_BLOCK = 32
# Broadcasting this many blocks takes tens of megabytes on each executor.
BROADCAST_BLOCKS = 150_000


def propagate_labels(
    rows: DataFrame,
    labelled_df: DataFrame,
    id_column: str,
    column: str,
    labels: Sequence[str],
) -> DataFrame | None:
    """Copy ``column`` from ``labelled_df`` by ``id_column``, where its value is in ``labels``.

    Ids must be unique and non-negative. Returns None if the labels are too large to broadcast.
    """
    bit_width = len(labels).bit_length()
    label_array = lit(list(labels))
    codes_per_word = 64 // bit_width
    word_index = call_function("div", col(id_column), lit(codes_per_word))
    block_index = call_function("div", word_index, lit(WORDS_PER_BLOCK))
    slot = (word_index % WORDS_PER_BLOCK).cast("byte")
    code_index = (col(id_column) % codes_per_word).cast("int")

    bits = call_function(
        "shiftleft", array_position(label_array, col(column)), code_index * bit_width
    )
    blocks = materialize(
        labelled_df.groupBy(block_index.alias("_block"), slot.alias("_slot"))
        .agg(bit_or(bits).alias("_bits"))
        .groupBy("_block")
        .agg(map_from_entries(collect_list(struct("_slot", "_bits"))).alias("_words"))
    )
    if blocks.count() > BROADCAST_BLOCKS:
        return None
    shifted_word = call_function(
        "shiftright", try_element_at("_words", slot), code_index * bit_width
    )
    label = get(label_array, shifted_word.bitwiseAND(2**bit_width - 1).cast("int") - 1)
    joined = rows.join(broadcast(blocks), block_index == col("_block"), "left")
    return joined.withColumn(column, coalesce(label, column)).select(*rows.columns)
