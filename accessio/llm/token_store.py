"""Compressed, sharded storage for a tokenized corpus, with random access by document.

A store is a folder of ``seekable`` files, each covering a sorted range of document IDs, plus a
Parquet ``manifest`` listing them. The manifest is written last and acts as the commit marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from accessio.llm import memo, storage
from accessio.llm.batches import (
    Batches,
    build_binary_array,
    iter_blocks,
    lengths_to_offsets,
)
from accessio.llm.corpus import prepare_binary_texts
from accessio.llm.seekable import SeekableReader, SeekableWriter
from accessio.llm.text_encoder import TextEncoder
from accessio.operators.frames import aggregate_by_key, union_all
from accessio.operators.running import RunningMax, RunningSum, with_running_aggregates
from accessio.runtime.filesystem import Folder
from accessio.runtime.scratch import materialize

SHARD_TEXT_BYTES = 64 * 2**20
# Approximate limit on IDs per row, since any number of requested IDs may map to one shard.
IDS_PER_LIST = 100_000
SHARD_SCHEMA = (
    "file string, id_bytes long, first_doc_id long, n_docs long, n_tokens long"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_json: bytes,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shards and return the manifest.

    ``tokenizer_json`` is a serialized tokenizer from the tokenizers library; no special tokens are
    added. A null or empty text is stored as just ``end_id``, and empty input produces a store with
    no shards. See ``corpus`` for how IDs and extra columns are handled. An existing store is never
    overwritten.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.holds("manifest"):
        raise FileExistsError(f"{target.path} is a token store already")
    texts_df = prepare_binary_texts(docs)
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    # Round up to a multiple of the core count to avoid idle cores in the last wave of tasks.
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil((total_bytes + 1) / shard_text_bytes / n_cores)
    write_shard = partial(_write_shard, target.path, tokenizer_json, end_id)
    sorted_df = texts_df.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    shards_df = materialize(sorted_df.mapInArrow(write_shard, SHARD_SCHEMA))
    manifest_df = _with_global_running_aggregates(
        shards_df, ["first_doc_id"], start=RunningSum(col("n_tokens"))
    )
    return materialize(manifest_df, f"{target.path}/manifest")


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and token ``ids``.

    If ``doc_ids_df`` is given, only the frames for its ``doc_id`` values are fetched and
    decompressed. Null and unknown IDs are ignored, and duplicate IDs return a single row. If
    ``packed`` is true, ``ids`` is binary (four little-endian bytes per token) instead of an array.
    A corrupt frame fails the job.
    """
    folder = Folder(spark, folder).path
    shards_df = spark.read.parquet(f"{folder}/manifest")
    n_partitions = max(shards_df.count(), 1)
    if doc_ids_df is not None:
        shards_df = shards_df.join(
            _group_doc_ids_by_shard(shards_df, doc_ids_df), "first_doc_id"
        )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return shards_df.repartition(n_partitions).mapInArrow(
        partial(_read_shards, folder, packed), schema
    )


def _with_global_running_aggregates(
    df: DataFrame, order_by: list, **aggregates
) -> DataFrame:
    return with_running_aggregates(
        df.withColumn("all", lit(0)), ["all"], order_by, **aggregates
    ).drop("all")


def _group_doc_ids_by_shard(shards_df: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Group the requested IDs by shard, using the last shard with ``first_doc_id <= doc_id``."""
    shard_starts_df = shards_df.select(
        col("first_doc_id").alias("doc_id"), lit(True).alias("is_shard")
    )
    requested_df = doc_ids_df.select(
        col("doc_id").cast("long"), lit(False).alias("is_shard")
    )
    assigned_df = _with_global_running_aggregates(
        union_all(
            [shard_starts_df, requested_df.filter("doc_id IS NOT NULL").distinct()]
        ),
        ["doc_id", desc("is_shard")],
        first_doc_id=RunningMax(when(col("is_shard"), col("doc_id"))),
    )
    assigned_df = assigned_df.filter("NOT is_shard")
    salt_counts_df = aggregate_by_key(
        assigned_df, ["first_doc_id"], ceil(count("*") / IDS_PER_LIST).alias("parts")
    )
    salt = pmod(xxhash64("doc_id"), "parts")
    grouped_ids = assigned_df.join(salt_counts_df, "first_doc_id").groupBy(
        "first_doc_id", salt
    )
    return grouped_ids.agg(collect_list("doc_id").alias("wanted")).select(
        "first_doc_id", "wanted"
    )


def _write_shard(
    folder: str, tokenizer_json: bytes, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    blocks = iter_blocks(batches, "text", memo.BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    encoder = TextEncoder(tokenizer_json)
    filename = storage.unique_attempt_filename(".zst")
    id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    end_token_bytes = end_id.to_bytes(id_bytes, "little")
    shard = {
        "file": filename,
        "id_bytes": id_bytes,
        "first_doc_id": first_block["doc_id"][0].as_py(),
    }
    n_docs = n_tokens = 0
    with storage.create(folder, filename) as file:
        writer = SeekableWriter(file)
        for block in chain([first_block], blocks):
            token_ids, offsets = encoder.encode(block["text"])
            token_ids = token_ids.astype(f"<u{id_bytes}")
            for doc_id, (start, end) in zip(
                block["doc_id"].to_pylist(), pairwise(offsets)
            ):
                writer.add(doc_id, token_ids[start:end].tobytes() + end_token_bytes)
            n_docs += len(block)
            n_tokens += len(token_ids) + len(block)
        writer.finish()
    yield pa.RecordBatch.from_pylist([shard | {"n_docs": n_docs, "n_tokens": n_tokens}])


def _read_shards(
    folder: str, packed: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        id_bytes = shard["id_bytes"]
        with storage.open_for_reading(f"{folder}/{shard['file']}") as file:
            reader = SeekableReader(file)
            frame_indices = np.flatnonzero(
                np.isin(reader.doc_ids, shard.get("wanted", reader.doc_ids))
            )
            for frame_group, contents in reader.read(frame_indices):
                token_ids = np.frombuffer(b"".join(contents), f"<u{id_bytes}").astype(
                    memo.ID_TYPE
                )
                offsets = lengths_to_offsets(
                    [len(content) // id_bytes for content in contents]
                )
                ids_array = (
                    build_binary_array(token_ids, 4 * offsets)
                    if packed
                    else memo.build_id_list_array(token_ids, offsets)
                )
                columns = {
                    "doc_id": reader.doc_ids[frame_group],
                    "start": shard["start"]
                    + reader.plain_offsets[frame_group] // id_bytes,
                    "ids": ids_array,
                }
                yield pa.record_batch(columns)
