"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Rows with a null ``doc_id`` are
dropped, and duplicate ids resolve to the row with the maximum ``text`` value. Null or empty text
fails the quality rules and passes through later stages unchanged. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from accessio.llm import byte_bpe
from accessio.llm.corpus import broadcast_if_small, deduplicate_by_id, read_table
from accessio.llm.decontamination import find_contamination
from accessio.llm.jaccard_join import jaccard_join
from accessio.llm.memo import read_tokenizer_file
from accessio.llm.pii import redact_personal_data
from accessio.llm.quality import evaluate_quality
from accessio.llm.queries import BYTE_RANKS
from accessio.runtime.scratch import materialize, new_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for their language and source."""
    docs = _deduplicate_by_id(docs)
    return _exclude_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    docs = _deduplicate_by_id(docs)
    return _exclude_rejected(docs, jaccard_join(docs).filter("doc_id != class_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    docs = _deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars`` if present."""
    masked = redact_personal_data(docs)
    if "n_chars" not in masked.columns:
        return masked
    return masked.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count and decoded-text SHA-256."""
    model = byte_bpe.build_sentencepiece_model(read_tokenizer_file(BYTE_RANKS))
    return byte_bpe.encode_texts(docs, model, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, writing each result as Parquet under the stage name.

    ``output_dir`` defaults to a new directory in the shared scratch directory.
    """
    output_root = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text", "lang", "source")


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = materialize(rejected.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids, ids.count()), docs["doc_id"] == ids["doc_id"], "anti"
    )
