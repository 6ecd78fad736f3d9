"""Queries that run each operator on a directory of Parquet tables, with one result row per document.

Texts and ids are summarized as counts and digests, which is enough to compare two runs. Call the
operators directly to get the texts, spans and files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from accessio.llm import byte_bpe, token_store, web_archives
from accessio.llm.corpus import read_table
from accessio.llm.decontamination import find_contamination
from accessio.llm.jaccard_join import jaccard_join
from accessio.llm.license_templates import create_standard_templates
from accessio.llm.licenses import scan_licenses
from accessio.llm.memo import read_tokenizer_file
from accessio.llm.pii import find_personal_data
from accessio.llm.pii_kinds import RULE_BASED_KINDS
from accessio.llm.quality import evaluate_quality
from accessio.llm.substring_dedup import remove_repeated_words
from accessio.llm.suffix_dedup import remove_repeated_bytes
from accessio.runtime.scratch import materialize, new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 2


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licenses that each document references or quotes."""
    return scan_licenses(
        _read_documents(spark, data_dir), create_standard_templates(spark)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality filter."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read them back and summarize each one."""
    output_dir = store_dir or new_folder(spark, "tokens")
    tokenizer = read_tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(
        _read_documents(spark, data_dir), output_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    return token_store.read_token_store(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the validated ones."""
    validated_spans = F.filter("spans", lambda span: span["is_proven"])

    def count_validated(kind: str) -> Column:
        return size(F.filter(validated_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_validated(kind.name).alias(f"n_{kind.name}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 200 bytes or more and return per-document statistics."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to packaged web archives, then read them back and summarize each one."""
    output_dir = archive_dir or new_folder(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, output_dir, datetime.now(timezone.utc)
    )
    headers = col("headers")
    records = web_archives.read_records(web_archives.index_packages(packages)).select(
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        headers["warc-type"].alias("record_type"),
        headers["warc-page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = materialize(records).withColumn("holder", col("page_id"))
    resolved = web_archives.resolve_revisits(
        records, "payload_bytes", "payload_digest", "holder"
    )
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate sequences of 35 words or more and return per-document statistics."""
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return its token count and digests."""
    model = byte_bpe.build_sentencepiece_model(
        read_tokenizer_file(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode_texts(
        _read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _removed_length() -> Column:
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
