"""Quality rules whose thresholds adapt to each language and source.

Typical word length varies by language, and symbol frequency by source. Instead of using fixed
cutoffs, each document is compared with the quartiles of its language and source, estimated from
mergeable sketches. Only outliers beyond Tukey's outer fences fail, so unlike a percentile cutoff,
this drops nothing from a clean source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from accessio.llm import quantiles
from accessio.llm.batches import Batches, iter_blocks
from accessio.llm.corpus import prepare_binary_texts
from accessio.llm.words import Words
from accessio.operators.frames import stack
from accessio.runtime.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """A limit on the ratio of two ``COUNT_COLUMNS``.

    ``least_spread`` is a floor on the interquartile range (IQR), needed when, for example, most
    documents contain no symbols. Low values fail only if the rule is ``two_sided``.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.05),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept`` per ``doc_id``.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or with
    more than 20% of their words in repeated n-grams. ``failed_rules`` lists the rules whose ratio
    falls outside the inclusive bounds from ``compute_adaptive_limits``. ``kept`` is true if both
    checks pass. A null ``lang`` or ``source`` is grouped like any other value, and empty input
    produces empty output. See ``corpus`` for how ids and extra columns are handled.
    """
    counts = materialize(count_signals(docs))
    limits = compute_adaptive_limits(
        sketch_signals(counts, rules), rules, iqr_multiplier, min_docs
    )
    join_key = struct("lang", "source").alias("kind")
    counts_with_limits = counts.select("*", join_key).join(
        limits.select(join_key, "limits"), "kind", "left"
    )

    def flag_violation(rule: QualityRule):
        bounds = col("limits")[rule.name]
        is_in_bounds = try_divide(rule.part, rule.whole).between(
            bounds["low"], bounds["high"]
        )
        return when(~is_in_bounds, rule.name)

    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    failed_rules = concat_ws(",", *map(flag_violation, rules))
    return counts_with_limits.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~base_failed & (failed_rules == "")).alias("kept"),
    )


def count_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the exact ``COUNT_COLUMNS`` for each full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a 5-gram that occurs more than once in the text.
    """
    group_columns = {name: col(name).cast("string") for name in ("lang", "source")}
    schema = "doc_id long, lang string, source string, " + ", ".join(
        f"{c} long" for c in COUNT_COLUMNS
    )
    return (
        prepare_binary_texts(docs, *group_columns)
        .withColumns(group_columns)
        .mapInArrow(_count_batch_signals, schema)
    )


def sketch_signals(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``, mergeable across crawls."""
    ratios = stack(
        {"rule": r.name, "value": try_divide(r.part, r.whole)} for r in rules
    )
    values = counts.select("lang", "source", ratios)
    return materialize(
        quantiles.build_sketches(values, ["lang", "source", "rule"], "value")
    )


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high``, per ``lang`` and ``source``.

    The bounds extend ``iqr_multiplier`` times the IQR beyond the quartiles. A source with fewer
    than ``min_docs`` documents in a language falls back to that language's pooled quartiles.
    """

    def estimate_quartiles(alias: str, *key: str) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, key), key, lower=0.25, upper=0.75
        )
        return estimates.select(
            *key, struct("count", "lower", "upper").alias(alias)
        ).withColumn("scope", struct("lang", "rule"))

    by_source = estimate_quartiles("own", "lang", "source", "rule")
    by_language = estimate_quartiles("pooled", "lang", "rule").select("scope", "pooled")
    quartiles = when(col("own.count") >= min_docs, col("own")).otherwise(col("pooled"))

    def compute_bounds(rule: QualityRule):
        margin = iqr_multiplier * greatest(
            quartiles["upper"] - quartiles["lower"], lit(rule.least_spread)
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return when(col("rule") == rule.name, bounds)

    entry = struct("rule", coalesce(*map(compute_bounds, rules)))
    limits = map_from_entries(collect_list(entry)).alias("limits")
    return materialize(
        by_source.join(by_language, "scope").groupBy("lang", "source").agg(limits)
    )


def _count_batch_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        words = Words(block["text"])
        basic_counts = np.array(
            [_count_basic_signals(text) for text in block["text"].to_pylist()], np.int64
        )
        word_chars, n_symbols, n_dup_lines, n_lines = basic_counts.T
        counts = (
            words.counts,
            word_chars,
            n_symbols,
            n_dup_lines,
            _count_repeated_words(words),
            n_lines,
        )
        key_columns = {name: block[name] for name in ("doc_id", "lang", "source")}
        yield pa.record_batch(key_columns | dict(zip(COUNT_COLUMNS, counts)))


def _count_basic_signals(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    word_chars = len(text.translate(None, WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return word_chars, n_symbols, len(lines) - len(set(lines)), len(lines)


def _count_repeated_words(words: Words) -> np.ndarray:
    row_indices, window_starts = words.windows(REPEAT_WINDOW)
    row_window_keys = pa.array(
        row_indices << 32 | words.window_numbers(window_starts, REPEAT_WINDOW)
    )
    key_ids = row_window_keys.dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(key_ids)[key_ids] > 1
    # Windows can overlap, so count only the words not covered by the previous repeated window.
    new_word_counts = np.minimum(
        np.diff(window_starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        row_indices[is_repeated], new_word_counts, len(words.counts)
    ).astype(np.int64)
