"""Detect and redact personal data (PII) with weak supervision, without labelled examples.

High-recall patterns generate candidate spans. Regex, gazetteer and context labeling functions each
vote for a span, vote against it, or abstain. Expectation-maximisation uses their agreement across
the corpus to estimate each function's accuracy and each span's probability of being PII. These
soft labels train the final classifier, which uses span shape and context as well as the votes.

All text processing uses built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from accessio.llm.corpus import broadcast_if_small, deduplicate_by_id, prepare_texts
from accessio.llm.pii_kinds import (
    PII_KINDS,
    PREFILTER_PATTERN,
    NON_PII_CUES,
    PiiKind,
    regex_alternation,
)
from accessio.llm.weak_supervision import fit_classifier, fit_label_model
from accessio.operators.frames import stack
from accessio.runtime.scratch import materialize

LABELERS = (
    "regex_form",
    "regex_monotony",
    "gazetteer",
    "context_cue",
    "context_field",
    "context_thing",
)
# Each feature has at most nine values, which bounds the combinations counted for training.
FEATURES = ("kind", "size", "mixture", "is_assigned", "is_supported")
CONTEXT_CHARACTERS = 40
# Spark scans from the start of a string to locate a character, so split long texts first.
PIECE_CHARACTERS = 1024


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeling function ``accuracies`` and classifier ``weights``.

    There is one weight per labeling function and one per ``feature=value`` pair.
    """

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate from ``propose_spans`` is PII."""
        weight_map = create_map(
            *(lit(part) for pair in self.weights.items() for part in pair)
        )
        vote_terms = (col(name) * self.weights[name] for name in LABELERS)
        keys = (concat(lit(f"{name}="), col(name).cast("string")) for name in FEATURES)
        feature_terms = (
            coalesce(try_element_at(weight_map, key), lit(0.0)) for key in keys
        )
        return 1 / (1 + exp(-reduce(add, [*vote_terms, *feature_terms])))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return the PII ``spans`` for each ``doc_id``.

    Each span has ``kind``, ``start``, ``end``, ``is_proven`` and ``probability``. Offsets are in
    code points and ``end`` is exclusive. Spans are sorted in ``PII_KINDS`` order, then by start;
    spans of different kinds may overlap. A span is included if it passes its kind's validator
    (``proof``), or if validation is inconclusive and the classifier accepts it. If no ``model`` is
    given, one is trained on ``docs``. Null or empty texts have no spans, and empty input produces
    empty output. See ``corpus`` for how ids and extra columns are handled.
    """
    texts = prepare_texts(docs)
    span = struct("kind", "start", "end", "is_proven", "probability").alias("span")
    sortable_spans = collect_list(struct("kind_no", span)).alias("spans")
    spans_by_doc = (
        _get_accepted_spans(texts, model).groupBy("doc_id").agg(sortable_spans)
    )
    spans = coalesce(sort_array("spans")["span"], array())
    return (
        texts.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", spans)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Redact the spans that ``find_personal_data`` detects, preserving all document columns.

    Each span is replaced with a ``[KIND]`` placeholder. Overlapping spans are merged and take the
    kind of the earliest span, with ties broken by ``PII_KINDS`` order. Null texts stay null.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    doc_window = Window.partitionBy("doc_id").orderBy("start", "kind_no")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _get_accepted_spans(prepare_texts(docs), model)
    count = spans.count()
    spans = spans.withColumn("reached", coalesce(prev_max_end, lit(0)))
    gap = when(col("start") >= col("reached"), struct("reached", "start", "kind"))
    edits = spans.groupBy("doc_id").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("last")
    )

    def redact_segment(gap: Column) -> Column:
        gap_text = _substring_from_pieces(col("pieces"), gap["reached"], gap["start"])
        return concat(gap_text, lit("["), upper(gap["kind"]), lit("]"))

    pieces = regexp_extract_all("row.text", lit(f"(?s).{{1,{PIECE_CHARACTERS}}}+"), 0)
    suffix = _substring_from_pieces(col("pieces"), col("last"), length("row.text"))
    redacted = concat(array_join(transform("gaps", redact_segment), ""), suffix)
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        rows.join(broadcast_if_small(edits, count), "doc_id", "left")
        .withColumn("pieces", when(isnotnull("gaps"), pieces))
        .select(
            col("row").withField("text", coalesce(redacted, "row.text")).alias("row")
        )
        .select("row.*")
    )


def propose_spans(texts: DataFrame) -> DataFrame:
    """Generate candidate spans, with their votes and ``FEATURES``, from ``prepare_texts`` rows."""
    span = col("span")
    left_context = col("before")
    is_valid = _dispatch_by_kind(lambda kind: kind.proof and kind.proof(span))
    is_strict_match = _dispatch_by_kind(
        lambda kind: kind.strict and span.rlike(kind.strict)
    )
    in_gazetteer = _dispatch_by_kind(
        lambda kind: kind.listed and span.rlike(kind.listed)
    )
    is_allowlisted = _dispatch_by_kind(
        lambda kind: kind.harmless and span.rlike(kind.harmless)
    )
    has_cue = _dispatch_by_kind(
        lambda kind: left_context.rlike(_trailing_cue_pattern(kind.cues))
    )
    is_assigned = left_context.rlike("""[=:] ?["']?$""")
    is_repetitive = span.rlike(r"^(\S++) \1$|^\W?(\w)(?:\W*+\2)++$")
    votes = {
        "regex_form": _vote((col("proof") > 0) | is_strict_match, col("proof") < 0),
        "regex_monotony": _vote(lit(False), is_repetitive),
        "gazetteer": _vote(in_gazetteer, is_allowlisted),
        "context_cue": _vote(has_cue, lit(False)),
        "context_field": _vote(has_cue & is_assigned, lit(False)),
        "context_thing": _vote(
            lit(False), left_context.rlike(_trailing_cue_pattern(NON_PII_CUES))
        ),
    }
    features = {
        "size": least(floor(log2(length(span))), lit(6)),
        "mixture": reduce(
            add, (span.rlike(c).cast("int") for c in ("[0-9]", "[a-z]", "[A-Z]"))
        ),
        "is_assigned": is_assigned.cast("int"),
        "is_supported": (greatest(*LABELERS) > 0).cast("int"),
    }
    labeled = (
        _find_matches(texts)
        .withColumn("proof", _vote(is_valid, ~is_valid))
        .withColumns(votes)
    )
    featurized = labeled.withColumns(features | {"length": length(span)}).drop(
        "span", "before"
    )

    # A match's end offset is the running total of gap and match lengths for its kind.
    match_window = Window.partitionBy("doc_id", "kind_no").orderBy("match_no")
    end = F.sum(col("gap") + col("length")).over(match_window).cast("int")
    spans = featurized.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    return spans.drop("match_no", "gap", "length")


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and classifier on vote and feature counts from ``propose_spans``."""
    pattern_counts = candidates.groupBy(
        "kind_no", "proof", *LABELERS, *FEATURES
    ).count()
    patterns = sorted(pattern_counts.collect())

    def to_matrix(*names: str) -> np.ndarray:
        return np.array([[row[name] for name in names] for row in patterns]).reshape(
            -1, len(names)
        )

    votes, (kinds, proofs, counts) = (
        to_matrix(*LABELERS),
        to_matrix("kind_no", "proof", "count").T,
    )
    label_model = fit_label_model(votes, kinds.astype(int), counts, proofs)
    categories = sorted({(name, row[name]) for row in patterns for name in FEATURES})
    features = np.column_stack(
        [votes, *(to_matrix(name) == value for name, value in categories)]
    )
    weights = fit_classifier(features.astype(float), label_model.posteriors, counts)
    feature_names = [*LABELERS, *(f"{name}={value}" for name, value in categories)]
    accuracies = dict(zip(LABELERS, label_model.accuracies.tolist()))
    return SpanModel(accuracies, dict(zip(feature_names, weights.tolist())))


def _get_accepted_spans(texts: DataFrame, model: SpanModel | None) -> DataFrame:
    candidates = materialize(propose_spans(texts))
    model = model or train_span_model(candidates)
    scored = candidates.withColumn("probability", model.probability())
    accepted = scored.filter("proof > 0 OR proof = 0 AND probability > 0.5")
    return accepted.withColumn("is_proven", col("proof") > 0)


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each regex match as ``span``, with the length and tail of the preceding ``gap``."""

    def extract_matches(kind: PiiKind) -> Column:
        matches = regexp_extract_all("text", lit(kind.finder), 0)
        return matches if kind.is_plain_words else when(col("has_signs"), matches)

    def with_gaps(kind: PiiKind) -> Column:
        gaps = split("text", kind.finder)
        pairs = arrays_zip(col(kind.name).alias("span"), gaps.alias("gap"))
        return when(size(kind.name) > 0, F.slice(pairs, 1, size(kind.name)))

    scanned = texts.withColumn("has_signs", col("text").rlike(PREFILTER_PATTERN))
    scanned = scanned.withColumns(
        {kind.name: extract_matches(kind) for kind in PII_KINDS}
    )
    kinds = (
        {"kind_no": n, "kind": k.name, "matches": with_gaps(k)}
        for n, k in enumerate(PII_KINDS)
    )
    return (
        scanned.select("doc_id", stack(kinds))
        .select(
            "doc_id",
            "kind_no",
            "kind",
            posexplode("matches").alias("match_no", "match"),
        )
        .withColumns(
            {
                "span": col("match.span"),
                "gap": length("match.gap"),
                "before": lower(right("match.gap", lit(CONTEXT_CHARACTERS))),
            }
        )
        .drop("match")
    )


def _substring_from_pieces(pieces: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a text that was split into ``pieces``."""
    first, last = (
        (position / PIECE_CHARACTERS).cast("int") for position in (start, end)
    )
    joined = array_join(
        F.slice(pieces, first + 1, greatest(last - first + 1, lit(0))), ""
    )
    return substring(joined, start % PIECE_CHARACTERS + 1, end - start)


def _dispatch_by_kind(build_predicate: Callable[[PiiKind], Column | None]) -> Column:
    """Evaluate the predicate for each row's PII kind, or return null if that kind has none."""
    predicates = ((kind.name, build_predicate(kind)) for kind in PII_KINDS)
    return coalesce(
        *(when(col("kind") == n, p) for n, p in predicates if p is not None)
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _trailing_cue_pattern(cues: str) -> str:
    """Build a regex matching text whose last or second-to-last word is one of the cues."""
    return rf"(?<!\p{{L}}){regex_alternation(cues)}(?:\P{{L}}+\p{{L}}+)?\P{{L}}*$"
