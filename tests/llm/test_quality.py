import random

import numpy as np
import pytest

from accessio.llm import quantiles, queries
from accessio.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.llm import brute_force
from tests.llm.samples import (
    add_edge_cases,
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    random_words,
    read_texts,
    table,
)
from tests.support.compare import assert_same_rows


def expected_counts(texts):
    counts = {
        doc_id: brute_force.quality_counts(text) for doc_id, text in texts.items()
    }
    return {i: (*c, c[0] < 10 or 100 * c[4] > 20 * c[0]) for i, c in counts.items()}


def test_counts_and_base_rules_are_exact(spark):
    texts = make_corpus(
        random_passage(1, 9),
        random_passage(1, 10),
        f"{random_passage(2, 5)} {random_passage(3, 40)} {random_passage(2, 5)}",
        f"{random_passage(2, 5)} {random_passage(3, 39)} {random_passage(2, 5)}",
        "a line\n\n \na line\n \na line\r\n#*$%&|<> +\na line",
        "la " * 6,
        f"{random_passage(4, 100_000)} {random_passage(4, 7)}",
    )
    result = evaluate_quality(make_documents_df(spark, texts))
    actual = collect_by_id(result, *COUNT_COLUMNS[:5], "base_failed")
    assert actual == expected_counts(texts)
    assert [actual[n][-1] for n in range(4)] == [True, False, False, True]
    assert result.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_quality_thresholds_are_per_language_and_source(spark, at_both_sizes):
    def make_markup_text(seed):
        return " ".join(
            f"<{word}>" if n % 4 == 0 else word
            for n, word in enumerate(random_words(seed, 60))
        )

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in random_words(seed, 60))

    inliers = [
        *((random_passage(seed, 60), "en", "news") for seed in range(150)),
        *((make_markup_text(seed), None, "code") for seed in range(60)),
        *((make_long_word_text(seed), "de", None) for seed in range(60)),
    ]
    outliers = {
        (make_markup_text(0), "en", "news"): "symbols",
        (make_long_word_text(0), "en", "news"): "word_length",
        (random_passage(0, 60), "de", None): "word_length",
        (
            "".join(f"{word}\nhome\n" for word in random_words(0, 30)),
            "en",
            "news",
        ): "repeated_lines",
        # A source with too few documents falls back to the thresholds for its language.
        (make_markup_text(1), "en", "tiny"): "symbols",
    }
    docs = add_edge_cases(
        table(spark, ((n, *row) for n, row in enumerate([*inliers, *outliers])))
    )
    expected = [
        *[(True, "")] * len(inliers),
        *((False, rule) for rule in outliers.values()),
    ]
    assert collect_by_id(evaluate_quality(docs), "kept", "failed_rules") == dict(
        enumerate(expected)
    )


def test_merged_sketches_match_full_sketch_and_meet_error_bound(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)]
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    rows = spark.createDataFrame(rows, "key string, part int, value double")
    merged = quantiles.merge(
        quantiles.build_sketches(rows, ["key", "part"], "value"), ["key"]
    )
    assert_same_rows(merged, quantiles.build_sketches(rows, ["key"], "value"))

    _, count, *estimates = quantiles.estimate_quantiles(
        merged, ["key"], a=0.05, b=0.5, c=0.99
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert (count, estimates) == (
        3000,
        pytest.approx(exact, rel=quantiles.RELATIVE_ERROR),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, {})).collect() == []


def test_query_matches_sample_corpus_counts_and_keeps_plain_prose(spark, larger_dir):
    result = queries.quality_verdicts(spark, larger_dir)
    assert collect_by_id(result, *COUNT_COLUMNS[:5], "base_failed") == expected_counts(
        read_texts(larger_dir)
    )
    is_plain = "n_words >= 30 AND n_symbols + n_dup_lines + n_repeat_words = 0"
    assert result.filter(
        f"{is_plain} AND NOT kept OR n_symbols > n_words AND kept"
    ).isEmpty()
