import random
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accessio.llm import queries
from accessio.llm.minimisers import BUCKET_SKEW_THRESHOLD, merge_by_owner
from accessio.llm.substring_dedup import remove_repeated_words
from accessio.llm.suffix_array import LEFT_DIVERSE, EnhancedSuffixArray
from accessio.llm.suffix_dedup import (
    _find_longest_repeats,
    maximal_repeats,
    remove_repeated_bytes,
)
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    read_texts,
    table,
)
from tests.support.compare import assert_same_rows

SHARED = random_passage(1, 90)
LONG = random_passage(2, 80_000)
TEXTS = make_corpus(
    *(
        f"{random_passage(10 + n, 7 * n)} {SHARED} {random_passage(20 + n, 50)}"
        for n in range(6)
    ),
    *[random_passage(3, 120)] * 5,
    f"{random_passage(4, 60)} between {random_passage(4, 60)}",
    f"first {random_passage(5, 35)} end",
    f"second\n{random_passage(5, 35)}\tstop".replace(" ", " \r\n"),
    *(f"{boundary} {random_passage(6, 34)} {boundary}" for boundary in "AB"),
    *(
        boundary + random_passage(7, 60).encode().hex()[:200] + boundary
        for boundary in "XY"
    ),
    *(
        boundary + random_passage(8, 60).encode().hex()[:199] + boundary
        for boundary in "XY"
    ),
    *(f"{boundary}{random_passage(9, 50)}{boundary}" for boundary in "éè"),
    "tick tock " * 20 + "ti",
    "la " * 36,
    "li " * 35,
    LONG,
    LONG[65_400:65_900],
    LONG[-1000:],
)
# With a skew threshold of 3, exact duplicates are searched once and the shared passage per window.
parametrize_skew_threshold = pytest.mark.parametrize(
    "crowd", [BUCKET_SKEW_THRESHOLD, 3]
)


def encode_texts(texts):
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def expected_byte_dedup(texts, min_length=200):
    corpus = encode_texts(texts)
    return {
        doc_id: (
            len(corpus[doc_id]),
            spans,
            bytes(brute_force.remove_spans(corpus[doc_id], spans)),
        )
        for doc_id, spans in brute_force.repeated_spans(corpus, min_length).items()
    }


def expected_word_dedup(texts, min_length=35):
    corpus = {doc_id: brute_force.split_words(text) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(corpus[doc_id]),
            spans,
            " ".join(brute_force.remove_spans(corpus[doc_id], spans)),
        )
        for doc_id, spans in brute_force.repeated_spans(corpus, min_length).items()
    }


def expected_occurrences(texts, min_length):
    return [
        (sha256(repeat).hexdigest(), len(repeat), len(positions), *position)
        for repeat, positions in brute_force.maximal_repeats(
            encode_texts(texts), min_length
        ).items()
        for position in positions
    ]


def random_texts(seed, count, length_limit, alphabet):
    rng = random.Random(seed)
    return {
        n: "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for n in range(count)
    }


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=12).map(str.encode), max_size=4),
    st.integers(1, 3),
)
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    positions = [
        (n, start) for n, text in enumerate(texts) for start in range(len(text))
    ]
    suffixes = [texts[n][start:] for n, start in positions]
    preceding_bytes = [
        texts[n][start - 1] if start else LEFT_DIVERSE for n, start in positions
    ]
    suffix_array = EnhancedSuffixArray(suffixes, preceding_bytes)
    actual = [
        (
            suffixes[suffix_array.order[low]][:length],
            {positions[index] for index in suffix_array.order[low:high]},
        )
        for length, low, high in suffix_array.maximal_repeats(min_length)
    ]
    assert sorted(actual) == sorted(
        brute_force.maximal_repeats(dict(enumerate(texts)), min_length).items()
    )


@parametrize_skew_threshold
def test_removes_repeated_bytes_at_any_offset(spark, crowd):
    result_df = remove_repeated_bytes(make_documents_df(spark, TEXTS), crowd=crowd)
    actual = collect_by_id(result_df, "n_bytes", "removed", "kept")
    assert actual == expected_byte_dedup(TEXTS)
    assert (actual[16][2], actual[18][1]) == (b"XX", [])


@parametrize_skew_threshold
def test_removes_repeated_words_regardless_of_whitespace(spark, crowd):
    result_df = remove_repeated_words(make_documents_df(spark, TEXTS), crowd=crowd)
    actual = collect_by_id(result_df, "n_words", "removed", "text")
    assert actual == expected_word_dedup(TEXTS)
    assert (actual[13][2], actual[14][1]) == ("second stop", [])


@parametrize_skew_threshold
def test_dedup_matches_brute_force_on_repetitive_random_texts(spark, crowd):
    texts = random_texts(1, 60, 90, ["a ", "b "])
    docs_df = make_documents_df(spark, texts)
    actual = collect_by_id(
        remove_repeated_bytes(docs_df, 24, crowd), "n_bytes", "removed", "kept"
    )
    assert actual == expected_byte_dedup(texts, 24)
    actual = collect_by_id(
        remove_repeated_words(docs_df, 13, crowd), "n_words", "removed", "text"
    )
    assert actual == expected_word_dedup(texts, 13)


@parametrize_skew_threshold
def test_maximal_repeats_have_full_length_and_all_occurrences(spark, crowd):
    passage = random_passage(1, 25)
    edge_cases = [
        passage,
        passage,
        f"<{passage}>",
        f"({passage[30:90]})",
        passage[70:],
        "ab" * 15,
        None,
    ]
    texts = random_texts(2, 25, 70, "xy") | dict(enumerate(edge_cases, 100))
    assert_same_rows(
        maximal_repeats(make_documents_df(spark, texts), 12, crowd),
        expected_occurrences(texts, 12),
    )


def test_shared_prefix_with_many_suffixes_is_scanned_in_slices(spark):
    suffixes = random_texts(3, 150, 11, "xy")
    texts = {
        n: f"{'<('[n % 7 == 0]}a common passage {suffix}"
        for n, suffix in suffixes.items()
    }
    assert_same_rows(
        maximal_repeats(table(spark, texts.items()), 12, 16),
        expected_occurrences(texts, 12),
    )


def test_near_duplicate_bucket_search_does_not_materialize_all_suffixes():
    rng = random.Random(4)
    original = rng.randbytes(350)
    # Synthetic data: each string has one byte replaced and appears twice.
    edits = [(rng.randrange(350), rng.randbytes(1)) for _ in range(1500)]
    strings = [
        original[:offset] + byte + original[offset + 1 :] for offset, byte in edits
    ] * 2
    tracemalloc.start()
    try:
        repeats = _find_longest_repeats(200, pa.array(strings))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(zip(*merge_by_owner(*repeats))) == [
        (row, 0, 350) for row in range(len(strings))
    ]
    assert peak_bytes < 60 * sum(map(len, strings))


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_words, maximal_repeats]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, {})).collect() == []


def test_dedup_queries_match_brute_force_on_sample_corpus(spark, sample_dir):
    texts = read_texts(sample_dir)
    actual = collect_by_id(
        queries.repeated_bytes(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, (size, spans, deduped) in expected_byte_dedup(texts).items()
    }
    actual = collect_by_id(
        queries.repeated_words(spark, sample_dir), "n_words", "n_removed", "kept_sha256"
    )
    assert actual == {
        doc_id: (
            size,
            size - len(brute_force.split_words(deduped)),
            sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, (size, _, deduped) in expected_word_dedup(texts).items()
    }
