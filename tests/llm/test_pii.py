"""PII detection and redaction tests. All names, numbers, addresses and credentials are fake."""

import random
from hashlib import sha256

import numpy as np
import pytest

from accessio.llm import queries
from accessio.llm.corpus import prepare_texts
from accessio.llm.pii import (
    find_personal_data,
    propose_spans,
    redact_personal_data,
    train_span_model,
)
from accessio.llm.weak_supervision import fit_classifier, fit_label_model
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    random_words,
    read_texts,
    table,
)


def labelled_sentences(seed, count):
    """Generate texts keyed by id, along with their ground-truth PII spans."""
    rng = random.Random(seed)
    texts = {}
    true_spans = set()

    def choose_word(choices):
        return rng.choice(choices.split())

    def random_string(characters, length):
        return "".join(rng.choices(characters, k=length))

    for doc_id in range(count):
        proper_noun = random_string("bcdfg", 1).upper() + random_string("aeioulmn", 6)
        digits = (
            random_string("234567", 3),
            random_string("234567", 3),
            random_string("123456789", 4),
        )
        context, value, kind = rng.choice(
            [
                ("Dear ", f"{choose_word('Maria Hans Claire')} {proper_noun}", "name"),
                ("with Dr. ", f"{proper_noun} {choose_word('Weber Dubois')}", "name"),
                (
                    "we met ",
                    f"{choose_word('John Carmen')} {choose_word('Smith García')}",
                    "name",
                ),
                (
                    "Yesterday ",
                    f"{choose_word('Jean Hans')} {choose_word('Paul Peter')} Meyer",
                    "name",
                ),
                ("in ", f"{proper_noun} {choose_word('Valley Tower Park')}", None),
                (
                    "at the ",
                    f"{choose_word('Wilson Thomas')} {choose_word('Museum River')}",
                    None,
                ),
                ("please call ", "({}) {}-{}".format(*digits), "local_phone"),
                ("order ", "{}.{}.{}".format(*digits), None),
                ("SSN: ", "{}-{:.2}-{}".format(*digits), "national_id"),
                ("lives at ", f"{digits[0]} {proper_noun} Street", "street_address"),
                ('token = "', f"a1{random_string('0123456789abcdef', 38)}", "secret"),
                ("see ", f"AKIA7{random_string('ABCDEFGH234567', 15)}", "secret"),
                ("commit ", f"a1{random_string('0123456789abcdef', 38)}", None),
                ("write to ", f"{proper_noun}@gmail.com", "email"),
                ("version ", f"1.2.{digits[2]}.4", None),
                ("in ", digits[2], None),
            ]
        )
        prefix = f"{random_passage(rng.random(), 8)} {context}"
        texts[doc_id] = f"{prefix}{value} {random_passage(rng.random(), 5)}"
        if kind:
            true_spans.add((doc_id, kind, len(prefix), len(prefix) + len(value)))
    return texts, true_spans


def test_validated_spans_equal_leftmost_valid_regex_matches(spark):
    rng = random.Random(1)
    parts = [
        *"0123456789" * 3,
        *"..@@ --+()_a😀\n",
        "255",
        "4111111111111111",
        "a@b.c",
        "1.2.3.",
    ]
    texts = make_corpus(
        "😀 é a@b.c_d@e.f, x@y, first.last+tag@mail.example.com.",
        "1.2.3.4.5.6.7.8 256.1.1.1 0000000000000000000001.2.3.4 1.2.3.99999999999999999999",
        "4111 1111-1111 1111; 4111111111111112; 4111111111111111 1234; 4111  111111111111",
        "+1 (555) 010-0199. +12345678 +123456789 +1234567890123456 ++44 20 7946 0958",
        "".join(
            f"{word} n{n}@example.org " for n, word in enumerate(random_words(1, 5000))
        ),
        *("".join(rng.choices(parts, k=80)) for _ in range(300)),
    )
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)), "spans")
    validated = {
        doc_id: [s[:3] for s in spans if s.is_proven]
        for doc_id, spans in actual.items()
    }
    assert validated == {
        doc_id: brute_force.validated_pii_spans(text) for doc_id, text in texts.items()
    }


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    patterns = ["a", "1", "1 ", "1.", "a.", "+1", "=", "Ab", "-", "a=", "00 ", "é"]
    texts = {n: f"{pattern * 200_000}; x@y.z" for n, pattern in enumerate(patterns)}
    texts[-1] = f"a@{'b.' * 200_000}c; x@y.z"
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)), "spans")
    for doc_id, text in texts.items():
        assert ("email", len(text) - 5, len(text)) in [
            span[:3] for span in actual[doc_id]
        ]


def test_weakly_supervised_model_is_accurate_on_held_out_documents(spark):
    train_texts, _ = labelled_sentences(1, 1500)
    model = train_span_model(
        propose_spans(prepare_texts(make_documents_df(spark, train_texts)))
    )
    test_texts, true_spans = labelled_sentences(2, 600)
    spans = collect_by_id(
        find_personal_data(make_documents_df(spark, test_texts), model), "spans"
    )
    predicted_spans = {
        (doc_id, *span[:3]) for doc_id in spans for span in spans[doc_id]
    }
    assert len(predicted_spans & true_spans) >= 0.95 * max(
        len(predicted_spans), len(true_spans)
    )


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.65, 0.6, 0.6, 0.6])
    labels = rng.choice([1, -1], (20_000, 1), p=[0.4, 0.6])
    votes = np.where(rng.random((20_000, 7)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.9
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    zeros = np.zeros(len(patterns), int)

    model = fit_label_model(patterns, zeros, counts, zeros)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    features = np.column_stack([patterns, zeros + 1.0])
    logits = features @ fit_classifier(features, model.posteriors, counts)
    error_rates = [
        np.mean(np.sign(score) != labels[:, 0])
        for score in (logits[inverse], votes.sum(1))
    ]
    assert error_rates[0] < error_rates[1] / 2


def test_redaction_replaces_each_span_and_merges_overlaps(spark):
    expected = {
        "😀 a@b.c and 10.0.0.1.": "😀 [EMAIL] and [IP].",
        "root@10.1.2.3, 4111111111111111@bank.example": "[EMAIL], [EMAIL]",
        "ring +49 30.12.34.56 78 now": "ring [PHONE] now",
        "visa card: 4111111111111112": "visa card: 4111111111111112",
        "nothing in 1999": "nothing in 1999",
    }
    redacted = redact_personal_data(make_documents_df(spark, make_corpus(*expected)))
    assert collect_by_id(redacted, "text") == make_corpus(*expected.values())


def test_redacts_all_spans_in_long_text(spark):
    gaps = [
        f" {'é😀x'[n % 3] * (n % 11 if n % 500 else n // 9)}\n" for n in range(40_000)
    ]
    redacted = redact_personal_data(table(spark, [(1, "ana@example.org".join(gaps))]))
    assert collect_by_id(redacted, "text")[1].split("[EMAIL]") == gaps


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, {})).collect() == []


def test_query_reports_pii_in_sample_corpus_without_flagging_prose(spark, larger_dir):
    texts = read_texts(larger_dir)
    rows = queries.personal_data(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        validated = brute_force.validated_pii_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in validated)
        assert counts == [
            serialized.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(serialized.encode()).hexdigest() and spans.startswith(
            serialized
        )
        has_secret = any(
            marker in texts[doc_id].lower() for marker in ("akia", "token", "password")
        )
        assert (spans != serialized) == has_secret, texts[doc_id]
