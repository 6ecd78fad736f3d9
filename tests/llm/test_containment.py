import random

import pytest

from accessio.llm import corpus, queries
from accessio.llm.decontamination import find_contamination
from accessio.llm.license_templates import LICENSE_TEMPLATES, create_standard_templates
from accessio.llm.licenses import PIECE_SIZE, SHINGLE_WORDS, LshBands, scan_licenses
from tests.llm import brute_force
from tests.llm.samples import (
    add_edge_cases,
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    random_words,
    read_texts,
)

STANDARD = [(name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts]
ITEM_SCHEMA = "item_id long, text string"
TEMPLATE_SCHEMA = "license string, text string"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)


def collect_containment_scores(df):
    return {(row.doc_id, row.item_id): row.containment for row in df.collect()}


def expected_licenses(texts, templates):
    matches = {doc_id: [] for doc_id in texts}
    for (doc_id, name), score in brute_force.containment_scores(
        texts, templates, SHINGLE_WORDS
    ).items():
        matches[doc_id].append((-score, name))
    expected = dict.fromkeys(texts, ([], None, None))
    for doc_id, doc_matches in matches.items():
        if doc_matches:
            expected[doc_id] = (
                sorted(name for _, name in doc_matches),
                min(doc_matches)[1],
                -min(doc_matches)[0],
            )
    return expected


def test_detects_contamination_across_item_and_document_sizes(spark, either_join):
    items = [
        (size, random_passage(size, size)) for size in (2, 4, 5, 6, 14, 24, 104, 900)
    ]
    items += [(14, random_passage(50, 20)), (1, ""), (3, " ?! "), (7, "ha " * 12)]
    texts = make_corpus(
        # 16 and 15 of an item's 20 shingles: exactly at the threshold and just below it.
        random_passage(24, 20),
        random_passage(24, 19),
        f"{random_passage(1, 60_000)} {random_passage(14, 14)} {random_passage(3, 9)} {random_passage(5, 5)}",
        ",\n".join(random_words(6, 6)).upper(),
        # An item split into three reordered, widely separated chunks.
        f" {random_passage(7, 500)} ".join(
            " ".join(random_words(104, 104)[a : a + 35]) for a in (70, 0, 35)
        ),
        *(
            f"{random_passage(1000 + n, 3 * n)} {text} {random_passage(2000 + n, n)}"
            for n, (_, text) in enumerate(items)
        ),
    )
    benchmark_df = add_edge_cases(spark.createDataFrame(items, ITEM_SCHEMA))
    actual = collect_containment_scores(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )
    assert actual == brute_force.containment_scores(texts, items, 5)
    expected_pairs = [(0, 24), (2, 5), (2, 14), (3, 6), (4, 104)]
    assert sorted(pair for pair in actual if pair[0] < 5) == expected_pairs


def test_short_signatures_have_no_false_negatives_on_edited_items(spark):
    rng = random.Random(3)
    items = [(n, random_passage(n, rng.randrange(60, 300))) for n in range(40)]
    texts = {}
    for doc_id in range(400):
        edited = [
            "edit" if rng.random() < 0.04 else w for w in rng.choice(items)[1].split()
        ]
        texts[doc_id] = " ".join(
            [*random_words(1000 + doc_id, rng.randrange(600)), *edited]
        )
    result = find_contamination(
        make_documents_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    expected = brute_force.containment_scores(texts, items, 5)
    assert collect_containment_scores(result) == expected and 100 < len(expected) < 350


def test_detects_standard_license_templates_at_every_offset(spark, either_join):
    texts = make_corpus(
        "Licensed under CC BY-NC 4.0.",
        "released UNDER\n * the (MIT) license; all rights reserved",
        "The GNU General Public License, version 7, reserved all rights.",
        f"{random_passage(1, 60_000)} Apache License, Version 2.0",
        *(
            f"{random_passage(n, n)} {text} {random_passage(n + 9, n % 3)}"
            for _, text in STANDARD
            for n in range(9)
        ),
    )
    result = scan_licenses(
        make_documents_df(spark, texts), create_standard_templates(spark)
    )
    actual = collect_by_id(result, "licenses", "license", "containment")
    assert actual == expected_licenses(texts, STANDARD)
    expected_names = [
        ["CC-BY-NC-4.0"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        [],
        ["Apache-2.0"],
    ]
    assert [actual[n][0] for n in range(4)] == expected_names


def test_detects_edited_copies_of_custom_templates(spark):
    rng = random.Random(4)
    templates = [
        (f"own-{n}", random_passage(n, size))
        for n, size in enumerate((7, 12, 20, 45, 170, 900))
    ]
    texts = {}
    for doc_id in range(300):
        edited = [
            "edit" if rng.random() < 0.06 else w
            for w in rng.choice(templates)[1].split()
        ]
        texts[doc_id] = " ".join(
            [*random_words(1000 + doc_id, rng.randrange(50)), *edited, "too short"]
        )
    templates_df = add_edge_cases(
        spark.createDataFrame([*templates, ("short", "too short")], TEMPLATE_SCHEMA)
    )
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), templates_df),
        "licenses",
        "license",
        "containment",
    )
    assert actual == expected_licenses(texts, templates)
    assert 100 < sum(bool(names) for names, *_ in actual.values()) < 280


@pytest.mark.parametrize(
    "bands", [LshBands(), LshBands(0.5, 0.99), LshBands(1.0, 0.99999)]
)
def test_lsh_bands_meet_target_collision_probability_for_all_piece_sizes(bands):
    assert (
        min(map(bands.collision_probability, range(1, PIECE_SIZE + 1)))
        >= bands.probability
    )


def test_empty_input_returns_no_matches(spark):
    docs = make_documents_df(spark, {1: random_passage(1, 20)})
    empty_docs = make_documents_df(spark, {})
    items = spark.createDataFrame([(1, random_passage(1, 20))], ITEM_SCHEMA)
    assert find_contamination(empty_docs, items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == []
    assert scan_licenses(empty_docs, create_standard_templates(spark)).collect() == []
    assert collect_by_id(
        scan_licenses(docs, create_standard_templates(spark).limit(0)), "licenses"
    ) == {1: []}


def test_queries_match_brute_force_on_sample_corpus(spark, larger_dir):
    texts = read_texts(larger_dir)
    items = list(read_texts(larger_dir, "benchmark").items())
    expected = brute_force.containment_scores(texts, items, 5)
    assert (
        expected
        and collect_containment_scores(queries.benchmark_leaks(spark, larger_dir))
        == expected
    )
    actual = collect_by_id(
        queries.document_licenses(spark, larger_dir),
        "licenses",
        "license",
        "containment",
    )
    assert actual == expected_licenses(texts, STANDARD)
