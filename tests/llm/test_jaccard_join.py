import random

import numpy as np
import pytest

from accessio.llm import queries
from accessio.llm.jaccard_join import BLOCK_TEXTS, jaccard_join
from accessio.llm.lsh_forest import LshForest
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
from tests.support.metrics import measured


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


TEXTS = make_corpus(
    # 80 and 79 of a text's 100 shingles: exactly at the threshold and just below it.
    random_passage(1, 104),
    random_passage(1, 84),
    random_passage(2, 104),
    random_passage(2, 83),
    # A transitive chain of near-duplicates whose endpoints share no shingles.
    *(
        " ".join(random_words(3, 400)[offset : offset + 104])
        for offset in range(0, 300, 10)
    ),
    *(apply_random_edits(random_words(4, 150), seed, seed % 4) for seed in range(60)),
    # Many texts share a passage; only two of them also overlap outside it.
    *(f"{random_passage(7, 100)} {random_passage(100 + n, 40)}" for n in range(40)),
    f"{random_passage(7, 100)} {random_passage(100, 30)}",
    random_passage(5, 40),
    random_passage(5, 40).replace(" ", "\n "),
    "too few words",
    " too\tfew words ",
    "too few",
    "",
    None,
    random_passage(6, 50_000),
    apply_random_edits(random_words(6, 50_000), 1, 500),
)


@pytest.mark.parametrize("block_texts", [BLOCK_TEXTS, 6])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    result = jaccard_join(make_documents_df(spark, TEXTS), block_texts=block_texts)
    actual = collect_by_id(result, "class_id", "n_links")
    assert actual == brute_force.jaccard_clusters(TEXTS)
    assert [actual[n] for n in (0, 1, 2, 3, 33)] == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_shuffle_scales_linearly_with_near_duplicates_and_shared_passages(spark):
    def count_shuffled_rows(count):
        near_duplicates = [
            apply_random_edits(random_words(1, 200), n, 1) for n in range(count)
        ]
        shared_passage_texts = [
            f"{random_passage(2, 150)} {random_passage(10 + n, 40)}"
            for n in range(count)
        ]
        docs = table(spark, enumerate(near_duplicates + shared_passage_texts))
        with measured(spark) as metrics:
            actual = collect_by_id(
                jaccard_join(docs, block_texts=4), "class_id", "n_links"
            )
        assert actual == {
            n: (0, count - 1) if n < count else (n, 0) for n in range(2 * count)
        }
        return metrics["shuffled"]

    assert count_shuffled_rows(3000) < 11 * count_shuffled_rows(300)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, {})).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, larger_dir):
    actual = collect_by_id(
        queries.similar_documents(spark, larger_dir), "class_id", "n_links"
    )
    assert actual == brute_force.jaccard_clusters(read_texts(larger_dir))


def test_choose_depths_shortens_prefixes_minimally_and_skips_costly_trees():
    forest = LshForest()
    depths = forest.choose_depths({(3, depth): 1e9 for depth in range(forest.depth)})
    assert depths[3] == forest.depth
    assert forest.recall_at(depths) >= forest.recall
    assert forest.recall_at([depth + 1 for depth in depths]) < forest.recall


def test_collision_rate_at_threshold_matches_predicted_recall():
    forest = LshForest(recall=0.9, trees=8)
    n_pairs = 4000
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    left, right = (
        forest.signatures(sets.ravel(), 90 * np.arange(n_pairs)).reshape(
            n_pairs, forest.trees, -1
        )
        for sets in (hashes[:, :90], hashes[:, 10:])
    )
    depths = forest.choose_depths({})
    common_prefix_lengths = np.cumprod(left == right, axis=2).sum(axis=2)
    assert (common_prefix_lengths >= depths).any(axis=1).mean() == pytest.approx(
        forest.recall_at(depths), abs=0.02
    )


def test_rejects_forest_too_small_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)
