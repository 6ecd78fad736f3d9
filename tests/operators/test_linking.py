import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest

from accessio.operators import cooccurrence
from accessio.operators.components import label_clusters
from accessio.operators.typos import with_typo_keys
from tests.support.compare import assert_same_rows
from tests.support.pairwise import connected_components, is_one_edit, is_one_swap


def test_long_chains_stars_and_isolated_nodes_each_form_one_component(spark):
    chain = random.Random(2).sample(range(600), 600)
    edges = [*pairwise(chain), *((700, leaf) for leaf in range(600, 800)), (900, 900)]
    nodes_df = spark.range(903).selectExpr("id", "id AS node")
    result_df = label_clusters(
        nodes_df, "node", spark.createDataFrame(edges, "a long, b long"), "id"
    )
    assert_same_rows(result_df, connected_components(range(903), edges))


@pytest.mark.parametrize("swaps", [False, True])
def test_texts_share_blocking_key_iff_one_edit_apart(spark, swaps):
    all_texts = [
        "".join(letters)
        for size in range(6)
        for letters in product("ab🌿", repeat=size)
    ]
    texts = sorted(random.Random(3).sample(all_texts, 60) + ["far from the others"])
    keyed_df = with_typo_keys(spark.createDataFrame(texts, "string"), "value", swaps)
    buckets = defaultdict(set)
    for text, *key in keyed_df.collect():
        buckets[tuple(key)].add(text)

    actual = {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }
    assert actual == {
        pair
        for pair in combinations(texts, 2)
        if is_one_edit(*pair) or (swaps and is_one_swap(*pair))
    }


def test_tiled_cooccurrence_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    choice = random.Random(4).choice
    rows = [(choice([0, 0, 1, 1, *range(12)]), choice(range(40))) for _ in range(260)]
    groups_by_item = defaultdict(set)
    for group, item in rows:
        groups_by_item[item].add(group)
    expected = [
        (a, b, shared_count, shared_count / len(groups_by_item[a] | groups_by_item[b]))
        for a, b in combinations(sorted(groups_by_item), 2)
        if (shared_count := len(groups_by_item[a] & groups_by_item[b])) >= 2
    ]
    df = spark.createDataFrame(rows, "g long, i long")
    assert_same_rows(cooccurrence.find_cooccurring_pairs(df, "g", "i"), expected)


def test_skewed_group_is_counted_without_generating_all_pairs(spark):
    skewed_group_df = spark.range(200_000).selectExpr("0L AS g", "id AS i")
    df = skewed_group_df.union(
        spark.createDataFrame([(1, 5), (1, 6)], "g long, i long")
    )
    assert_same_rows(
        cooccurrence.find_cooccurring_pairs(df, "g", "i"), [(5, 6, 2, 1.0)]
    )
