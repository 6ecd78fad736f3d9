from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from accessio.llm.batches import iter_blocks, merge_spans, iter_grouped_blocks
from accessio.llm.hashing import byte_window_hashes
from accessio.llm.words import Words
from tests.llm.brute_force import windows

TEXTS = st.lists(st.text("ab \n\x0c\x00\x1cé", max_size=60).map(str.encode), min_size=1)
no_deadline = settings(deadline=None)


def same_equivalence_classes(values, keys):
    return (
        len(set(values)) == len(set(keys)) == len(set(zip(values, keys, strict=True)))
    )


@no_deadline
@given(TEXTS)
def test_words_match_builtin_split_on_sliced_array(texts):
    words = Words(pa.array([b"left out", *texts])[1:])
    actual = words.values().to_pylist()
    assert [actual[a:b] for a, b in pairwise(words.offsets)] == [
        text.split() for text in texts
    ]

    bigrams = [tuple(pair) for text in texts for pair in windows(text.split(), 2)]
    assert same_equivalence_classes(
        bigrams, words.window_numbers(words.windows(2)[1], 2)
    )


def test_word_hash_uses_all_word_bytes_and_ignores_context():
    variants = [
        b"a" * n + middle + b"a" * m
        for n in range(40)
        for m in (0, 9)
        for middle in (b"\0", b"b")
    ]
    words = Words(pa.array([b" ".join(variants), b"\n\n".join(variants)]))
    assert same_equivalence_classes(variants * 2, words.hashes())


@no_deadline
@given(st.text("ab", max_size=80).map(str.encode), st.sampled_from([1, 5, 8, 24]))
def test_equal_byte_windows_have_equal_hashes(text, size):
    assert same_equivalence_classes(
        windows(text, size), byte_window_hashes(np.frombuffer(text, np.uint8), size)
    )


@no_deadline
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7), st.integers(1, 20))
def test_blocks_preserve_rows_and_do_not_split_groups(keys, batch_rows, block_size):
    table = pa.table(
        {"key": pa.array(keys, pa.int64()), "text": pa.array([b"abc"] * len(keys))}
    )
    assert sum(
        map(len, iter_blocks(table.to_batches(batch_rows), "text", block_size))
    ) == len(keys)
    blocks = iter_grouped_blocks(
        table.to_batches(batch_rows), ["key"], "text", block_size
    )
    block_keys = [block["key"].to_pylist() for block in blocks]
    assert sum(block_keys, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(block_keys))


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 2, 5]), np.array([10, 5, 3, 8]))
    assert list(zip(starts, ends)) == [(0, 8), (9, 10)]
