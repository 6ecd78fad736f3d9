"""Corpus pipeline tests. All documents, including addresses and junk text, are synthetic."""

import pytest

import corpus_pipeline
from accessio.llm import byte_bpe
from accessio.llm.memo import read_tokenizer_file
from accessio.llm.queries import BYTE_RANKS
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    table,
)

BENCHMARK_ITEM = random_passage(99, 20)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = {
        1: "too short",
        # The lowest id in this cluster fails the quality filter, so deduplication must keep id 3.
        2: f"{random_passage(2, 200)} {'#' * 150}",
        3: f"{random_passage(2, 200)} end",
        4: random_passage(2, 200),
        5: f"{random_passage(5, 100)} {BENCHMARK_ITEM}",
        6: f"{random_passage(6, 50)} ana@example.org",
        7: None,
    }
    texts |= {n: random_passage(n, 80) for n in range(10, 30)}
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    encoded = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    *stage_outputs, _ = (
        spark.read.parquet(f"{data_dir}/out/{name}") for name in STAGES
    )
    retained_ids = [
        sorted(collect_by_id(docs.filter("doc_id < 10"), "text"))
        for docs in stage_outputs
    ]
    assert retained_ids == [[3, 4, 5, 6], [3, 5, 6], [3, 6], [3, 6]]
    assert stage_outputs[-1].filter("n_chars != length(text)").isEmpty()
    assert all(docs.dtypes == table(spark, []).dtypes for docs in stage_outputs)

    model = byte_bpe.build_sentencepiece_model(read_tokenizer_file(BYTE_RANKS))
    expected = {n: texts[n] for n in (3, *range(10, 30))} | {
        6: f"{random_passage(6, 50)} [EMAIL]"
    }
    decoded = collect_by_id(byte_bpe.decode_ids(encoded, model), "decoded")
    assert decoded == {n: text.encode() for n, text in expected.items()}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    texts = make_corpus(random_passage(1, 50), random_passage(2, 30_000))
    docs = make_documents_df(spark, texts)
    result = STAGES[name](spark, docs, data_dir)
    if name == "byte_bpe":
        assert collect_by_id(result, "n_tokens").keys() == texts.keys()
    else:
        assert result.dtypes == docs.dtypes
        min_words = 10 if name == "quality_rules" else 0
        assert collect_by_id(result, "text") == {
            i: t for i, t in texts.items() if len(split_words(t)) >= min_words
        }
    assert STAGES[name](spark, make_documents_df(spark, {}), data_dir).collect() == []
