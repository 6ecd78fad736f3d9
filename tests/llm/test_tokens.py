import base64
import io
import struct
import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from accessio.llm import byte_bpe, memo, queries, text_encoder
from accessio.llm.memo import read_tokenizer_file
from accessio.llm.seekable import SeekableReader, SeekableWriter
from accessio.llm.text_encoder import TextEncoder
from accessio.llm.token_store import read_token_store, write_token_store
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    make_corpus,
    random_passage,
    read_texts,
)

TEXTS = make_corpus(
    *(random_passage(n, 3 * n) for n in range(40)),
    random_passage(1, 3),
    random_passage(0, 60_000),
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u0301'sltA7½é漢😀Σİ.\0",
    "  ",
    "'ll",
    "the",
    "e, ",
    ". ",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


@pytest.fixture(
    scope="module", params=[queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def rank_file(request):
    return read_tokenizer_file(request.param)


def load_reference_encoding(rank_file):
    pairs = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_block(encoder, texts):
    return memo.build_id_list_array(
        *encoder.encode(pa.array([text.encode() for text in texts]))
    )


def expected_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER, end_id=2):
    """Return the expected start offset and token IDs for each document."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    doc_ids = sorted(texts)
    token_ids = [
        [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, end_id]
        for i in doc_ids
    ]
    return dict(
        zip(doc_ids, zip(accumulate(map(len, token_ids), initial=0), token_ids))
    )


def test_model_scores_pieces_by_negative_rank_and_skips_normalization(rank_file):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=byte_bpe.build_sentencepiece_model(rank_file)
    )
    assert [model.get_score(rank) for rank in (0, 300, 50_000)] == [0, -300, -50_000]
    assert model.normalize("  ﬁ Ĳ ") == "  ﬁ Ĳ "


def test_byte_bpe_matches_tiktoken_and_round_trips(rank_file):
    model = byte_bpe.build_sentencepiece_model(rank_file)
    reference = load_reference_encoding(rank_file)
    encoder = byte_bpe.Encoder(model)
    decoder = byte_bpe.Decoder(model)

    @settings(deadline=None, max_examples=300)
    @given(TRICKY_TEXTS)
    def check(texts):
        token_ids = encode_block(encoder, texts)
        assert token_ids.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert decoder.decode(token_ids).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_splitting_matches_tiktoken_for_assignable_code_points():
    rank_file = read_tokenizer_file(queries.BYTE_RANKS)
    encoder = byte_bpe.Encoder(byte_bpe.build_sentencepiece_model(rank_file))
    # A contraction stays intact after a letter or digit; after a symbol, its apostrophe is
    # grouped with that symbol.
    block_starts = (
        start for start in range(0, 0x40000, 256) if not 0xD800 <= start < 0xE000
    )
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in range(start, start + 256))
        for start in block_starts
    ]
    expected = map(load_reference_encoding(rank_file).encode_ordinary, texts)
    actual = encode_block(encoder, texts).to_pylist()
    assert [text[0] for text, a, b in zip(texts, actual, expected) if a != b] == []


def test_encodes_and_decodes_documents(spark):
    rank_file = read_tokenizer_file(queries.BYTE_RANKS)
    model = byte_bpe.build_sentencepiece_model(rank_file)
    reference = load_reference_encoding(rank_file)
    encoded_df = byte_bpe.encode_texts(make_documents_df(spark, TEXTS), model)
    assert collect_by_id(encoded_df, "ids") == {
        i: reference.encode_ordinary(t or "") for i, t in TEXTS.items()
    }

    encoded_df = encoded_df.union(
        spark.createDataFrame([(None, None)], encoded_df.schema)
    )
    decoded = collect_by_id(byte_bpe.decode_ids(encoded_df, model), "decoded")
    assert decoded == {None: b""} | {
        i: (text or "").encode() for i, text in TEXTS.items()
    }
    assert byte_bpe.encode_texts(make_documents_df(spark, {}), model).collect() == []


def test_rejects_rank_file_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        byte_bpe.build_sentencepiece_model(b"YQ== 0\nYg== 1\n")


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "REMEMBERED_WORDS", 50)
    encoder = TextEncoder(read_tokenizer_file(name))
    reference = Tokenizer.from_buffer(read_tokenizer_file(name))

    @settings(deadline=None, max_examples=300)
    @given(TRICKY_TEXTS)
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_block(encoder, texts).to_pylist() == expected

    check()


def test_seekable_reader_reads_only_requested_frames_and_detects_corruption():
    contents = [random_passage(n, 10 * n).encode() for n in range(5)]
    writer = SeekableWriter(buffer := io.BytesIO())
    for doc_id, content in enumerate(contents, 100):
        writer.add(doc_id, content)
    writer.finish()
    data = buffer.getvalue()
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert decompressed == b"".join(contents)

    # Flip one bit to corrupt the second frame.
    reader = SeekableReader(
        pa.BufferReader(data[:30] + bytes([data[30] ^ 1]) + data[31:])
    )
    assert reader.doc_ids.tolist() == [100, 101, 102, 103, 104]
    assert [frames for _, frames in reader.read(np.array([0, 3, 4]))] == [
        contents[:1],
        contents[3:],
    ]
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read(np.array([1])))
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_store_returns_all_or_requested_documents(spark, tmp_path, end_id):
    store_dir = str(tmp_path / "token store")
    tokenizer = read_tokenizer_file(queries.WORD_TOKENIZER)
    manifest_df = write_token_store(
        make_documents_df(spark, TEXTS), store_dir, tokenizer, end_id, 100_000
    )
    assert manifest_df.count() > 2
    Path(store_dir, "000000-left-by-a-lost-task.zst").write_bytes(b"cut off")
    expected = expected_token_ids(TEXTS, end_id=end_id)
    assert collect_by_id(read_token_store(spark, store_dir), "start", "ids") == expected

    doc_ids = [*sorted(TEXTS)[::3], 2**63 - 1]
    requested_df = spark.createDataFrame(
        [(i,) for i in (*doc_ids, *doc_ids, None, 777)], "doc_id long"
    )
    actual = collect_by_id(
        read_token_store(spark, store_dir, requested_df), "start", "ids"
    )
    assert actual == {doc_id: expected[doc_id] for doc_id in doc_ids}
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, TEXTS), store_dir, tokenizer, end_id)

    Path(store_dir, manifest_df.first().file).write_bytes(b"deliberately damaged")
    with pytest.raises(PythonException, match="seek table"):
        read_token_store(spark, store_dir).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, {}),
        str(tmp_path),
        read_tokenizer_file(queries.WORD_TOKENIZER),
        2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_token_queries_match_reference_on_sample_corpus(spark, sample_dir):
    texts = read_texts(sample_dir)
    assert collect_by_id(
        queries.stored_tokens(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, (start, token_ids) in expected_token_ids(texts).items()
    }

    encode = load_reference_encoding(
        read_tokenizer_file(queries.BYTE_RANKS)
    ).encode_ordinary
    actual = collect_by_id(
        queries.byte_tokens(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: (
            len(token_ids),
            *(
                sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, token_ids)), text)
            ),
        )
        for (doc_id, text), token_ids in zip(texts.items(), map(encode, texts.values()))
    }
