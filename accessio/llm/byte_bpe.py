"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank table.

Rank-based BPE merges the adjacent pair whose concatenated bytes have the lowest rank, taking the
leftmost on a tie. SentencePiece merges the pair whose concatenated characters have the highest
score. To make them agree, each byte is mapped to a character, each token becomes a piece scored by
its negative rank, and all normalization is disabled. No training is involved. Decoding maps the
pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from accessio.llm import memo
from accessio.llm.batches import (
    Batches,
    build_binary_array,
    iter_blocks,
    flatten_binary_array,
    lengths_to_offsets,
)
from accessio.llm.corpus import prepare_binary_texts

# Pre-tokenizer for the rank files: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# One character per byte value. All are letters, which SentencePiece leaves unchanged.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
CHUNK_CACHE_SIZE = 300_000

# Protobuf field numbers and enum values of the SentencePiece model file.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN_TYPE = 2
TRAINER_MODEL_TYPE, BPE_TYPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5


def build_sentencepiece_model(rank_file: bytes) -> bytes:
    """Build a serialized model from ``<base64 token> <rank>`` lines, using ranks as token ids."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError("the ranks must count up from 0")
    if len({token for _, token in ranked_tokens if len(token) == 1}) < 256:
        raise ValueError("every single byte must be a token")
    # Pieces cannot be empty, so an empty token gets a placeholder that no mapped text contains.
    pieces = [
        _encode_protobuf_field(
            PIECE_TEXT, (_to_characters(token) or f"<{rank}>").encode()
        )
        + _encode_protobuf_field(PIECE_SCORE, -float(rank))
        for rank, token in ranked_tokens
    ]
    pieces.append(
        _encode_protobuf_field(PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(PIECE_TYPE, UNKNOWN_TYPE)
    )
    disabled_flags = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            MODEL_TRAINER, _encode_protobuf_field(TRAINER_MODEL_TYPE, BPE_TYPE)
        )
        + _encode_protobuf_field(MODEL_NORMALIZER, normalizer_spec)
    )


def encode_texts(
    docs: DataFrame, model: bytes, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text and return its ``doc_id`` and token ``ids``.

    Each match of ``SPLIT_PATTERN`` is encoded independently. There are no special tokens; their
    names are encoded as ordinary text. ``with_decoded`` adds a ``decoded`` column with the ids
    decoded back to bytes. A null or empty text has no ids, and empty input gives empty output. See
    ``corpus`` for how document ids and extra columns are handled.
    """
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return prepare_binary_texts(docs).mapInArrow(
        partial(_encode, model, with_decoded), schema
    )


def decode_ids(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and the ``decoded`` bytes.

    A null array decodes to empty bytes. A null or out-of-vocabulary token id fails the job.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, model), "doc_id long, decoded binary"
    )


class Encoder:
    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._whole = {
            piece: [rank]
            for rank, piece in enumerate(_get_vocab_pieces(self._processor))
        }
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._chunks = memo.TokenCache(self._encode_chunks, CHUNK_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, including the end offset."""
        # A space next to a visible ASCII character always starts a pre-token. Splitting there gives
        # mostly single-word chunks, so the pattern only needs to run on cache misses.
        data, offsets = flatten_binary_array(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        next_is_visible = is_visible[2:] & ~is_boundary[2:-1]
        is_boundary[1:-2] |= (data[1:-1] == 0x20) & (is_visible[:-2] | next_is_visible)
        chunk_offsets = np.flatnonzero(is_boundary)
        return self._chunks.ids(
            build_binary_array(data, chunk_offsets),
            np.searchsorted(chunk_offsets, offsets),
        )

    def _split(self, text: str) -> list[str]:
        # ``regex`` is faster, but recognizes letters too new for tiktoken. Python reports those as
        # unprintable, so fall back to ``tokenizers``, whose Unicode tables match tiktoken's.
        if text.isascii() or "".join(text.split()).isprintable():
            return self._pattern.findall(text)
        return [part for part, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        split_chunks = [self._split(chunk.decode(errors="replace")) for chunk in chunks]
        pre_tokens = [
            _to_characters(part.encode()) for part in chain.from_iterable(split_chunks)
        ]
        merged_ids = self._processor.encode(pre_tokens, num_threads=1)
        # A pre-token in the vocabulary maps to one id, even if no merge sequence produces it.
        ids = list(map(self._whole.get, pre_tokens, merged_ids))
        data = np.fromiter(chain.from_iterable(ids), memo.ID_TYPE).tobytes()
        byte_offsets = (
            4
            * lengths_to_offsets(list(map(len, ids)))[
                lengths_to_offsets(list(map(len, split_chunks)))
            ]
        )
        return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]


class Decoder:
    def __init__(self, model: bytes):
        codepoint_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        pieces = _get_vocab_pieces(
            sentencepiece.SentencePieceProcessor(model_proto=model)
        )
        tokens = [
            codecs.charmap_encode(piece, "ignore", codepoint_to_byte)[0]
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        if flat_ids.null_count:
            raise ValueError("a token id is null")
        data, token_offsets = flatten_binary_array(self._tokens.take(flat_ids))
        return build_binary_array(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _encode(
    model: bytes, with_decoded: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    decoder = Decoder(model) if with_decoded else None
    for block in iter_blocks(batches, "text"):
        columns = {
            "doc_id": block["doc_id"],
            "ids": memo.build_id_list_array(*encoder.encode(block["text"])),
        }
        if decoder:
            columns["decoded"] = decoder.decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode_batches(model: bytes, batches: Batches) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(model)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["ids"])}
        )


def _get_vocab_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _to_characters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0]


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
