"""Batch text encoding with the tokenizers library and a per-word token cache."""

from __future__ import annotations

import struct
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from accessio.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from accessio.llm.memo import ID_TYPE, TokenCache
from accessio.llm.words import Words

# Sample text for checking whether a tokenizer encodes words and trailing punctuation independently.
PROBE_TEXT = f" One two,  3\n\tit's \r\n(é) Ünd. {ascii_lowercase * 5} a.b. the end. "
REMEMBERED_WORDS = 600_000


class TextEncoder:
    """Encodes texts, caching per word if that matches the tokenizer's output on ``PROBE_TEXT``."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        expected_ids = self._encode(probe := " ".join([PROBE_TEXT, *added_tokens, ""]))

        # Add newline as a separator token so one call can encode many words independently.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words: TokenCache | None = TokenCache(
            self._encode_words, REMEMBERED_WORDS
        )
        if not np.array_equal(self.encode(pa.array([probe.encode()]))[0], expected_ids):
            self._tokenizer = _load_tokenizer(tokenizer_json)
            self._words = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and offsets (each text's start, plus the final end)."""
        if self._words:
            words = Words(_split_trailing_punctuation(texts))
            return self._words.ids(words.values(), words.offsets)
        token_ids = [
            self._encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return np.concatenate(token_ids), lengths_to_offsets(
            [len(ids) for ids in token_ids]
        )

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # Lowercase ASCII words skip normalization and splitting, which cost more than the model.
        lowercase_mask = [word.isalpha() and word.islower() for word in words]
        other_words = b"\n".join(
            word
            for word, is_lowercase in zip(words, lowercase_mask)
            if not is_lowercase
        )
        token_ids = self._encode(other_words.decode(errors="replace"))
        separator_indices = np.flatnonzero(
            token_ids == self._tokenizer.token_to_id("\n")
        ).tolist()
        data = token_ids.tobytes()
        tokenize = self._tokenizer.model.tokenize
        encoded_words = (
            data[4 * (low + 1) : 4 * high]
            for low, high in pairwise([-1, *separator_indices, len(token_ids)])
        )

        def encode_lowercase(word: bytes) -> bytes:
            word_token_ids = [token.id for token in tokenize(word.decode())]
            return struct.pack(f"<{len(word_token_ids)}I", *word_token_ids)

        return [
            encode_lowercase(word) if is_lowercase else next(encoded_words)
            for word, is_lowercase in zip(words, lowercase_mask)
        ]


def _load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_trailing_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and a trailing period or comma to reduce distinct words."""
    data, offsets = flatten_binary_array(texts)
    punct_indices = (
        np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1
    )
    prev_bytes = data[punct_indices - 1]
    next_bytes = data[punct_indices + 1]
    punct_indices = punct_indices[
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & np.isin(next_bytes, list(b" \n"))
    ]
    return build_binary_array(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
