"""Cache token ids per distinct text chunk, since most words in a corpus are repeats."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from accessio.llm.batches import flatten_binary_array

ID_TYPE = np.dtype("<u4")
# Larger blocks have fewer distinct chunks per byte, and only distinct chunks incur Python overhead.
BLOCK_BYTES = 2**21
CHUNKS_PER_CALL = 500


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and its contents are serialized with the tasks.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as file:
        return file.read()


class TokenCache:
    """Cache of the packed token ids that ``encode`` returns per chunk, at about 150 bytes each.

    The cache is cleared once it exceeds ``capacity``; frequent chunks are quickly cached again.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], capacity: int):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, chunks: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and ``offsets`` converted from chunks to tokens."""
        if len(self._known) > self._capacity:
            self._known.clear()
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        cache_misses = [chunk for chunk in distinct_chunks if chunk not in self._known]
        for start in range(0, len(cache_misses), CHUNKS_PER_CALL):
            batch = cache_misses[start : start + CHUNKS_PER_CALL]
            self._known.update(zip(batch, self._encode(batch), strict=True))
        packed_ids = pa.array(
            map(self._known.__getitem__, distinct_chunks), pa.large_binary()
        )
        data, byte_offsets = flatten_binary_array(packed_ids.take(dict_encoded.indices))
        return data.view(ID_TYPE), byte_offsets[offsets] // ID_TYPE.itemsize


def build_id_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an ``array<int>`` column from flattened token ids and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))
