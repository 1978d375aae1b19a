"""Chunk-level caching, so each distinct chunk of text is tokenized only once.

A tokenizer never merges across certain boundaries, such as the space before a word. Splitting a
corpus at those boundaries mostly yields a small set of frequently repeated chunks.
"""

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import to_binary_array

_CACHED_CHUNKS = 400_000
_CACHED_CHUNK_BYTES = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class ChunkCache:
    """Bounded cache that memoizes an expensive function for short chunks."""

    def __init__(self, compute: Callable[[str], object], value_type: pa.DataType):
        self._compute, self._type = compute, value_type
        self._known: dict[bytes, object] = {}

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the computed value for each chunk and the index of each text's first chunk.

        `can_split[i]` indicates whether a chunk boundary is allowed between bytes i and i + 1.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        values = self._values(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        return pa.array(values, self._type).take(chunks.indices), np.searchsorted(
            boundaries, offsets
        )

    def _values(self, chunks: list[bytes]) -> list:
        if len(self._known) > _CACHED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be seen first.
            self._known = dict(islice(self._known.items(), _CACHED_CHUNKS // 2))
        values = list(map(self._known.get, chunks))
        for index in [index for index, value in enumerate(values) if value is None]:
            chunk = chunks[index]
            values[index] = self._compute(chunk.decode())
            if len(chunk) <= _CACHED_CHUNK_BYTES:
                self._known[chunk] = values[index]
        return values
