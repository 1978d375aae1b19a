"""Split a batch of texts into words and hash them, without creating a Python object per word."""

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import (
    to_binary_array,
    get_text_buffers,
    mix64,
    lengths_to_offsets,
    local_indices,
)

# Arbitrary odd numbers, one for each independent hash function.
_SEEDS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class Words:
    """The words in a batch of texts, stored as byte ranges delimited by ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_offsets = get_text_buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        words_and_gaps = to_binary_array(self.data, boundaries)
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    def hashes(self, function: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, using one of two independent hash functions."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks_per_word = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunks_per_word) + 8 * local_indices(
            chunks_per_word
        )
        remaining_bytes = (np.repeat(self.ends, chunks_per_word) - chunk_starts).view(
            np.uint64
        )
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        chunk_hashes = mix64(mix64(chunks + _SEEDS[function]) + remaining_bytes)
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunks_per_word)[:-1])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every `width`-word window that fits within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.offsets[:-1], window_counts) + local_indices(
            window_counts
        )

    def window_hashes(
        self, starts: np.ndarray, width: int, function: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word window at each index in `starts`."""
        return mix64(
            _rolling_hashes(self.hashes(function), width, _SEEDS[function])[starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the number of shingles per text.

        A text with at least one word but fewer than `width` yields a single shingle.
        """
        padding = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], padding), 0)
        window_counts = np.maximum(self.counts + padding - width + 1, 0)
        starts = np.repeat(
            lengths_to_offsets(self.counts + padding)[:-1], window_counts
        ) + local_indices(window_counts)
        return mix64(_rolling_hashes(padded, width, _SEEDS[0])[starts]), window_counts


def _rolling_hashes(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute a polynomial rolling hash, with the given base, over each window of `width` hashes."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= base
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return window_hashes
